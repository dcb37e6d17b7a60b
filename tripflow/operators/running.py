"""Running aggregates and exact quantiles that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName
from tripflow.functions.exact import trunc_div
from tripflow.operators.keyed import null_safe_join
from tripflow.sources.scratch import staged


def preceding_rows_window(
    keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(
    keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add a per-key running sum (``COLUMN_so_far``) and total (``COLUMN_in_all``) for each of ``columns``.

    ``block`` must be non-decreasing in ``order_by`` order. Rows are summed within their block and only the block
    totals go through the per-key window, so a hot key is spread over as many tasks as it has blocks.
    Pass None only if every key is known to have few rows.
    """

    def build_window_sums(running_window: WindowSpec) -> list[Column]:
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windows = {"so_far": running_window, "in_all": full_window}
        return [
            F.sum(name).over(w).alias(f"{name}_{suffix}")
            for name in columns
            for suffix, w in windows.items()
        ]

    if block is None:
        return df.select("*", *build_window_sums(cumulative_window(keys, *order_by)))
    rows_with_block = staged(df.withColumn("_block", block))
    block_keys = [*keys, "_block"]
    block_totals = rows_with_block.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    cumulative_totals = block_totals.select(
        "*", *build_window_sums(cumulative_window(keys, "_block"))
    )
    offsets = cumulative_totals.withColumns(
        {f"{c}_so_far": F.col(f"{c}_so_far") - F.col(c) for c in columns}
    )
    block_window = cumulative_window(block_keys, *order_by)
    running_sums = {
        f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(block_window)
        for c in columns
    }
    return (
        null_safe_join(rows_with_block, offsets.drop(*columns), block_keys)
        .withColumns(running_sums)
        .drop("_block")
    )


def with_value_ranks(
    histogram: DataFrame, keys: Sequence[str], block_width: int | None
) -> DataFrame:
    """Add cumulative counts to a histogram of ``rows`` per key and ``value``, for ``percentile`` and ``median``.

    ``block_width`` may be None for low-cardinality values, such as whole minutes.
    """
    block = F.floor(F.col("value") / block_width) if block_width else None
    return with_running_sums(histogram, keys, ["value"], ["rows"], block)


def value_at(rank: Column) -> Column:
    """Aggregate ``with_value_ranks`` output to the value at a 1-based ``rank`` in ascending order."""
    return F.min(F.when(F.col("rows_so_far") >= rank, F.col("value")))


def percentile(percent: int) -> Column:
    """Aggregate ``with_value_ranks`` output to the nearest-rank percentile, at rank ``ceil(n * percent / 100)``."""
    return value_at(trunc_div(F.col("rows_in_all") * percent + 99, 100))


def median() -> Column:
    """Aggregate ``with_value_ranks`` output to the middle value, or the mean of the two middle values."""
    upper_middle = value_at(trunc_div(F.col("rows_in_all"), 2) + 1)
    return (percentile(50).cast("double") + upper_middle) / 2
