"""Joins and aggregations by key that treat null as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName
from tripflow.session import enable_skew_join_optimization
from tripflow.sources.scratch import stage_with_total

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Size of one id in a broadcast hash table.
BYTES_PER_ID = 32


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicate keys."""


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def total_bytes(*columns: ColumnOrName) -> Column:
    """Sum the JSON-serialized size of ``columns``, which fully accounts for long strings and nested values."""
    return F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*columns)))))


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is within the size limit.

    The size is measured unless ``size_bytes`` gives an upper bound. Larger DataFrames fall back to a shuffle join,
    where adaptive execution splits skewed keys. Measuring evaluates ``df`` once, so materialize it first if costly.
    """
    if size_bytes is None:
        size_bytes = df.agg(total_bytes("*")).first()[0]
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    enable_skew_join_optimization(df.sparkSession)
    return df


def stage_lookup_table(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Stage ``df`` as a lookup table, with a broadcast hint if the sum of ``row_bytes`` is within the limit."""
    return broadcast_if_small(*stage_with_total(df, row_bytes, "lookup"))


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest tuple of ``order_by`` columns per key (nulls sort lowest), plus any ``aggregates``.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def get_recency_order(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Return the sort columns that determine the latest row: ``created_at``, then non-key columns as tiebreakers."""
    return [
        "created_at",
        *(name for name in columns if name != "created_at" and name not in keys),
    ]


def require_unique(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count, raising ``DuplicateKeyError`` if any key is duplicated."""
    key_counts = df.groupBy(*keys).count()
    distinct_count, duplicate_count = key_counts.agg(
        F.count("*"), F.count_if(F.col("count") > 1)
    ).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} values of ({', '.join(keys)}) have more than one row"
        )
    return distinct_count


def exclude_known_ids(
    rows: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Return the ``rows`` whose id is not in ``existing``. Input just grouped by id is not shuffled again."""
    return rows.join(existing.select(id_column).distinct(), id_column, "left_anti")


def exclude_known_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Null-safe anti join ``rows`` against ``existing`` on all columns of ``existing``, preserving duplicates."""
    return null_safe_join(rows, existing.distinct(), existing.columns, "left_anti")
