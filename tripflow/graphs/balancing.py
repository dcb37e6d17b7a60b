"""Iterative proportional fitting of a sparse matrix."""

from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.graphs import join_node_values
from tripflow.sources.scratch import release_staged, staged

_ITERATIONS_PER_JOB = 8


def balance_matrix(entries: DataFrame, num_sweeps: int) -> DataFrame:
    """Add a ``balanced`` column to ``entries`` (source, target, weight, source_goal, target_goal).

    Each sweep scales the entries to match the source marginals (``source_goal``), then the target marginals
    (``target_goal``); entries that sum to 0 stay 0. A balanced entry is its weight times a source factor and a
    target factor, so only the scaling factors are updated and the matrix itself is never rewritten.
    """
    if num_sweeps < 1:
        raise ValueError("balancing needs at least one sweep")
    entries = staged(entries)
    scaled_sum = F.sum(F.col("weight") * F.col("factor"))
    factor_exprs = {
        side: F.zeroifnull(F.try_divide(F.max(f"{side}_goal"), scaled_sum)).alias(
            "factor"
        )
        for side in ("source", "target")
    }

    def update_factors(factors: DataFrame, fixed_side: str, side: str) -> DataFrame:
        return (
            join_node_values(entries, factors, fixed_side)
            .groupBy(side)
            .agg(factor_exprs[side])
        )

    staged_factors = factors = entries.groupBy("target").agg(F.lit(1.0).alias("factor"))
    num_steps = 2 * num_sweeps - 1
    for step, sides in enumerate(
        islice(cycle([("target", "source"), ("source", "target")]), num_steps), start=1
    ):
        factors = update_factors(factors, *sides)
        if step % _ITERATIONS_PER_JOB == 0 or step == num_steps:
            factors = staged(factors)
            release_staged(staged_factors)
            staged_factors = factors

    with_source_factor = join_node_values(
        entries, factors.withColumnRenamed("factor", "source_factor"), "source"
    )
    with_both_factors = join_node_values(
        with_source_factor, update_factors(factors, "source", "target"), "target"
    )
    balanced = F.col("weight") * F.col("source_factor") * F.col("factor")
    return with_both_factors.select(*entries.columns, balanced.alias("balanced"))
