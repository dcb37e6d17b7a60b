"""Deterministic, exact-size stratified sampling that is independent of row order and partitioning.

Each row gets a uniform draw from a hash of its content and its copy number, so exact duplicates are sampled
independently. Each stratum's sample consists of the rows with the smallest draws. Only draws below a conservative
threshold are ranked (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013), and full rows are
shuffled only after they are selected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.exact import sum_or_zero
from tripflow.operators.keyed import (
    BYTES_PER_ID,
    broadcast_if_small,
    null_safe_join,
    total_bytes,
)
from tripflow.operators.running import with_running_sums
from tripflow.sources.scratch import staged

# Each task numbers at most this many copies of a row, or ranks about this many draws of a stratum.
_CHUNK = 1_000_000


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    size: Callable[[Column], Column],
    id_column: str,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample ``min(n, size(n))`` rows without replacement from each stratum of ``n`` rows.

    Adds ``stratum_rows``, ``sample_rows`` and ``sample_no``. ``id_column`` can be any non-null id; it disambiguates
    hash collisions. ``margin``, in standard deviations, affects only performance: if too few draws fall below
    the threshold, sampling is retried with a larger margin and yields the same sample.
    """
    stratum_counts = rows.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    sample_size = F.least("stratum_rows", size(F.col("stratum_rows"))).alias(
        "sample_rows"
    )
    allocation = staged(
        stratum_counts.select(
            "*", sample_size, F.monotonically_increasing_id().alias("_stratum")
        )
    )
    target_count, allocation_bytes = allocation.agg(
        sum_or_zero("sample_rows"), total_bytes("*")
    ).first()
    allocation = broadcast_if_small(allocation, allocation_bytes)

    # xxhash64 skips nulls, so include a null mask in the hash.
    content_hash = F.xxhash64(
        F.lit(seed), *rows.columns, F.array(*map(F.isnull, rows.columns))
    )
    hashed_rows = null_safe_join(
        rows.withColumn("_content", content_hash), allocation, strata
    )
    row_keys = [id_column, "_content"]
    copies = _explode_copies(hashed_rows.groupBy("_stratum", *row_keys).count()).join(
        allocation.drop(*strata), "_stratum"
    )
    while True:
        sampled = staged(_select_smallest_draws(copies, row_keys, margin))
        sampled_count, duplicate_count = sampled.agg(
            F.count("*"), F.count_if(F.col("_copy") > 1)
        ).first()
        if sampled_count >= target_count:
            break
        margin = 4 * margin + 1

    # The first copy's draw can be recomputed from the row itself; only later copies need a lookup.
    duplicate_keys = (
        sampled.filter(F.col("_copy") > 1)
        .select(*row_keys, F.lit(True).alias("_later"))
        .distinct()
    )
    candidates = hashed_rows.join(
        broadcast_if_small(duplicate_keys, duplicate_count * 2 * BYTES_PER_ID),
        row_keys,
        "left",
    )
    candidates = candidates.filter(
        F.col("_later") | (_draw(F.lit(1)) < _sampling_threshold(margin))
    ).distinct()
    return candidates.join(sampled, row_keys).select(
        *rows.columns, "stratum_rows", "sample_rows", "sample_no"
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Explode counts into one row per copy, numbered by ``_copy``. Heavily duplicated rows are split across tasks."""
    single_chunk = row_counts.filter(F.col("count") <= _CHUNK).withColumn(
        "_first", F.lit(1)
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), "count", F.lit(_CHUNK)))
    multi_chunk = row_counts.filter(F.col("count") > _CHUNK).withColumn(
        "_first", chunk_starts
    )
    repartitioned = multi_chunk.repartition(
        row_counts.sparkSession.sparkContext.defaultParallelism, "_content", "_first"
    )
    copy_numbers = F.sequence(
        "_first", F.least("count", F.col("_first") + (_CHUNK - 1))
    )
    return (
        single_chunk.unionByName(repartitioned)
        .withColumn("_copy", F.explode(copy_numbers))
        .drop("_first", "count")
    )


def _select_smallest_draws(
    copies: DataFrame, row_keys: Sequence[str], margin: float
) -> DataFrame:
    candidates = copies.withColumns({"_draw": _draw(F.col("_copy")), "_one": F.lit(1)})
    candidates = candidates.filter(F.col("_draw") < _sampling_threshold(margin))
    block = F.floor(F.col("_draw") * F.col("stratum_rows") / _CHUNK)
    ranked = with_running_sums(
        candidates, ["_stratum"], ["_draw", *row_keys, "_copy"], ["_one"], block
    )
    selected = ranked.filter(F.col("_one_so_far") <= F.col("sample_rows"))
    return selected.select(*row_keys, "_copy", F.col("_one_so_far").alias("sample_no"))


def _draw(copy: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("_content", copy.cast("long")), 11) / float(
        2**53
    )


def _sampling_threshold(margin: float) -> Column:
    return (
        F.col("sample_rows") + margin * F.sqrt("sample_rows") + margin**2
    ) / F.col("stratum_rows")
