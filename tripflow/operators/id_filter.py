"""Prefilter a large table by a batch of ids to avoid shuffling non-matching rows."""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName
from tripflow.operators import keyed
from tripflow.sources.scratch import staged

# Maximum number of id ranges in the scan predicate.
_ID_RANGES = 32

# Each Bloom filter block has eight 64-bit lanes. At this load the false positive rate is about 1%.
_LANES = 8
_IDS_PER_BLOCK = 48
# Capacity of 2**18 blocks, which take 25 MB in a broadcast hash table.
IDS_PER_FILTER = 2**18 * _IDS_PER_BLOCK


def id_stats(ids: ColumnOrName) -> Column:
    """Aggregate ``ids`` into a struct of their min, max and count."""
    return F.struct(F.min(ids), F.max(ids), F.count(ids))


def prefilter_by_ids(
    df: DataFrame, ids: DataFrame, stats: Row | None = None
) -> DataFrame:
    """Filter a large table to the rows whose id may be in the single-column DataFrame ``ids``.

    Range predicates on the id let the scan skip row groups. The remaining rows are filtered map-side: by the
    ids themselves if they are few, otherwise by a Bloom filter sized for them. A batch too large for one filter
    is processed range by range. All matches are kept, but false positives are possible, so an exact join must follow.

    Pass a precomputed ``id_stats`` result as ``stats`` to save a pass over the ids.
    """
    (id_column,) = ids.columns
    lowest, highest, count = stats or ids.agg(id_stats(id_column)).first()[0]
    if not count:
        return df.limit(0)
    ranges = (
        [(lowest, highest)]
        if 2 * count > highest - lowest
        else _find_id_ranges(ids, lowest, highest)
    )
    in_range = df.filter(
        " OR ".join(
            f"({id_column} >= {start} AND {id_column} <= {end})"
            for start, end in ranges
        )
    )
    return _build_id_filter(ids, count)(in_range, "left_semi")


def split_by_ids(
    rows: DataFrame, ids: DataFrame, count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows that may match ``ids`` and rows that definitely do not.

    Each row is in exactly one output, along with all rows sharing its id. Rows with a null id go to the first.
    Pass ``count``, the number of non-null ids, to avoid computing it.
    """
    (id_column,) = ids.columns
    null_id_rows = rows.filter(F.isnull(id_column))
    non_null_id_rows = rows.filter(F.isnotnull(id_column))
    # Spark would drop null ids for the semi join only, which would stop the two joins from sharing a broadcast.
    ids = ids.filter(F.isnotnull(id_column))
    if count is None:
        count = ids.count()
    if not count:
        return null_id_rows, non_null_id_rows
    apply_filter = _build_id_filter(ids, count)
    return null_id_rows.unionByName(
        apply_filter(non_null_id_rows, "left_semi")
    ), apply_filter(non_null_id_rows, "left_anti").select(*rows.columns)


def _build_id_filter(
    ids: DataFrame, count: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that semi or anti joins against an id filter small enough to broadcast for any ``count``."""
    (id_column,) = ids.columns
    if count * keyed.BYTES_PER_ID <= keyed.BROADCAST_LIMIT_BYTES:
        return lambda rows, how: rows.join(F.broadcast(ids), id_column, how)
    if count <= IDS_PER_FILTER:
        return lambda rows, how: _apply_bloom_filter(rows, ids, count, how)
    num_passes = ceil(count / IDS_PER_FILTER)
    boundaries = ids.agg(
        F.percentile_approx(id_column, [i / num_passes for i in range(1, num_passes)])
    ).first()[0]
    range_predicates = [
        F.col(id_column).between(start, end - 1)
        for start, end in pairwise(sorted({-(2**63), *boundaries, 2**63}))
    ]

    def filter_by_range(rows: DataFrame, how: str) -> DataFrame:
        results = (
            staged(
                _apply_bloom_filter(
                    rows.filter(predicate), ids.filter(predicate), IDS_PER_FILTER, how
                )
            )
            for predicate in range_predicates
        )
        return reduce(DataFrame.union, results)

    return filter_by_range


def _find_id_ranges(ids: DataFrame, lowest: int, highest: int) -> list[tuple[int, int]]:
    """Split the id range at large gaps, so that one old outlier does not force a scan of all later history."""
    (id_column,) = ids.columns
    buckets = ids.dropna().groupBy(
        F.width_bucket(id_column, F.lit(lowest), F.lit(highest), _ID_RANGES - 1)
    )
    ranges = []
    for start, end in sorted(
        row[1:] for row in buckets.agg(F.min(id_column), F.max(id_column)).collect()
    ):
        if ranges and (start - ranges[-1][1]) * _ID_RANGES < highest - lowest:
            start = ranges.pop()[0]
        ranges.append((start, end))
    return ranges


def _apply_bloom_filter(
    df: DataFrame, ids: DataFrame, count: int, how: str
) -> DataFrame:
    """Semi or anti join against a split-block Bloom filter. Each id hashes to one block and one bit per lane."""
    (id_column,) = ids.columns
    id_value = F.col(id_column).cast("long")
    block_index = F.pmod(F.hash(id_value), ceil(count / _IDS_PER_BLOCK))
    lane_masks = {
        f"_lane_{lane}": F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(F.xxhash64(id_value), 6 * lane).bitwiseAND(63).cast("int"),
        )
        for lane in range(_LANES)
    }
    blocks = ids.groupBy(block_index.alias("_block")).agg(
        *(F.bit_or(mask).alias(lane) for lane, mask in lane_masks.items())
    )
    bit_checks = (
        F.col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items()
    )
    return df.join(
        F.broadcast(blocks),
        reduce(and_, bit_checks, F.col("_block") == block_index),
        how,
    )
