"""Co-locate each bucket's rows for pairwise comparison, in tiles of bounded size regardless of bucket skew.

An oversized bucket is split into slices, and each pair of slices to compare forms one tile. No rows are dropped
and candidate pairs are never materialised as rows: tasks compare within a tile and emit only the results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tasks import Batches, map_batches
from tripflow.operators.keyed import BYTES_PER_ID, stage_lookup_table

# The ``side`` value for rows that must be compared with every other row in their bucket.
ANY_SIDE = 0


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_rows: int,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, each tile having at most about ``2 * slice_rows`` rows.

    ``df`` must have ``bucket``, ``side`` and ``node`` columns, and is read twice. Two rows in a bucket must be
    compared unless they have the same positive ``side``. ``compare`` receives rows sorted by the added ``tile``
    and ``slice`` columns. Each required pair occurs once, across a tile's two slices or within a single-slice tile.
    """

    def compare_tiles(batches: Batches) -> Batches:
        return map(compare, _rebatch_by_tile(batches))

    tiled = (
        _assign_tiles(df, slice_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "slice")
    )
    return map_batches(tiled, compare_tiles, schema)


def _assign_tiles(df: DataFrame, slice_rows: int) -> DataFrame:
    first_slice = F.shiftleft(F.col("side").cast("long"), 32)
    side_info = F.struct(
        "side",
        first_slice.alias("first"),
        F.ceil(F.col("count") / slice_rows).alias("slices"),
    )
    side_counts = df.groupBy("bucket", "side").count().groupBy("bucket")
    oversized = side_counts.agg(
        F.collect_list(side_info).alias("sides"), F.sum("count").alias("size")
    ).filter(f"size > {slice_rows}")
    with_sides = df.join(
        stage_lookup_table(
            oversized.drop("size"), (F.size("sides") + 1) * 2 * BYTES_PER_ID
        ),
        "bucket",
        "left",
    )

    own_side = F.get(F.filter("sides", lambda other: other.side == F.col("side")), 0)
    own_slice = F.zeroifnull(
        own_side["first"] + F.pmod(F.xxhash64("node"), own_side.slices)
    )
    paired_sides = F.filter(
        "sides", lambda other: (other.side != F.col("side")) | (other.side == ANY_SIDE)
    )
    paired_slices = F.flatten(
        F.transform(
            paired_sides,
            lambda other: F.sequence(other["first"], other["first"] + other.slices - 1),
        )
    )
    replicated = with_sides.withColumn("slice", own_slice).withColumn(
        "met", F.explode(F.coalesce(paired_slices, F.array(F.lit(0))))
    )
    tile_id = F.xxhash64("bucket", F.least("slice", "met"), F.greatest("slice", "met"))
    return replicated.select(*df.columns, "slice", tile_id.alias("tile"))


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles, buffering each batch's last tile because it may continue in the next."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        tile_ids = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
            yield batch[:last_tile_start]
        buffered = [batch[last_tile_start:]]
    yield from buffered
