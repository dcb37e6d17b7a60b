"""Split a corpus into contiguous shards of near-equal size using global prefix sums of row sizes.

Keys and sizes are range-partitioned, and the partition totals give each partition's byte offset. A row's global
offset then needs only a running sum within its own partition, so no task has to process a whole shard and the
texts are shuffled once.
"""

import json
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.exact import trunc_div
from tripflow.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    unnest_documents,
    text_or_empty,
)
from tripflow.operators.running import cumulative_window
from tripflow.sources.scratch import release_staged, stage_with_total

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 16


def document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame, num_shards: int, partition_bytes: int = 2**27
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it, ordered by ``doc_id``.

    Shard boundaries are evenly spaced, and each row goes to the shard containing its middle byte. A shard
    therefore deviates from its target size by at most the largest ``document_size``, and is empty only if a single
    row exceeds that target. Null ids sort first, ties are broken by text hash, and duplicate rows get consecutive
    positions. Null text is sized as empty text. The package conventions for extra columns and empty tables apply.

    Collects one total per ``partition_bytes`` of the corpus to the driver.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = documents.select(
        *key_columns(), document_size().alias("size"), F.struct("*").alias("document")
    )
    sizes, total_bytes = stage_with_total(rows.drop("document"), F.col("size"))
    num_partitions = max(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_bytes / partition_bytes),
    )
    by_partition = sizes.repartitionByRange(num_partitions, *DOCUMENT_KEY).groupBy(
        F.spark_partition_id()
    )
    partition_stats = sorted(
        by_partition.agg(
            F.min(F.struct(*DOCUMENT_KEY)), F.count("*"), F.sum("size")
        ).collect()
    )
    _, first_keys, row_counts, byte_counts = (
        zip(*partition_stats) if partition_stats else [()] * 4
    )

    partition_id = _binary_search_floor(
        [key.asDict() for key in first_keys], F.struct(*DOCUMENT_KEY)
    )
    window = cumulative_window(["partition"], *DOCUMENT_KEY)

    def global_prefix_sum(value: Column, partition_totals: tuple[int, ...]) -> Column:
        return _array_literal([*accumulate(partition_totals, initial=0)], "long")[
            F.col("partition")
        ] + F.sum(value).over(window)

    def with_shard_and_rank(df: DataFrame) -> DataFrame:
        doubled_midpoint = (
            2 * global_prefix_sum(F.col("size"), byte_counts) - F.col("size")
        ).cast("decimal(20,0)")
        shard = trunc_div(doubled_midpoint * num_shards, 2 * max(total_bytes, 1)).cast(
            "int"
        )
        partitioned = df.withColumn("partition", partition_id).repartitionById(
            num_partitions, "partition"
        )
        return partitioned.withColumns(
            {"shard": shard, "rank": global_prefix_sum(F.lit(1), row_counts)}
        )

    first_ranks = dict(
        with_shard_and_rank(sizes).groupBy("shard").min("rank").collect()
    )
    release_staged(sizes)
    slot = (
        F.col("rank")
        - _array_literal(
            [first_ranks.get(shard) for shard in range(num_shards)], "long"
        )[F.col("shard")]
    )
    return unnest_documents(with_shard_and_rank(rows), shard=F.col("shard"), slot=slot)


def write_shards(documents: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write Parquet to a new ``path``, partitioned into ``shard=N`` directories, and return the stored rows."""
    sharded = assign_shards(documents, num_shards)
    sharded.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _binary_search_floor(sorted_keys: list[dict], key: Column) -> Column:
    """Return the index of the last document key that is at most ``key``, or 0 if there is none."""
    bounds = _array_literal(sorted_keys, "struct<doc_id: long, text_hash: long>")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(sorted_keys).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= key, index + step
        ).otherwise(index),
    )
