"""Find benchmark text in a training corpus using a positional index of the corpus.

The index is built once and reused across benchmarks. Only the posting lists of benchmark terms are shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.documents import text_or_empty
from tripflow.llm.inverted_index import PositionalIndex
from tripflow.llm.phrase_search import Segment, Windows
from tripflow.llm.sharding import assign_shards, document_size
from tripflow.llm.tasks import map_groups
from tripflow.sources.scratch import staged

_MATCH_SCHEMA = "segment long, doc_no int, doc_id long, item_id string, start long, end long, exact boolean"


def find_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return matches of ``benchmark`` (item_id, text) as ``doc_id``, ``item_id``, ``start``, ``end`` and ``exact``.

    Each item is queried by its n-grams of ``window`` words, or in full if it is shorter; null or wordless items
    match nothing. Exact matches are phrase matches. A positive ``slop`` also enables proximity matches: the words
    in order, with up to ``slop`` other words between them. Overlapping or adjacent matches of the same item and
    type are merged into one word span [``start``, ``end``). ``segment`` and ``doc_no`` identify the indexed row.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item, each searched in all segments.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    blocks = _iter_item_blocks(
        benchmark.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ),
        block_bytes,
    )
    block_windows = (
        Windows.of_items(
            b["item_id"].combine_chunks(), b["text"].combine_chunks(), window
        )
        for b in blocks
    )
    return reduce(
        DataFrame.union,
        (_search_index(index, windows, slop) for windows in block_windows),
    )


def compute_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, **options
) -> DataFrame:
    """Return the key, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by any span from ``find_matches``, to which ``options`` are forwarded.
    ``item_ids`` holds the distinct ids of matched items, sorted as strings; items with a null id count towards
    ``n_hit`` but are not listed. Null or empty text has no words. Rows are evaluated independently, regardless of
    id, and other columns are ignored. An empty benchmark flags no documents, and an empty corpus returns no rows.
    """

    def accumulate_coverage(acc, span):
        new_words = F.greatest(span.end - F.greatest(span.start, acc.reach), F.lit(0))
        return F.struct(
            (acc.words + new_words).alias("words"),
            F.greatest(acc.reach, span.end).alias("reach"),
        )

    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    matches_by_doc = find_matches(index, benchmark, window, **options).groupBy(
        "segment", "doc_no"
    )
    hits = matches_by_doc.agg(
        F.aggregate(
            spans, F.expr("struct(0L AS words, 0L AS reach)"), accumulate_coverage
        ).words.alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(hits, ["segment", "doc_no"], "left")
        .withColumns(
            {
                "n_hit": F.zeroifnull("n_hit"),
                "item_ids": F.coalesce("item_ids", F.array()),
            }
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
        .drop("segment", "doc_no")
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    n_blocks = ceil((items.agg(F.sum(document_size())).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        yield items.toArrow()
        return
    sharded = staged(
        assign_shards(items.withColumn("doc_id", F.xxhash64("item_id")), n_blocks)
    )
    for block in range(n_blocks):
        yield sharded.filter(F.col("shard") == block).select(*items.columns).toArrow()


def _search_index(index: PositionalIndex, windows: Windows, slop: int) -> DataFrame:
    spark = index.rows.sparkSession
    broadcast_windows = spark.sparkContext.broadcast(windows)

    def search_segment(rows: pa.Table) -> pa.Table:
        return Segment(rows, broadcast_windows.value).matches(slop)

    # Words are never empty, so the empty string is a safe join key for the segment metadata rows.
    query_terms = spark.createDataFrame(
        pa.table({"wanted": pa.concat_arrays([windows.terms, pa.array([""])])})
    )
    postings = index.rows.join(
        F.broadcast(query_terms),
        F.coalesce("term", F.lit("")) == F.col("wanted"),
        "left_semi",
    )
    matches = staged(
        map_groups(postings, "segment", search_segment, _MATCH_SCHEMA), "matches"
    )
    broadcast_windows.unpersist()
    return matches
