"""Count the tokens of every document map-side, after one pass that finds the frequent pre-tokens."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.documents import select_keyed_texts
from tripflow.llm.tasks import Batches, map_batches, run_sums, iter_text_chunks
from tripflow.llm.token_lookup import LENGTHS, TierSizes, broadcast_lookup


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    tiers: TierSizes = TierSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) per row.

    ``tokenizer_path`` is a file readable by ``Vocabulary``. Counts are summed over pre-tokens and exactly match
    the tokenizer library's count for the whole text. Null or empty text has zero bytes and tokens. Rows are
    counted independently, regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(documents).select("doc_id", "text")
    lookup = broadcast_lookup(texts, tokenizer_path, LENGTHS, tiers)

    def count(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            lengths, offsets = lookup.value(chunk["text"])
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            n_tokens = run_sums(lengths.to_numpy(), offsets)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    counts = map_batches(texts, count, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
