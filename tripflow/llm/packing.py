"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

``chunk_documents`` tokenizes documents into chunks (also called pieces), ``pack_chunks`` assigns each chunk a
sequence and offset, and ``assemble_sequences`` concatenates the token ids.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.bin_completion import BinCompletion
from tripflow.llm.documents import select_keyed_texts
from tripflow.llm.tasks import (
    Batches,
    buffers_to_strings,
    map_batches,
    map_groups,
    lengths_to_offsets,
    strings_to_buffers,
    run_indices,
    iter_text_chunks,
)
from tripflow.llm.token_lookup import IDS, TierSizes, broadcast_lookup
from tripflow.sources.scratch import stage_with_total

_TOKEN_ID_DTYPE = np.dtype("<u4")


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    tiers: TierSizes = TierSizes(),
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (binary: little-endian unsigned 32-bit). A document's last chunk may be shorter, and a null or empty text
    produces one chunk containing only ``eos_token_id``. Rows are chunked independently, regardless of ``doc_id``;
    other columns are ignored.
    """
    texts = select_keyed_texts(documents).select("doc_id", "text")
    lookup = broadcast_lookup(texts, tokenizer, IDS, tiers)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in iter_text_chunks(batches):
            entries, entry_offsets = lookup.value(batch["text"])
            data, byte_offsets = strings_to_buffers(entries)
            doc_offsets = byte_offsets[entry_offsets] // _TOKEN_ID_DTYPE.itemsize
            token_ids = np.insert(
                data.view(np.uint32), doc_offsets[1:], eos_token_id
            ).astype(_TOKEN_ID_DTYPE)
            token_counts = np.diff(doc_offsets) + 1
            row_indices, chunk_indices = run_indices(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": buffers_to_strings(
                        token_ids,
                        lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
                    ).cast(pa.binary()),
                }
            )

    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    pieces_per_task: int = 20_000,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, using the fewest sequences the search finds.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed through.
    Chunks are hashed into buckets of about ``pieces_per_task`` rows, each with the length distribution of the whole
    corpus, and each bucket is packed by bin completion. ``steps_per_piece`` only limits the search for a packing
    better than best fit: every row, including duplicates, is always assigned. Empty input returns no rows.
    """
    chunks, n_chunks = stage_with_total(
        chunks.drop("sequence_id", "offset"), purpose="pieces"
    )
    n_buckets = max(1, ceil(n_chunks / pieces_per_task))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = bucket["length"].to_numpy()
        if not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"every piece must have 1 to {capacity} ids")
        bins = BinCompletion(
            lengths, capacity, steps_per_piece * max(len(bucket), 1000)
        ).solve()
        bin_indices, slot_indices = run_indices(np.array([*map(len, bins)]))
        slot_lengths = np.concatenate(bins)
        bucket_offsets = lengths_to_offsets(slot_lengths)[:-1]
        offsets = (
            bucket_offsets - bucket_offsets[np.arange(len(slot_lengths)) - slot_indices]
        )
        # The chunks are sorted by length, so the n-th chunk maps to the n-th shortest slot.
        order = np.argsort(slot_lengths, kind="stable")
        sequence_ids = bin_indices[order] * n_buckets + bucket["sequence_id"][0].as_py()
        packed = bucket.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets[order]])

    # Before packing, sequence_id holds the bucket id. Salting the hash with the file row index avoids skew from
    # null or heavily duplicated document ids.
    bucket_id = F.pmod(
        F.xxhash64("doc_id", "piece", chunks.metadataColumn("_metadata").row_index),
        n_buckets,
    )
    bucketed = chunks.withColumn("sequence_id", bucket_id)
    return map_groups(
        bucketed,
        "sequence_id",
        pack_bucket,
        StructType([*bucketed.schema]).add("offset", "long"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
