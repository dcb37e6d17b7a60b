"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripflow.llm.components import with_component_minimum
from tripflow.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_BYTES,
    select_keyed_texts,
    unnest_documents,
    exclude_documents,
    nest_documents,
)
from tripflow.llm.hamming import find_hamming_edges
from tripflow.llm.tasks import Batches, map_batches, iter_text_chunks
from tripflow.operators.keyed import broadcast_if_small, null_safe_join
from tripflow.sources.scratch import staged, stage_with_total

_SEED = 42
# The largest batch whose per-bit counts fit in 16-bit counters.
_SHINGLES_PER_BATCH = 2**16 - 1


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``kept`` and ``text_hash`` per row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes (seed 42), including duplicates. A text with too few words forms a single
    shingle. Null or blank text has fingerprint zero, which is matched like any other.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. ``kept`` flags that document,
    with ties broken by the smallest text hash. Duplicate rows get identical results. Other columns are ignored,
    and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 15"
        )
    schema = "doc_id long, text_hash long, node long"
    fingerprints = staged(
        map_batches(
            select_keyed_texts(documents),
            partial(_fingerprint_batches, shingle_words),
            schema,
        ),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    return with_component_minimum(
        fingerprints, find_hamming_edges(fingerprints, max_distance), sort_key, "first"
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_by_simhash`` cluster, even if it has duplicates."""
    clusters = staged(
        cluster_by_simhash(documents, shingle_words, max_distance).select(
            *DOCUMENT_KEY, "kept"
        )
    )
    duplicate_keys, key_count = stage_with_total(
        clusters.filter("kept")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .select(*DOCUMENT_KEY)
    )
    unique_rows = exclude_documents(
        documents,
        clusters.filter("NOT kept").select(*DOCUMENT_KEY).union(duplicate_keys),
    )
    if not key_count:
        return unique_rows
    duplicate_rows = null_safe_join(
        nest_documents(documents),
        broadcast_if_small(duplicate_keys, key_count * DOCUMENT_KEY_BYTES),
        DOCUMENT_KEY,
        "left_semi",
    )
    deduplicated = duplicate_rows.groupBy(*DOCUMENT_KEY).agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return unique_rows.union(unnest_documents(deduplicated))


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in chunk["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield chunk.select(DOCUMENT_KEY).append_column(
            "node", pa.array(fingerprints, pa.int64())
        )
