"""A positional inverted index of a corpus, stored as one Parquet table.

The index is partitioned by document: a *segment* covers a few megabytes of consecutive texts and has one posting
list per term. Building it therefore needs no shuffle, and posting lists stay short even for the most frequent terms.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.documents import DOCUMENT_KEY, select_keyed_texts
from tripflow.llm.tasks import (
    Batches,
    buffers_to_strings,
    map_batches,
    lengths_to_offsets,
    strings_to_buffers,
    iter_text_chunks,
)
from tripflow.sources.scratch import create_scratch_folder

# A row with a non-null term holds that term's posting list. The null-term row holds the segment metadata: the
# document keys, and each document's start position followed by the end position of the last document.
_SCHEMA = "segment long, term string, positions array<int>, keys array<struct<doc_id: long, text_hash: long>>"

# Maps each word byte to its normalised (lowercase) value, and each separator byte to 0.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index whose positions are zero-based word offsets within a segment."""

    rows: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str | None = None, segment_bytes: int = 10**7
    ) -> "PositionalIndex":
        """Index every word of every row, and write the index to a new ``path`` (scratch storage by default)."""
        spark = documents.sparkSession
        path = path or f"{create_scratch_folder(spark, 'index')}/rows"
        index_rows = map_batches(
            select_keyed_texts(documents),
            partial(_build_segments, segment_bytes),
            _SCHEMA,
        )
        # These options make Parquet delta-encode the positions.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        index_rows.write.options(**write_options).parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, ``doc_no`` within that segment, document key and ``n_words``."""
        doc_offsets = F.col("positions")
        entries = F.transform(
            "keys",
            lambda key, i: key.withField(
                "n_words", (doc_offsets[i + 1] - doc_offsets[i]).cast("long")
            ),
        )
        exploded = self.rows.filter(F.isnull("term")).select(
            "segment", F.posexplode(entries).alias("doc_no", "entry")
        )
        return exploded.select("segment", "doc_no", "entry.*")


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into one dictionary-encoded array of words, and return it with each text's offset into it.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """
    data, offsets = strings_to_buffers(texts)
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_word = normalised > 0
    is_start = np.concatenate([[True], ~in_word])
    is_start[offsets] = True
    is_start = is_start[:-1] & in_word
    word_bytes = normalised[in_word]
    words = buffers_to_strings(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words.view(pa.large_string()).dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_start), offsets
    )


def _build_segments(segment_bytes: int, batches: Batches) -> Batches:
    for segment_no, chunk in enumerate(iter_text_chunks(batches, segment_bytes)):
        words, doc_offsets = split_words(chunk["text"])
        terms = words.dictionary.cast(pa.string())
        term_ids = words.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
        posting_offsets = lengths_to_offsets(
            np.append(np.bincount(term_ids), len(doc_offsets))
        )
        key_offsets = np.append(np.zeros(len(terms) + 1, int), len(chunk))
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(terms) + 1, TaskContext.get().partitionId() << 32 | segment_no
                ),
                "term": pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
                "positions": pa.ListArray.from_arrays(
                    posting_offsets, np.append(positions, doc_offsets.astype(np.int32))
                ),
                "keys": pa.ListArray.from_arrays(
                    key_offsets, chunk.select(DOCUMENT_KEY).to_struct_array()
                ),
            }
        )
