"""Tokenize texts map-side using a two-tier pre-token lookup.

The first tier is a compact hash table of frequent pre-tokens, built once and broadcast. Misses are encoded by the
tokenizer and cached in the Python worker. Only each task's top counts are shuffled, to build the table. The
contents of the two tiers affect performance but never the results.
"""

from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tasks import Batches, map_batches, hash_strings, iter_text_chunks
from tripflow.llm.vocabulary import Vocabulary

_MAX_CACHED_KEY_BYTES = 64


@dataclass(frozen=True)
class TierSizes:
    """Entry limits that bound memory use. ``table_entries`` also caps the number of counts each task emits."""

    table_entries: int = 2**18
    cache_entries: int = 2**18


@dataclass(frozen=True)
class LookupValueSpec:
    """How to convert a pre-token's ids to a lookup value, and the Arrow type of that value."""

    of_ids: Callable[[list[int]], int | bytes]
    kind: pa.DataType


def _ids_to_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


LENGTHS = LookupValueSpec(len, pa.int32())
IDS = LookupValueSpec(_ids_to_bytes, pa.large_binary())


class CompactHashTable:
    """An open-addressing hash set of strings, backed by flat arrays for vectorized lookups."""

    def __init__(self, keys: pa.Array):
        self._keys = keys
        self._slots = np.full(2 * len(keys) + 1, -1, np.int32)
        pending = np.arange(len(keys))
        slots = hash_strings(keys) % len(self._slots)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the keys, or -1 if it is missing."""
        indices = np.full(len(strings), -1)
        pending = np.arange(len(strings))
        slots = hash_strings(strings) % len(self._slots)
        while (is_occupied := self._slots[slots] >= 0).any():
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            is_match = np.asarray(
                pc.equal(self._keys.take(self._slots[slots]), strings.take(pending))
            )
            indices[pending[is_match]] = self._slots[slots[is_match]]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return indices


class TwoTierLookup:
    """A static table of frequent pre-tokens plus a per-worker cache that is cleared when full."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        frequent_keys: pa.Array,
        spec: LookupValueSpec,
        cache_entries: int,
    ):
        self._vocabulary, self._entry = vocabulary, spec
        self._table, self._entries = CompactHashTable(frequent_keys), pa.array(
            self._encode(frequent_keys.to_pylist()), spec.kind
        )
        self._cache = {}
        self._cache_entries = cache_entries

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the lookup value of every pre-token and each text's start offset into those values."""
        pre_tokens, offsets = self._vocabulary.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        indices = self._table.find(encoded.dictionary)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._entries) + np.arange(len(misses))
        values = pa.concat_arrays(
            [
                self._entries,
                self._through_cache(encoded.dictionary.take(misses).to_pylist()),
            ]
        )
        return values.take(indices).take(encoded.indices), offsets

    def _through_cache(self, pre_tokens: list[bytes]) -> pa.Array:
        values = list(map(self._cache.get, pre_tokens))
        misses = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            misses, self._encode([pre_tokens[index] for index in misses])
        ):
            values[index] = value
            if len(self._cache) >= self._cache_entries:
                self._cache.clear()
            if len(pre_tokens[index]) <= _MAX_CACHED_KEY_BYTES:
                self._cache[pre_tokens[index]] = value
        return pa.array(values, self._entry.kind)

    def _encode(self, pre_tokens: list[bytes]) -> list:
        return [*map(self._entry.of_ids, map(self._vocabulary.encode, pre_tokens))]


def broadcast_lookup(
    texts: DataFrame, tokenizer_path: str, spec: LookupValueSpec, sizes: TierSizes
) -> Broadcast:
    """Build and broadcast a ``TwoTierLookup`` for the non-null ``text`` column. Table keys are at most 64 bytes."""
    vocabulary = Vocabulary(tokenizer_path)
    lookup = TwoTierLookup(
        vocabulary,
        _find_frequent_pretokens(texts, vocabulary, sizes.table_entries),
        spec,
        sizes.cache_entries,
    )
    return texts.sparkSession.sparkContext.broadcast(lookup)


def _find_frequent_pretokens(
    texts: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.Array:
    """Return up to ``limit`` frequent pre-tokens by merging per-task top counts from one pass over all texts."""
    counts = map_batches(
        texts.select("text"),
        partial(_count_top_pretokens, vocabulary, limit),
        "pre_token binary, n long",
    )
    top_k = (
        counts.groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "pre_token")
        .limit(limit)
    )
    return top_k.toArrow()["pre_token"].combine_chunks().cast(pa.large_binary())


def _count_top_pretokens(
    vocabulary: Vocabulary, limit: int, batches: Batches
) -> Batches:
    buffer = []
    for chunk in iter_text_chunks(batches):
        pre_tokens, _ = vocabulary.pre_tokens(chunk["text"])
        counts = pa.record_batch(
            pre_tokens.value_counts().flatten(), ["pre_token", "n"]
        )
        buffer.append(
            counts.filter(
                pc.less_equal(
                    pc.binary_length(counts["pre_token"]), _MAX_CACHED_KEY_BYTES
                )
            )
        )
        if sum(map(len, buffer)) > 2 * limit:
            buffer = [_merge_counts(buffer, limit)]
    if buffer:
        yield _merge_counts(buffer, limit)


def _merge_counts(counts: list[pa.RecordBatch], limit: int) -> pa.RecordBatch:
    """Merge counts into a Misra-Gries summary, decrementing all equally until at most ``limit`` remain positive.

    Regardless of input order, each count is underestimated by at most ``total / (limit + 1)``.
    """
    combined = pa.concat_batches(counts)
    encoded = combined["pre_token"].dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), combined["n"].to_numpy()).astype(
        np.int64
    )
    if len(totals) > limit:
        totals -= np.partition(totals, -limit - 1)[-limit - 1]
    return pa.record_batch({"pre_token": encoded.dictionary, "n": totals}).filter(
        totals > 0
    )
