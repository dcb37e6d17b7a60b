"""Feature extraction for the document classifier: text shape statistics and terms (words and stems)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.tasks import (
    splitmix64,
    lengths_to_offsets,
    strings_to_buffers,
    run_indices,
    run_sums,
    hash_strings,
)

# Each pattern defines a feature: the fraction of a text's words that match it.
_WORD_SHAPE_PATTERNS = {
    "shouted": r"^\P{L}*\p{Lu}{2}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "short": r"^\P{L}*\p{L}{1,3}\P{L}*$",
    "without_letters": r"^\P{L}+$",
    "with_digits": r"\p{N}",
    "with_symbols": r"""[^\p{L}\p{M}\p{N}.,;:!?'"()-]""",
    "with_piled_punctuation": r"[^\p{L}\p{M}\p{N}]{2}",
    "ending_a_sentence": r"[\p{L}\p{N}][.!?]$",
}
SHAPE_FEATURES = [
    *_WORD_SHAPE_PATTERNS,
    "stutter",
    "repeated_words",
    "repeated_triples",
    "word_length",
    "words",
]

# Stems are byte prefixes of a word. They let the model generalise to its inflections and compounds.
_STEM_BYTES = range(3, 9)
# Unrelated words share stems by chance, so full strength requires one occurrence of a stem per this many words.
_WORDS_PER_STEM_USE = 100


@dataclass(frozen=True)
class Features:
    """Dense shape features and sparse term features for a batch of texts.

    ``shape`` has one row per text. Text ``holders[n]`` contains ``terms[n]`` with ``strengths[n]``, at most 1.
    """

    shape: np.ndarray
    holders: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["Features"]) -> "Features":
        """Concatenate feature batches in order, offsetting their text indices."""
        if not parts:
            return cls(
                np.zeros((0, len(SHAPE_FEATURES))),
                np.zeros(0, np.int32),
                np.zeros(0, np.int64),
                np.zeros(0),
            )
        offsets = accumulate((len(part.shape) for part in parts), initial=0)
        fields = (
            (part.shape, part.holders + offset, part.terms, part.strengths)
            for part, offset in zip(parts, offsets)
        )
        return cls(*map(np.concatenate, zip(*fields)))


def extract_text_features(texts: pa.Array) -> Features:
    """Extract features from complete, non-null texts. Each distinct token in the batch is processed once."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = token_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(token_lists).to_numpy()
    tokens = encoded.dictionary
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(lengths)
    text_ids, positions = run_indices(lengths)

    def fraction_per_text(
        ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(ids, weights, len(texts)) / lengths

    text_token_pairs, pair_counts = np.unique(
        text_ids << 32 | codes, return_counts=True
    )
    pair_text_ids = text_token_pairs >> 32
    pair_codes = text_token_pairs & 0xFFFFFFFF
    shape_masks = [
        np.asarray(pc.match_substring_regex(tokens, pattern))
        for pattern in _WORD_SHAPE_PATTERNS.values()
    ]
    trigrams = (
        splitmix64(
            splitmix64(codes[:-2].astype(np.int64) << 32 | codes[1:-1])
            ^ codes[2:].astype(np.uint64)
        )
        >> 32
    )
    trigrams = np.sort(
        (text_ids[2:] << 32 | trigrams.astype(np.int64))[positions[2:] >= 2]
    )
    shape_features = [
        *(
            fraction_per_text(pair_text_ids, pair_counts * mask[pair_codes])
            for mask in shape_masks
        ),
        fraction_per_text(
            text_ids[1:][(codes[1:] == codes[:-1]) & (positions[1:] > 0)]
        ),
        1 - fraction_per_text(pair_text_ids),
        fraction_per_text(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 32),
        np.log1p(run_sums(pc.utf8_length(tokens).to_numpy()[codes], offsets) / lengths)
        / 2,
        np.log(lengths) / 10,
    ]

    words = pc.utf8_lower(
        pc.replace_substring_regex(tokens, r"[^\p{L}\p{N}]+", "")
    ).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    text_word_pairs, inverse = np.unique(
        pair_text_ids << 32 | np.argsort(order)[words.indices.to_numpy()][pair_codes],
        return_inverse=True,
    )
    frequencies = np.bincount(inverse, pair_counts / lengths[pair_text_ids])
    terms = _extract_terms(
        words.dictionary.take(order),
        (text_word_pairs >> 32).astype(np.int32),
        text_word_pairs & 0xFFFFFFFF,
        frequencies,
    )
    return Features(np.column_stack(shape_features), *map(np.concatenate, zip(*terms)))


def _extract_terms(
    words: pa.Array, text_ids: np.ndarray, word_ids: np.ndarray, frequencies: np.ndarray
) -> Iterator[tuple]:
    """Yield (text indices, terms, strengths) for whole words, then for the stems of each length.

    Word ``word_ids[n]`` has relative frequency ``frequencies[n]`` in text ``text_ids[n]``. Each text's words must
    be sorted in byte order, so that words sharing a stem are adjacent.
    """
    yield text_ids, hash_strings(words)[word_ids], np.ones(len(word_ids), np.float32)
    data, offsets = strings_to_buffers(words)
    word_lengths = np.diff(offsets)
    stems = np.zeros(len(words), np.int64)
    for stem_length in range(1, _STEM_BYTES.stop):
        has_stem = word_lengths >= stem_length
        stems[has_stem] = (
            stems[has_stem] << 8 | data[offsets[:-1][has_stem] + stem_length - 1]
        )
        if stem_length in _STEM_BYTES:
            mask = has_stem[word_ids]
            text_ids = text_ids[mask]
            word_ids = word_ids[mask]
            frequencies = frequencies[mask]
            starts = np.flatnonzero(
                np.diff(text_ids, prepend=-1) | np.diff(stems[word_ids], prepend=0)
            )
            strengths = np.minimum(
                np.add.reduceat(frequencies, starts) * _WORDS_PER_STEM_USE, 1
            )
            yield text_ids[starts], stems[word_ids[starts]], strengths.astype(
                np.float32
            )
