"""Search one segment of a positional index for word windows (n-grams) from benchmark items.

Each search starts from the posting list of the window's rarest term. That list is intersected with those of the other
terms, rarest first, each shifted by its offset in the window, so the long lists of frequent terms are only probed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.inverted_index import split_words
from tripflow.llm.tasks import lengths_to_offsets, run_indices, slice_by_weight

_NO_TERM = -1
_CANDIDATES_PER_BATCH = 2**19


@dataclass(frozen=True)
class Windows:
    """Query windows. Row n of ``slots`` is a window of item ``items[n]`` as indices into ``terms``, padded if short."""

    terms: pa.Array
    slots: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of_items(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> "Windows":
        """Build each text's distinct windows of ``width`` words. A shorter text is one window if it has any words."""
        words, text_offsets = split_words(texts)
        lengths = np.diff(text_offsets)
        item_indices, window_starts = run_indices(
            np.maximum(lengths - width + 1, lengths > 0)
        )
        positions = (text_offsets[item_indices] + window_starts)[:, None] + np.arange(
            width
        )
        slots = np.where(
            positions < text_offsets[item_indices + 1, None],
            words.indices.to_numpy().take(positions, mode="clip"),
            _NO_TERM,
        )
        distinct_windows = np.unique(
            np.column_stack([item_indices, slots]).astype(np.int32), axis=0
        )
        return cls(
            words.dictionary.cast(pa.string()),
            distinct_windows[:, 1:],
            distinct_windows[:, 0],
            item_ids,
        )


class Segment:
    """A segment's document metadata and its posting lists for the terms in the query windows."""

    def __init__(self, rows: pa.Table, windows: Windows):
        self._windows = windows
        (metadata,) = rows.filter(pc.is_null(rows["term"])).to_pylist()
        self._number = metadata["segment"]
        self._doc_starts = np.array(metadata["positions"], np.int64)
        self._doc_ids = pa.array(
            [key["doc_id"] for key in metadata["keys"]], pa.int64()
        )
        posting_lists = pa.table(
            {
                "code": pc.index_in(rows["term"], windows.terms),
                "positions": rows["positions"],
            }
        )
        posting_lists = posting_lists.drop_null().sort_by("code")
        term_ids = posting_lists["code"].to_numpy().astype(np.int64)
        lengths = pc.list_value_length(posting_lists["positions"]).to_numpy()
        # Pack all postings into one sorted array of (term, position) keys, with a sentinel at each end.
        postings = (
            np.repeat(term_ids << 32, lengths)
            + pc.list_flatten(posting_lists["positions"]).to_numpy()
        )
        self._postings = np.concatenate([[-(2**62)], postings, [2**62]])
        self._frequencies = np.bincount(
            term_ids, lengths, len(windows.terms) + 1
        ).astype(np.int64)
        self._list_starts = lengths_to_offsets(self._frequencies) + 1
        self._frequencies[_NO_TERM] = 2**31

    def matches(self, slop: int) -> pa.Table:
        """Return the spans per document and item where windows match exactly or with up to ``slop`` extra words."""
        spans = _merge_spans(
            np.hstack(
                [
                    np.zeros((5, 0), np.int64),
                    *map(_merge_spans, self._occurrences(slop)),
                ]
            )
        )
        doc_nos, item_indices, is_exact, starts, ends = spans
        return pa.table(
            {
                "segment": np.full(len(doc_nos), self._number),
                "doc_no": doc_nos.astype(np.int32),
                "doc_id": self._doc_ids.take(doc_nos),
                "item_id": self._windows.item_ids.take(item_indices),
                "start": starts - self._doc_starts[doc_nos],
                "end": ends - self._doc_starts[doc_nos],
                "exact": is_exact.astype(bool),
            }
        )

    def _occurrences(self, slop: int) -> Iterator[np.ndarray]:
        candidate_windows = np.flatnonzero(
            (self._frequencies > 0)[self._windows.slots].all(axis=1)
        )
        slots = self._windows.slots[candidate_windows].astype(np.int64)
        frequency_order = np.argsort(self._frequencies[slots], axis=1)
        rarest_terms = slots[np.arange(len(slots)), frequency_order[:, 0]]
        for batch_slice in slice_by_weight(
            self._frequencies[rarest_terms], _CANDIDATES_PER_BATCH
        ):
            window_indices, posting_indices = run_indices(
                self._frequencies[rarest_terms[batch_slice]]
            )
            window_indices += batch_slice.start
            anchors = (
                self._postings[
                    self._list_starts[rarest_terms[window_indices]] + posting_indices
                ]
                & 0xFFFFFFFF
            )
            for offsets in frequency_order.T[1:]:
                shifts = offsets[window_indices] - frequency_order[window_indices, 0]
                term_ids = slots[window_indices, offsets[window_indices]]
                min_positions = anchors + shifts - slop * (shifts < 0)
                is_match = (term_ids == _NO_TERM) | (
                    self._next(term_ids, min_positions) <= min_positions + slop
                )
                window_indices = window_indices[is_match]
                anchors = anchors[is_match]
            first_positions, last_positions = self._tightest(
                slots[window_indices], frequency_order[window_indices, 0], anchors
            )
            n_extra_words = (
                last_positions
                - first_positions
                + 1
                - (slots[window_indices] != _NO_TERM).sum(axis=1)
            )
            doc_nos = np.searchsorted(self._doc_starts, anchors, side="right") - 1
            is_valid = (
                (n_extra_words <= slop)
                & (first_positions >= self._doc_starts[doc_nos])
                & (last_positions < self._doc_starts[doc_nos + 1])
            )
            yield np.stack(
                [
                    doc_nos,
                    self._windows.items[candidate_windows[window_indices]],
                    n_extra_words == 0,
                    first_positions,
                    last_positions + 1,
                ]
            )[:, is_valid]

    def _tightest(
        self, slots: np.ndarray, anchor_offsets: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive bounds of the shortest span around each anchor that has its window's terms in order."""
        first_positions = anchors.copy()
        last_positions = anchors.copy()
        for offset, term_ids in enumerate(slots.T):
            after_anchor = (offset > anchor_offsets) & (term_ids != _NO_TERM)
            last_positions[after_anchor] = self._next(
                term_ids[after_anchor], last_positions[after_anchor] + 1
            )
        for offset, term_ids in reversed([*enumerate(slots.T)]):
            before_anchor = offset < anchor_offsets
            first_positions[before_anchor] = self._next(
                term_ids[before_anchor], first_positions[before_anchor], step=-1
            )
        return first_positions, last_positions

    def _next(
        self, term_ids: np.ndarray, positions: np.ndarray, step: int = 0
    ) -> np.ndarray:
        """Return each term's first position at or after the given one, or with ``step=-1`` its last position before.

        If there is no such position, the result is an out-of-range sentinel.
        """
        found_positions = self._postings[
            np.searchsorted(self._postings, (term_ids << 32) + positions) + step
        ] - (term_ids << 32)
        return np.clip(found_positions, -(2**31), 2**31)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (document, item, is_exact, start, end) spans that share the first three fields."""
    spans = spans[:, np.lexsort(spans[::-1])]
    group_offsets = np.cumsum(np.diff(spans[:3], prepend=-1).any(axis=0)) << 32
    running_max_end = np.maximum.accumulate(group_offsets + spans[4])
    is_new_span = group_offsets + spans[3] > np.append(-1, running_max_end)[:-1]
    return np.vstack(
        [
            spans[:4, is_new_span],
            (running_max_end - group_offsets)[np.roll(is_new_span, -1)],
        ]
    )
