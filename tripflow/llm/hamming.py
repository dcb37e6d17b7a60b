"""Link 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds sum to
``max_distance - m + 1``, two fingerprints within ``max_distance`` are within the threshold in some partition,
regardless of the allocation. Thresholds can therefore be chosen per fingerprint: low (or -1 to skip the partition)
where its buckets are dense, and high where they are sparse. Correlated bits are grouped into the same partition,
which concentrates the skew where it can be skipped. Cost estimates affect only performance, never recall.
"""

from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import union_components
from tripflow.llm.tasks import Batches, map_batches, slice_by_weight
from tripflow.llm.tiles import ANY_SIDE, compare_in_tiles
from tripflow.sources.scratch import stage_with_total

# Statistics are tracked per 16-bit word, and a partition spans one or two words.
_WORDS, _WORD_BITS = 4, 16
# Approximate cost of shuffling one probe, measured in candidate verifications.
_PROBE_COST = 200
_ONLY_INDEXED, _ONLY_PROBING = 1, 2
_FINGERPRINTS_PER_TASK = 50_000
_PROBES_PER_BATCH = 2**19


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = 1024
) -> DataFrame:
    """Return enough edges (source, target) to connect all ``node`` values within Hamming distance ``max_distance``."""
    nodes, count = stage_with_total(fingerprints.select("node").distinct())
    nodes = nodes.coalesce(max(1, ceil(count / _FINGERPRINTS_PER_TASK)))
    order = group_correlated_bits(
        _aggregate_counts(nodes, _bit_pair_counts, 64 * 64).reshape(64, 64), count
    )
    histograms = _aggregate_counts(
        nodes, partial(_word_counts, order), _WORDS << _WORD_BITS
    ).reshape(_WORDS, -1)
    plan = ProbePlan(
        order,
        _counts_by_distance(histograms, max_distance),
        _words_per_partition(count, max_distance),
    )
    broadcast_plan = nodes.sparkSession.sparkContext.broadcast(plan)

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            yield from broadcast_plan.value.rows(batch["node"].to_numpy())

    bucketed = map_batches(nodes, assign_buckets, "bucket long, side long, node long")
    return compare_in_tiles(
        bucketed,
        partial(_verify_candidates, max_distance),
        "source long, target long",
        slice_rows,
    )


def group_correlated_bits(cooccurrences: np.ndarray, count: int) -> np.ndarray:
    """Order the bits greedily, so that each is the one most correlated with the preceding bits in its word."""
    means = np.diag(cooccurrences) / max(count, 1)
    stddev = np.sqrt(means * (1 - means))
    covariance = np.abs(cooccurrences / max(count, 1) - np.outer(means, means))
    correlation = covariance / np.maximum(np.outer(stddev, stddev), 1e-12)
    # Like redundant bits, constant bits add no selectivity, so treat them as perfectly correlated.
    correlation[np.ix_(stddev == 0, stddev == 0)] = 1
    order, remaining = [], list(range(64))
    while remaining:
        word = order[len(order) // _WORD_BITS * _WORD_BITS :]
        order.append(
            remaining.pop(
                correlation[np.ix_(remaining, word or remaining)].sum(axis=1).argmax()
            )
        )
    return np.array(order)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint by dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the maximum distance.
    """
    n_partitions, n_levels, count = costs.shape
    min_costs, choices = costs[0], []
    for partition in range(1, n_partitions):
        candidate_costs = [
            costs[partition, : total + 1] + min_costs[total::-1]
            for total in range(n_levels)
        ]
        choices.append(np.stack([cost.argmin(axis=0) for cost in candidate_costs]))
        min_costs = np.stack([cost.min(axis=0) for cost in candidate_costs])
    remaining = np.full(count, n_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit layout and statistics used to choose which buckets each fingerprint probes.

    ``near[word, distance, value]`` counts the fingerprints whose word is at that Hamming distance from the value.
    It uses 1 MB per distance, regardless of the number of fingerprints.
    """

    bit_order: np.ndarray
    near: np.ndarray
    words_per_partition: int

    def rows(self, nodes: np.ndarray) -> Batches:
        """Index each fingerprint in every partition, and probe the other buckets within its thresholds."""
        words = _pack_words(self.bit_order, nodes)
        width = self.words_per_partition * _WORD_BITS
        keys = words.view(f"<u{width // 8}").astype(np.int64)
        for partition, thresholds in enumerate(allocate_thresholds(self._costs(words))):
            buckets = keys[:, partition] | partition << width
            sides = np.where(thresholds < 0, _ONLY_INDEXED, ANY_SIDE)
            yield pa.record_batch({"bucket": buckets, "side": sides, "node": nodes})
            for distance in range(1, thresholds.max(initial=0) + 1):
                flip_masks = _bit_flip_masks(width, distance)
                probe_indices = np.flatnonzero(thresholds >= distance)
                for chunk in slice_by_weight(
                    np.full(len(probe_indices), len(flip_masks)), _PROBES_PER_BATCH
                ):
                    probe_buckets = (
                        buckets[probe_indices[chunk], None] ^ flip_masks
                    ).ravel()
                    probe_nodes = nodes[probe_indices[chunk]].repeat(len(flip_masks))
                    yield pa.record_batch(
                        {
                            "bucket": probe_buckets,
                            "side": np.full(len(probe_buckets), _ONLY_PROBING),
                            "node": probe_nodes,
                        }
                    )

    def _costs(self, words: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus the probe cost, assuming the two words of a partition are independent."""
        candidate_counts = np.stack(
            [self.near[word][:, words[:, word]] for word in range(_WORDS)]
        ).astype(float)
        distances = range(candidate_counts.shape[1])
        if self.words_per_partition == 2:
            low = candidate_counts[::2]
            high = candidate_counts[1::2] / self.near[0, 0].sum(dtype=float)
            candidate_counts = np.stack(
                [(low[:, : d + 1] * high[:, d::-1]).sum(axis=1) for d in distances],
                axis=1,
            )
        probe_counts = np.array(
            [comb(self.words_per_partition * _WORD_BITS, d) for d in distances], float
        )
        return np.pad(
            np.cumsum(candidate_counts + _PROBE_COST * probe_counts[:, None], axis=1),
            [(0, 0), (1, 0), (0, 0)],
        )


def _words_per_partition(count: int, max_distance: int) -> int:
    """Choose one or two words per partition by estimated cost.

    Wider partitions need more probes, but their buckets stay small for billions of fingerprints.
    """

    def estimate_cost(n_words: int) -> float:
        n_partitions = _WORDS // n_words
        width = n_words * _WORD_BITS
        n_probes = sum(
            comb(width, step // n_partitions) for step in range(max_distance + 1)
        )
        return n_probes * (_PROBE_COST + count / 2**width)

    return min(1, 2, key=estimate_cost)


def _aggregate_counts(nodes: DataFrame, count_fn, n_cells: int) -> np.ndarray:
    """Sum the arrays of ``n_cells`` counts that ``count_fn`` returns for each batch of fingerprints."""

    def count_partition(batches: Batches) -> Batches:
        totals = sum(
            (count_fn(batch["node"].to_numpy()) for batch in batches),
            np.zeros(n_cells, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    cell_totals = (
        map_batches(nodes, count_partition, "cell long, total long")
        .groupBy("cell")
        .agg(F.sum("total"))
        .toArrow()
    )
    return np.bincount(cell_totals[0].to_numpy(), cell_totals[1].to_numpy(), n_cells)


def _unpack_bits(nodes: np.ndarray) -> np.ndarray:
    return np.unpackbits(nodes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pack_words(order: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(nodes)[:, order], axis=1, bitorder="little")
    ).view("<u2")


def _bit_pair_counts(nodes: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(nodes).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _word_counts(order: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    cells = _pack_words(order, nodes) + (np.arange(_WORDS) << _WORD_BITS)
    return np.bincount(cells.ravel(), minlength=_WORDS << _WORD_BITS)


def _counts_by_distance(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    counts = np.zeros((_WORDS, max_distance + 1, 1 << _WORD_BITS), np.float32)
    counts[:, 0] = histograms
    for bit in range(_WORD_BITS):
        counts[:, 1:] += counts[:, :-1, np.arange(1 << _WORD_BITS) ^ 1 << bit]
    return counts


@cache
def _bit_flip_masks(width: int, distance: int) -> np.ndarray:
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(width), distance)
        ],
        np.int64,
    )


def _verify_candidates(max_distance: int, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Compare all pairs within each tile, and return an edge from each non-root row to its component root."""
    nodes = tiles["node"].to_numpy()
    tile_ids = tiles["tile"].to_numpy()
    bits = nodes.view(np.uint64)
    labels = np.arange(len(nodes))
    left = np.arange(len(nodes))
    right = np.searchsorted(tile_ids, tile_ids, side="right") - 1
    while (has_more := right > left).any():
        left, right = left[has_more], right[has_more]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        labels = union_components(labels, left[is_match], right[is_match])
        right -= 1
    return pa.record_batch({"source": nodes, "target": nodes[labels]}).filter(
        nodes != nodes[labels]
    )
