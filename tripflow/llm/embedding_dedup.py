"""Cluster near-duplicate embeddings by verifying and merging candidate pairs from a random-projection forest."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.components import union_components, with_component_minimum
from tripflow.llm.projection_trees import Forest, unit_vectors
from tripflow.llm.tasks import (
    Batches,
    equal_value_slices,
    map_batches,
    lengths_to_offsets,
    run_indices,
    slice_by_weight,
)
from tripflow.llm.tiles import ANY_SIDE, compare_in_tiles
from tripflow.operators.keyed import BYTES_PER_ID, stage_lookup_table
from tripflow.sources.scratch import release_staged, staged

_COMPONENTS_PER_BATCH = 2**17
_INDEX_SCHEMA = "length long, side long, leaves array<long>"
_LINK_SCHEMA = "node long, links long, target long"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    leaf_size: int = 1024,
    sample_components: int = 2**21,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (vec_id, embedding) row.

    Two rows are linked if they share a leaf and their double-precision cosine similarity is at least ``threshold``.
    The forest finds a pair at exactly the threshold with probability ``recall``, and closer pairs more often. It is
    fitted on a random sample of vectors totalling at most ``sample_components`` values; every row is indexed.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true when that id is the row's own.

    Identical vectors, including duplicate rows, are always linked and are indexed once. Vectors that are null, empty
    or zero, or contain a null or non-finite value, are never linked, nor are vectors of different dimensions.
    ``component_id`` is null only if all ids in the component are. Other columns are ignored; empty input returns
    no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64(vector).alias("hash"), F.xxhash64(F.lit(1), vector).alias("check")
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, digest).alias("digest"), vector
    )
    grouped = hashed.dropna(subset="digest").groupBy("digest")
    nodes = grouped.agg(
        F.first(vector).alias("embedding"),
        F.count("*").alias("weight"),
        F.min("vec_id").alias("first"),
    )
    vectors = staged(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    nodes = staged(
        _index_vectors(
            vectors,
            _build_forests(vectors, threshold, recall, leaf_size, sample_components),
        ),
        "index",
    )
    release_staged(vectors)

    bucketed = nodes.select(
        "node",
        "weight",
        vector,
        "side",
        "leaves",
        F.posexplode("leaves").alias("rank", "bucket"),
    )
    bucketed = bucketed.withColumn(
        "earlier_leaves", F.slice("leaves", 1, F.col("rank"))
    ).drop("leaves", "rank")
    leaf_links = compare_in_tiles(
        bucketed, partial(_verify_candidates, threshold), _LINK_SCHEMA, 2 * leaf_size
    )
    all_links = staged(leaf_links.unionByName(_count_core_links(nodes)), "links")

    edges = all_links.selectExpr("node AS source", "target")
    clustered = with_component_minimum(
        nodes["node", "digest", "weight", "first"],
        edges,
        F.col("first"),
        "component_id",
    )
    link_counts = clustered.join(
        all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (F.zeroifnull("links") + F.col("weight") - 1).alias("n_links")
    cluster_lookup = stage_lookup_table(
        link_counts.select("digest", n_links, "component_id").filter("n_links > 0"),
        4 * BYTES_PER_ID,
    )
    component_id = F.coalesce("component_id", "vec_id")
    return hashed.join(cluster_lookup, "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _build_forests(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    sample_components: int,
) -> dict[int, Forest]:
    """Fit one forest for each embedding dimension that has at least two vectors."""
    dim_col = F.size("embedding")
    counts = dict(nodes.groupBy(dim_col).count().filter(F.col("count") > 1).collect())
    forests = {}
    for dim, count in counts.items():
        sample_size = max(1, sample_components * count // sum(counts.values()) // dim)
        # Pre-filter by hash so that each task does not contribute a full sample to the global limit.
        candidates = nodes.filter(
            (dim_col == dim)
            & (F.pmod("digest.check", max(1, count // (2 * sample_size))) == 0)
        )
        sample = (
            candidates.orderBy("digest")
            .limit(sample_size)
            .select("embedding")
            .toArrow()
        )
        vectors = unit_vectors(
            pc.list_flatten(sample["embedding"]).to_numpy().reshape(-1, dim)
        )
        forests[dim] = Forest(vectors, count, threshold, recall, leaf_size)
    return forests


def _batch_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for chunk in slice_by_weight(dims, _COMPONENTS_PER_BATCH):
            yield from (
                batch[chunk].filter(dims[chunk] == dim)
                for dim in np.unique(dims[chunk])
            )


def _extract_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return unit_vectors(batch["embedding"].flatten().to_numpy().reshape(len(batch), -1))


def _index_vectors(vectors: DataFrame, forests: dict[int, Forest]) -> DataFrame:
    """Add each vector's dimension (``length``), core id (``side``) and sorted leaf ids (``leaves``)."""
    broadcast_forests = vectors.sparkSession.sparkContext.broadcast(forests)

    def assign_leaves(batches: Batches) -> Batches:
        for batch in _batch_by_dimension(batches):
            dim = len(batch["embedding"][0])
            sides = np.full(len(batch), ANY_SIDE)
            row_indices = leaves = np.zeros(0, np.int64)
            if forest := broadcast_forests.value.get(dim):
                normalised = _extract_unit_vectors(batch)
                sides, (row_indices, leaves) = forest.cores(normalised), forest.leaves(
                    normalised
                )
            leaf_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))),
                leaves,
            )
            batch = batch.append_column("length", pa.repeat(dim, len(batch)))
            yield batch.append_column("side", pa.array(sides)).append_column(
                "leaves", leaf_lists
            )

    return map_batches(
        vectors,
        assign_leaves,
        StructType([*vectors.schema, *StructType.fromDDL(_INDEX_SCHEMA)]),
    )


def _count_core_links(nodes: DataFrame) -> DataFrame:
    """Count the links within each core. Its members form a clique, so no pairwise comparison is needed."""
    # Each dimension has its own forest with core ids starting at 1, so the key must include the dimension.
    core_key = ["length", "side"]
    members = nodes.filter(F.col("side") != ANY_SIDE)
    cores = members.groupBy(*core_key).agg(
        F.sum("weight").alias("total"), F.min("node").alias("target")
    )
    members = members.join(stage_lookup_table(cores, 3 * BYTES_PER_ID), core_key)
    return members.selectExpr("node", "total - weight AS links", "target")


def _verify_candidates(threshold: float, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Return each linked row's total neighbour weight (``links``) and component root (``target``) within its tile."""
    nodes = tiles["node"].to_numpy()
    weights = tiles["weight"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    labels = np.arange(len(tiles))
    for left, right in _find_similar_pairs(threshold, tiles):
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        labels = union_components(labels, left, right)
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "target": nodes[labels]}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    threshold: float, tiles: pa.RecordBatch, block_rows: int = 256
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of similar pairs. Each pair is emitted only in its shared leaf with the lowest id."""
    for tile_rows in equal_value_slices(tiles["tile"].to_numpy()):
        tile = tiles[tile_rows]
        vectors = _extract_unit_vectors(tile)
        sides = tile["side"].to_numpy()
        slices = tile["slice"].to_numpy()
        earlier_leaf_bits = _leaf_bitsets(tile["earlier_leaves"])
        second_slice_start = np.searchsorted(slices, slices[-1])
        first_slice = vectors[: second_slice_start or None]
        for left_start in range(0, len(first_slice), block_rows):
            right_start = max(left_start, second_slice_start)
            left, right = np.nonzero(
                first_slice[left_start : left_start + block_rows]
                @ vectors[right_start:].T
                >= threshold
            )
            left = left + left_start
            right = right + right_start
            is_eligible = (left < right) & (
                (sides[left] != sides[right]) | (sides[left] == ANY_SIDE)
            )
            left = left[is_eligible]
            right = right[is_eligible]
            for word in earlier_leaf_bits:
                is_new = word[left] & word[right] == 0
                left, right = left[is_new], right[is_new]
            yield left + tile_rows.start, right + tile_rows.start


def _leaf_bitsets(leaves: pa.ListArray) -> np.ndarray:
    """Encode each row's leaves as a bitset in a column of 64-bit words, with the most frequent leaves first."""
    _, codes, counts = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    bit_positions = np.argsort(np.argsort(-counts))[codes]
    row_indices, _ = run_indices(pc.list_value_length(leaves).to_numpy())
    words = np.zeros((len(counts) // 64 + 1, len(leaves)), np.int64)
    np.bitwise_or.at(words, (bit_positions // 64, row_indices), 1 << bit_positions % 64)
    return words
