"""Connected components. Each task reduces the edges it finds to star graphs, which Spark then merges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.graphs.components import contract_graph, remap_column
from tripflow.llm.tasks import Batches, map_batches
from tripflow.operators.keyed import BYTES_PER_ID, stage_lookup_table
from tripflow.sources.scratch import release_staged

# Contract the graph until the remaining edges fit in a single task (8 MB).
LINKS_PER_TASK = 500_000


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs by vectorised union-find. ``labels`` maps each element to its component's lowest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def with_component_minimum(
    rows: DataFrame, links: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` in each row's connected component of ``links`` (source, target).

    Rows must have a non-null ``node``, which need not be unique.
    """
    members, remaining_edges = contract_graph(rows, links, LINKS_PER_TASK)
    star_edges = stage_lookup_table(
        map_batches(remaining_edges.coalesce(1), _to_star_edges, "old long, new long"),
        BYTES_PER_ID,
    )
    release_staged(remaining_edges)
    members = remap_column(members, "component", star_edges)
    component_stats = members.groupBy("component").agg(
        F.min(value).alias(name), F.count("*").alias("size")
    )
    minima = stage_lookup_table(
        component_stats.filter(F.col("size") > 1).drop("size"), 3 * BYTES_PER_ID
    )
    return (
        members.join(minima, "component", "left")
        .withColumn(name, F.coalesce(name, value))
        .drop("component")
    )


def _to_star_edges(batches: Batches) -> Batches:
    if endpoints := [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[union_components(np.arange(len(nodes)), left, right)]
        yield pa.record_batch({"old": nodes, "new": roots}).filter(nodes != roots)
