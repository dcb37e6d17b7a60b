"""Single-source shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.graphs import join_node_values
from tripflow.sources.scratch import release_staged, staged, stage_with_total

_ITERATIONS_PER_JOB = 4
# Cost and hop count are packed into one integer, cost * _HOP_LIMIT + hops, so min() orders by cost, then hops.
_HOP_LIMIT = 2**24


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each node reachable over ``edges`` (source, target, cost) with its minimum cost and hop count (``legs``).

    Costs must be non-negative integers; ties are broken by fewest hops. ``origins`` must have a ``node`` column.
    Each iteration relaxes the outgoing edges of the nodes improved by the previous one, until no distance
    improves, so paths may have any length.
    """
    packed_edges = edges.select(
        "source",
        "target",
        (F.col("cost").cast("long") * _HOP_LIMIT + 1).alias("length"),
    )
    # Zero-cost self-loops carry each node's best distance into the next iteration.
    nodes = edges.select(F.col("target").alias("node")).unionByName(origins).distinct()
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0L AS length")
    links = staged(packed_edges.unionByName(self_loops))

    distances = origins.selectExpr(
        "node AS source", "0L AS distance", "true AS improved"
    )
    is_self_loop = F.col("length") == 0
    min_distance = F.min(F.col("distance") + F.col("length"))
    improved = ~min_distance.eqNullSafe(F.min(F.when(is_self_loop, F.col("distance"))))
    frontier_size = True
    while frontier_size:
        previous_distances = distances
        for _ in range(_ITERATIONS_PER_JOB):
            candidates = join_node_values(links, distances, "source").filter(
                F.col("improved") | is_self_loop
            )
            per_node = candidates.groupBy(F.col("target").alias("source"))
            distances = per_node.agg(
                min_distance.alias("distance"), improved.alias("improved")
            )
        distances, frontier_size = stage_with_total(
            distances, F.col("improved").cast("long")
        )
        release_staged(previous_distances)
    release_staged(links)
    return distances.selectExpr(
        "source AS node",
        f"distance div {_HOP_LIMIT} AS cost",
        f"int(distance % {_HOP_LIMIT}) legs",
    )
