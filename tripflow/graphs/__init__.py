"""Iterative graph algorithms on edge tables. Edges and per-node values stay distributed throughout.

Each iteration is a join and an aggregation. Several iterations run as one Spark job, whose result is staged in
shared storage, so losing an executor only requires recomputing the iterations since the last staged result.
"""

from pyspark.sql import DataFrame


def join_node_values(
    edges: DataFrame, node_values: DataFrame, join_key: str
) -> DataFrame:
    """Join per-node values to edges with a shuffle hash join.

    The previous iteration leaves the values partitioned by node, and all iterations in a job reuse one shuffle
    of the edges, so each iteration needs no sort and shuffles only its partial aggregates.
    """
    return edges.join(node_values.hint("shuffle_hash"), join_key)
