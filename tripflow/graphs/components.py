"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import enable_skew_join_optimization
from tripflow.sources.scratch import release_staged, staged, stage_with_total


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` (node, ...), given undirected ``edges`` (source, target).

    Each component is identified by an arbitrary one of its nodes.
    """
    return contract_graph(nodes, edges, max_edges=0)[0]


def contract_graph(
    nodes: DataFrame, edges: DataFrame, max_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Contract the graph to at most ``max_edges`` edges. Return the nodes with ``component`` and the remaining edges.

    Each iteration maps every node to the neighbour with the smallest hash, itself included. This shrinks a
    component by a constant fraction on average, so even a long chain needs only O(log n) iterations. The mappings
    are composed in reverse order, starting with the smallest, and ``nodes`` is joined only once.
    """
    enable_skew_join_optimization(nodes.sparkSession)
    mappings, to_release = [], ()
    for iteration in count():
        edges, edge_count = stage_with_total(
            edges.filter(F.col("source") != F.col("target")).distinct()
        )
        release_staged(*to_release)
        if edge_count <= max_edges:
            break
        candidates = edges.selectExpr(
            "stack(4, source, source, source, target, target, source, target, target) AS (old, new)"
        )
        sort_key = F.struct(F.xxhash64("new", F.lit(iteration)), "new")
        mappings.append(
            staged(candidates.groupBy("old").agg(F.min(sort_key)["new"].alias("new")))
        )
        to_release = (edges,)
        edges = remap_column(
            remap_column(edges, "source", mappings[-1]), "target", mappings[-1]
        )
    members = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return members, edges
    composed = mappings.pop()
    for mapping in reversed(mappings):
        composed = remap_column(
            mapping.toDF("start", "end"), "end", composed
        ).selectExpr("start AS old", "end AS new")
    return remap_column(members, "component", composed), edges


def remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using ``mapping`` (old, new), leaving unmatched values unchanged."""
    joined = df.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
