"""Weighted PageRank, solved as a linear system.

Every node receives the same mass from teleportation and dangling nodes. Up to a scale factor, a node's inflow
is therefore 1 plus the contributions from other nodes, so iterations need no global sum. After each job, inflows
are rescaled so that leaked mass equals injected mass, which removes the slowest-decaying error component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.graphs import join_node_values
from tripflow.sources.scratch import release_staged, staged

_ITERATIONS_PER_JOB = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank over ``edges`` (source, target, weight), returning node, out_weight, in_weight and score.

    Dangling nodes (no outgoing edges) distribute their score uniformly. Scores sum to 1. Iteration stops when
    the total error, estimated from the convergence rate, is below ``tolerance``.
    """
    edges = staged(edges)
    nodes = staged(
        _compute_node_weights(edges, damping).withColumn("inflow", F.lit(1.0))
    )
    share = damping * F.col("weight") / F.col("out_weight") * F.col("visits")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    links = staged(
        non_loop_edges.join(nodes, "source").select(
            "source", "target", share.alias("share")
        )
    )

    deltas, staged_nodes = [], nodes
    while not _has_converged(deltas, tolerance):
        previous_nodes = staged_nodes
        staged_nodes = staged(_iterate(nodes, links))
        release_staged(previous_nodes)
        nodes, delta = _rescale_inflow(staged_nodes)
        deltas.append(delta)
    release_staged(edges, links)
    score = F.col("inflow") * F.col("visits")
    total = nodes.agg(F.sum(score)).scalar()
    return nodes.select(
        F.col("source").alias("node"),
        "out_weight",
        "in_weight",
        (score / total).alias("score"),
    )


def _compute_node_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute node weights, expected ``visits`` per arrival given self-loops, and the leaked fraction (``leaks``)."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, if(source = target, weight, 0L), target, 0L, weight, 0L)"
        " AS (source, out_weight, in_weight, loop_weight)"
    )
    totals = endpoints.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in endpoints.columns[1:])
    )
    is_dangling = F.col("out_weight") == 0
    visits = F.when(is_dangling, 1.0).otherwise(
        1 / (1 - damping * F.col("loop_weight") / F.col("out_weight"))
    )
    return totals.withColumns(
        {
            "visits": visits,
            "leaks": F.when(is_dangling, 1.0).otherwise((1 - damping) * visits),
        }
    )


def _iterate(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Apply one job's iterations, propagating previous (``old``) and newly injected (``fresh``) inflow separately."""
    # Zero-weight self-loops keep nodes with no incoming edges in each iteration's result.
    links = links.unionByName(
        nodes.selectExpr("source", "source AS target", "0D AS share")
    )
    agg_exprs = [
        F.expr("sum(share * old) AS old"),
        F.expr("1 + sum(share * fresh) AS fresh"),
    ]
    flows = nodes.selectExpr("source", "inflow AS old", "0D AS fresh")
    group_key = F.expr("target AS source")
    for _ in range(_ITERATIONS_PER_JOB):
        flows = (
            join_node_values(links, flows, "source").groupBy(group_key).agg(*agg_exprs)
        )
    return join_node_values(nodes, flows, "source")


def _rescale_inflow(nodes: DataFrame) -> tuple[DataFrame, float]:
    """Return the nodes with rescaled inflow, and the relative L1 change in inflow."""
    (scale,) = nodes.selectExpr(
        "try_divide(count(*) - sum(leaks * fresh), sum(leaks * old))"
    ).first()
    inflow = F.col("fresh") + F.col("old") * (scale or 0.0)
    (delta,) = nodes.agg(F.sum(F.abs(inflow - F.col("inflow"))) / F.sum(inflow)).first()
    return nodes.withColumn("inflow", inflow).drop("old", "fresh"), delta or 0.0


def _has_converged(deltas: list[float], tolerance: float) -> bool:
    if deltas and deltas[-1] < tolerance:
        return True
    # The first delta only reflects the error in the initial guess, so estimate the convergence rate from later ones.
    return len(deltas) > 2 and deltas[-1] * (deltas[-1] / deltas[-2]) < tolerance
