"""Community refinement by greedy modularity optimisation, using node moves and community merges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.running import preceding_rows_window
from tripflow.sources.scratch import release_staged, staged


def refine_communities(
    edges: DataFrame, members: DataFrame, min_gain: float = 0.0005
) -> DataFrame:
    """Refine the assignments in ``members`` (node, degree, community) to increase modularity.

    ``edges`` (node, neighbour, weight) must list both directions. Community ids are longs. Each iteration moves
    nodes to a neighbouring or new community or, if no move gains more than ``min_gain``, merges communities.
    Changes are batched only when their combined gain is guaranteed to be positive, so modularity increases
    monotonically. Iteration stops when no move or merge gains more than ``min_gain``.
    """
    edges, members = staged(edges), staged(members)
    total_degree = float(members.agg(F.sum("degree")).first()[0] or 1)
    for iteration in count():
        candidates = staged(_candidate_moves(edges, members, iteration))
        if not (
            moves := _best_moves(candidates, total_degree).filter(
                F.col("gain") > min_gain
            )
        ).isEmpty():
            with_destination = members.join(
                _non_conflicting_moves(moves, edges, total_degree), "node", "left"
            )
        elif not (
            merges := _candidate_merges(candidates, total_degree).filter(
                F.col("gain") > min_gain
            )
        ).isEmpty():
            with_destination = members.join(
                _disjoint_merges(merges), "community", "left"
            )
        else:
            break
        community = F.coalesce("destination", "community").alias("community")
        previous_members = members
        members = staged(with_destination.select("node", "degree", community))
        release_staged(previous_members, candidates)
    release_staged(edges, candidates)
    return members


def _candidate_moves(edges: DataFrame, members: DataFrame, iteration: int) -> DataFrame:
    """Return each node's edge weight (``tie``) to every candidate ``destination``, with both community volumes."""
    destinations = members.selectExpr("node AS neighbour", "community AS destination")
    weights = (
        edges.join(destinations, "neighbour")
        .groupBy("node", "destination")
        .agg(F.sum("weight").alias("tie"))
    )
    singletons = members.select(
        "node",
        F.xxhash64("node", F.lit(iteration)).alias("destination"),
        F.lit(0).alias("tie"),
    )
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    return (
        weights.unionByName(singletons)
        .join(members, "node")
        .join(volumes, "community")
        .join(volumes.toDF("destination", "destination_volume"), "destination", "left")
        .fillna(0, "destination_volume")
    )


def _best_moves(candidates: DataFrame, total_degree: float) -> DataFrame:
    """Return each node's best destination and its modularity ``gain``, assuming no other node moves."""
    is_same_community = F.col("destination") == F.col("community")
    volume_penalty = (
        F.col("degree")
        / total_degree
        * (F.col("destination_volume") - F.col("volume") + F.col("degree"))
    )
    nodes = candidates.groupBy("node", "degree", "community").agg(
        F.max(
            F.when(
                ~is_same_community,
                F.struct((F.col("tie") - volume_penalty).alias("pull"), "destination"),
            )
        ).alias("best"),
        F.sum(F.when(is_same_community, F.col("tie")).otherwise(0)).alias("home_tie"),
    )
    gain = 2 * (F.col("best.pull") - F.col("home_tie")) / total_degree
    return nodes.select(
        "node", "degree", "community", "best.destination", gain.alias("gain")
    )


def _non_conflicting_moves(
    moves: DataFrame, edges: DataFrame, total_degree: float
) -> DataFrame:
    """Select moves whose gain stays positive even if all higher-ranked moves are applied.

    The top-ranked move always qualifies. A move is deferred if a neighbour has a better one, so a moving node's
    edge weight to each community stays fixed. The only remaining interaction is the volume penalty from
    higher-ranked moves into its destination and out of its current community.
    """
    rank = F.struct("gain", "node")
    neighbour_ranks = moves.select(
        F.col("node").alias("neighbour"), rank.alias("rival")
    )
    deferred = (
        edges.join(neighbour_ranks, "neighbour")
        .join(moves, "node")
        .filter(F.col("rival") > rank)
    )
    volume_in, volume_out = (
        F.zeroifnull(F.sum("degree").over(preceding_rows_window([key], rank.desc())))
        for key in ("destination", "community")
    )
    gain_lower_bound = F.col("gain") - 2 * (F.col("degree") / total_degree) * (
        (volume_in + volume_out) / total_degree
    )
    independent_moves = moves.join(deferred, "node", "left_anti").withColumn(
        "sure_gain", gain_lower_bound
    )
    return independent_moves.filter(F.col("sure_gain") > 0).select(
        "node", "destination"
    )


def _candidate_merges(candidates: DataFrame, total_degree: float) -> DataFrame:
    """Return each pair of adjacent communities with the modularity ``gain`` from merging them."""
    gain = (
        2
        * (F.sum("tie") - F.max("volume") / total_degree * F.max("destination_volume"))
        / total_degree
    )
    pairs = candidates.filter(F.col("community") < F.col("destination")).groupBy(
        "community", "destination"
    )
    return pairs.agg(gain.alias("gain"))


def _disjoint_merges(merges: DataFrame) -> DataFrame:
    """Select merges that rank highest for both of their communities, so that their gains are additive."""
    exploded = merges.select(
        F.explode(F.array("community", "destination")).alias("claimed"), "*"
    )
    best_merges = exploded.groupBy("claimed").agg(
        F.max(F.struct("gain", "community", "destination")).alias("best")
    )
    return (
        best_merges.groupBy("best")
        .count()
        .filter(F.col("count") == 2)
        .select("best.community", "best.destination")
    )
