"""Grid-based neighbour search that avoids all-pairs comparisons in dense clusters."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.exact import floor_div
from tripflow.session import enable_skew_join_optimization
from tripflow.sources.scratch import staged

# Block width in cells. Wider blocks mean fewer probes per point but more cells per block.
_CELLS_PER_BLOCK = 6
# Dense cells are salted into buckets of about this many points.
_POINTS_PER_PART = 50_000


def find_points_with_neighbour(
    points: DataFrame, owner: str, max_distances: Mapping[str, int]
) -> DataFrame:
    """Return the points that have a neighbour: a point with a different ``owner`` that is in range on every axis.

    ``points`` must be distinct and cheap to re-read. ``max_distances`` maps integer columns to inclusive limits.

    Cells are sized so that any two points in the same cell are in range. Each of three steps passes only its
    unresolved points to the next:

    1. In a cell with multiple owners, every point has a neighbour, so an aggregation resolves dense clusters.
    2. A point in a single-owner cell is checked against the bounding boxes of a bounded number of nearby cells.
       If its search range clips another owner's box on at most one axis, that box must contain a neighbour.
    3. Each remaining point is compared with the individual points of the cells that its range partially overlaps.

    Nearby cells are found from the bounding boxes alone, so ``points`` is read twice: once to compute the boxes
    and once to join each point to the boxes near its cell.
    """
    enable_skew_join_optimization(points.sparkSession)
    cell_keys = [
        _grid_index(F.col(axis), limit).alias(f"_cell_{axis}")
        for axis, limit in max_distances.items()
    ]
    bounds = [
        F.expr(f"{bound}({name}) AS _{bound}_{name}")
        for name in (owner, *max_distances)
        for bound in ("min", "max")
    ]
    num_salt_buckets = F.ceil(F.count("*") / _POINTS_PER_PART).alias("_parts")
    bounding_boxes = points.groupBy(*cell_keys).agg(*bounds, num_salt_buckets)

    points_with_cell = points.withColumn(
        "_cell", _grid_key(max_distances.keys(), max_distances)
    )
    within_bounds = [
        f"{axis} BETWEEN _min_{axis} AND _max_{axis}" for axis in max_distances
    ]
    in_multi_owner_cell = F.expr(
        " AND ".join([f"_min_{owner} != _max_{owner}", *within_bounds])
    )
    candidates = points_with_cell.join(
        _find_nearby_bounding_boxes(bounding_boxes, owner, max_distances), "_cell"
    )
    candidates = candidates.filter(
        in_multi_owner_cell | _is_candidate_pair(owner, max_distances, "_min_", "_max_")
    ).groupBy(*points_with_cell.columns, "_parts")

    num_clipped_axes = " + ".join(
        f"int(_min_{a} < {a} - {limit} OR _max_{a} > {a} + {limit})"
        for a, limit in max_distances.items()
    )
    # A multi-owner box must be fully in range, because the point on its edge may belong to the same owner.
    is_definite_match = F.expr(
        f"{num_clipped_axes} <= int(_min_{owner} = _max_{owner})"
    )
    clipped_cells = F.collect_list(
        F.when(~is_definite_match, F.struct("_near_cell", "_near_parts"))
    )
    classified = staged(
        candidates.agg(
            F.bool_or(is_definite_match).alias("_is_certain"),
            clipped_cells.alias("_cut"),
        )
    )
    definite_matches = classified.filter("_is_certain").select(*points.columns)

    unresolved = classified.filter("NOT _is_certain").select(
        *points.columns, F.inline("_cut").alias("_cell", "_parts")
    )
    # The neighbour relation is symmetric, so every possible neighbour is also in ``classified``.
    verified_matches = _filter_probes_with_neighbour(
        unresolved,
        classified.select("_cell", "_parts", owner, *max_distances),
        owner,
        max_distances,
    )
    return definite_matches.unionByName(
        verified_matches.select(*points.columns).distinct()
    )


def _find_nearby_bounding_boxes(
    bounding_boxes: DataFrame, owner: str, max_distances: Mapping[str, int]
) -> DataFrame:
    """Pair each ``_cell`` with the in-range boxes that have another owner. Multi-owner cells get only their own box.

    Each box is replicated to every block it overlaps after padding its upper bounds by the distance limits. Both join
    sides are thus identical and share one shuffle. A pair that shares several blocks is kept only in the lowest.
    """
    replicated = bounding_boxes
    for axis, limit in max_distances.items():
        padded_bounds = F.col(f"_min_{axis}"), F.col(f"_max_{axis}") + limit
        first_block, last_block = (
            _grid_index(bound, limit, _CELLS_PER_BLOCK) for bound in padded_bounds
        )
        replicated = replicated.withColumn(
            f"_block_{axis}", F.explode(F.sequence(first_block, last_block))
        )
    replicated = replicated.withColumn(
        "_block", F.xxhash64(*(f"_block_{axis}" for axis in max_distances))
    )

    overlaps = " AND ".join(
        f"own._min_{axis} <= near._max_{axis} + {limit} AND near._min_{axis} <= own._max_{axis} + {limit}"
        for axis, limit in max_distances.items()
    )
    is_same_cell = " AND ".join(
        f"own._min_{axis} = near._min_{axis}" for axis in max_distances
    )
    has_other_owner = f"own._min_{owner} != near._min_{owner} OR own._min_{owner} != near._max_{owner}"
    is_near = F.expr(
        f"if(own._min_{owner} != own._max_{owner}, {is_same_cell}, {overlaps} AND ({has_other_owner}))"
    )
    lowest_shared_block = _grid_key(
        (F.greatest(f"own._min_{a}", f"near._min_{a}") for a in max_distances),
        max_distances,
        _CELLS_PER_BLOCK,
    )
    block = F.col("own._block")
    pairs = replicated.alias("own").join(
        replicated.alias("near"),
        [block == F.col("near._block"), is_near, block == lowest_shared_block],
    )
    return pairs.select(
        _grid_key((f"own._min_{axis}" for axis in max_distances), max_distances).alias(
            "_cell"
        ),
        "own._parts",
        _grid_key((f"near._min_{axis}" for axis in max_distances), max_distances).alias(
            "_near_cell"
        ),
        F.col("near._parts").alias("_near_parts"),
        *(
            f"near._{bound}_{name}"
            for name in (owner, *max_distances)
            for bound in ("min", "max")
        ),
    )


def _filter_probes_with_neighbour(
    probes: DataFrame, points: DataFrame, owner: str, max_distances: Mapping[str, int]
) -> DataFrame:
    """Return the probes with a neighbour among the points of their ``_cell``, salted into ``_parts`` buckets."""
    salted = points.withColumn(
        "_part", F.pmod(F.xxhash64(owner, *max_distances), F.col("_parts"))
    )
    other_points = salted.toDF(*(f"_other_{name}" for name in salted.columns))
    same_bucket = [
        F.col(name) == F.col(f"_other_{name}") for name in ("_cell", "_part")
    ]
    replicated = probes.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return replicated.join(
        other_points,
        [*same_bucket, _is_candidate_pair(owner, max_distances, "_other_", "_other_")],
        "left_semi",
    )


def _grid_key(
    positions: Iterable[ColumnOrName],
    max_distances: Mapping[str, int],
    cells_per_block: int = 1,
) -> Column:
    """Hash the cell or block at ``positions`` (one per axis). Joins on this hash also compare the positions."""
    return F.xxhash64(
        *(
            _grid_index(as_column(position), limit, cells_per_block)
            for position, limit in zip(positions, max_distances.values())
        )
    )


def _grid_index(
    position: Column, max_distance: int, cells_per_block: int = 1
) -> Column:
    return floor_div(position, (max_distance + 1) * cells_per_block)


def _is_candidate_pair(
    owner: str, max_distances: Mapping[str, int], lowest: str, highest: str
) -> Column:
    """Check whether the box with column prefixes ``lowest`` and ``highest`` is in range and has another owner."""
    overlaps = [
        f"{a} >= {lowest}{a} - {limit} AND {a} <= {highest}{a} + {limit}"
        for a, limit in max_distances.items()
    ]
    return F.expr(
        " AND ".join(
            [f"({owner} != {lowest}{owner} OR {owner} != {highest}{owner})", *overlaps]
        )
    )
