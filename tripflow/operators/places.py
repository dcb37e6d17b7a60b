"""Spatial joins against the place catalogue: borough bounding boxes, hotspots within a radius and nearest hotspot.

Each lookup is an equi-join on grid cell against an index with a few candidates per cell, followed by an
exact check. This avoids a cross join with the catalogue and returns exactly one row per point. An index is
broadcast if its measured size allows, so the points are not shuffled either.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import Point, grid_cell_index, to_microdegrees
from tripflow.operators.keyed import broadcast_if_small, total_bytes
from tripflow.sources.scratch import staged

# A point matches a hotspot if it is at most this many microdegrees away on both axes.
HOTSPOT_RADIUS = 1_000

_CELL_COLUMNS = ["_cell_y", "_cell_x"]
_BOUNDS_COLUMNS = ("y_min", "y_max", "x_min", "x_max")
_HOTSPOT_COLUMNS = ("hotspot", "borough", "y", "x")

# The largest bounding box is this many cells wide, so most cells intersect only the boxes that cover them.
_CELLS_ACROSS_BOX = 8
# Each level of the nearest-hotspot index subdivides a cell by this factor on each axis.
_SPLIT_FACTOR = 4
# Spark interprets lambdas row by row, so checks for up to this many candidates are unrolled to use codegen.
_UNROLLED_CANDIDATES = 3

# SQL templates that match a candidate ``{c}`` against the point at ``_y``, ``_x``. Each yields a 0- or 1-element array.
_BOX_MATCH = """if(_y >= {c}.y_min AND _y <= {c}.y_max AND _x >= {c}.x_min AND _x <= {c}.x_max,
    array({c}.borough), array())"""
_HOTSPOT_WITH_DISTANCE = """array(named_struct(
    'gap', abs({c}.y - _y) + abs({c}.x - _x), 'hotspot', {c}.hotspot, 'borough', {c}.borough))"""
_RADIUS_MATCH = f"if(abs({{c}}.y - _y) <= {HOTSPOT_RADIUS} AND abs({{c}}.x - _x) <= {HOTSPOT_RADIUS}, {_HOTSPOT_WITH_DISTANCE}, array())"


class PlaceCatalogue:
    """The nested ``boroughs`` table, flattened and indexed for batch or streaming lookups."""

    def __init__(self, boroughs: DataFrame):
        self._boroughs = boroughs

    @cached_property
    def boxes(self) -> DataFrame:
        """One row per borough with its bounding box in microdegrees."""
        bounds = ("lat_min", "lat_max", "lon_min", "lon_max")
        edges = [
            to_microdegrees(f"bounds.{bound}").alias(name)
            for bound, name in zip(bounds, _BOUNDS_COLUMNS)
        ]
        return self._boroughs.select("borough", *edges)

    @cached_property
    def hotspots(self) -> DataFrame:
        """One row per hotspot entry: borough, list_index (1-based), hotspot, lat, lon, weight, y and x."""
        entries = self._boroughs.select(
            "borough", F.posexplode("hotspots").alias("position", "entry")
        )
        return entries.select(
            "borough",
            (F.col("position") + 1).alias("list_index"),
            F.col("entry.name").alias("hotspot"),
            "entry.lat",
            "entry.lon",
            "entry.weight",
            to_microdegrees("entry.lat").alias("y"),
            to_microdegrees("entry.lon").alias("x"),
        )

    def with_boxes(
        self, points: DataFrame, location: Point, output_column: str
    ) -> DataFrame:
        """Add the sorted names of all boroughs whose bounding box contains the point, boundary included."""
        return self._box_index.join(points, location).select(
            *points.columns, _match_candidates(_BOX_MATCH).alias(output_column)
        )

    def with_hotspots_in_reach(
        self, points: DataFrame, location: Point, output_column: str
    ) -> DataFrame:
        """Add the hotspots within ``HOTSPOT_RADIUS``, nearest first, as structs of gap, hotspot and borough."""
        matches = F.sort_array(_match_candidates(_RADIUS_MATCH))
        return self._reach_index.join(points, location).select(
            *points.columns, matches.alias(output_column)
        )

    def with_nearest_hotspot(
        self, points: DataFrame, location: Point, output_column: str
    ) -> DataFrame:
        """Add the nearest hotspot by Manhattan distance, with no radius limit, as a struct of gap, hotspot and borough.

        Ties are broken by ascending name, then borough. The result is null for a null coordinate or an empty catalogue.
        """
        (y_min, y_max, x_min, x_max), index = self._nearest_index
        # Clamping a point to the bounding box of all hotspots reduces its distance to each of them equally.
        clamped = Point(
            F.least(F.greatest(location.y, F.lit(y_min)), F.lit(y_max)) - y_min,
            F.least(F.greatest(location.x, F.lit(x_min)), F.lit(x_max)) - x_min,
        )
        nearest = F.when(
            location.y.isNotNull() & location.x.isNotNull(),
            F.array_min(_match_candidates(_HOTSPOT_WITH_DISTANCE)),
        )
        return index.join(points, location, filed_at=clamped).select(
            *points.columns, nearest.alias(output_column)
        )

    @cached_property
    def _measurements(self) -> Row:
        """The longest side of any bounding box in microdegrees, and the total byte sizes of the boxes and hotspots."""
        longer_side = F.expr(
            "greatest(bounds.lat_max - bounds.lat_min, bounds.lon_max - bounds.lon_min, 0)"
        )
        return self._boroughs.agg(
            F.zeroifnull(F.max(to_microdegrees(longer_side))).alias("longest_side"),
            total_bytes("borough", "bounds").alias("box_bytes"),
            total_bytes(
                "hotspots", F.array_repeat("borough", F.size("hotspots"))
            ).alias("hotspot_bytes"),
        ).first()

    @cached_property
    def _box_index(self) -> _CellIndex:
        cell_size = self._measurements.longest_side // _CELLS_ACROSS_BOX + 1
        size_bytes = self._measurements.box_bytes * (_CELLS_ACROSS_BOX + 1) ** 2
        return _build_cell_index(
            self.boxes, F.struct("borough", *_BOUNDS_COLUMNS), cell_size, size_bytes
        )

    @cached_property
    def _reach_index(self) -> _CellIndex:
        """The index for radius lookups. Each hotspot's match area is one cell wide, so it intersects four cells."""
        y, x = F.col("y"), F.col("x")
        boxes = self.hotspots.withColumns(
            dict(
                zip(
                    _BOUNDS_COLUMNS,
                    (
                        y - HOTSPOT_RADIUS,
                        y + HOTSPOT_RADIUS,
                        x - HOTSPOT_RADIUS,
                        x + HOTSPOT_RADIUS,
                    ),
                )
            )
        )
        return _build_cell_index(
            boxes,
            F.struct(*_HOTSPOT_COLUMNS),
            2 * HOTSPOT_RADIUS,
            self._measurements.hotspot_bytes * 4,
        )

    @cached_property
    def _nearest_index(self) -> tuple[list[int], _CellIndex]:
        """The bounding box of all hotspots, and a grid index over it with a few cells per hotspot.

        Starts from one cell containing all hotspots and subdivides it repeatedly. A hotspot is pruned from a cell
        when its minimum distance to the cell exceeds another hotspot's maximum distance to that cell.
        """
        hotspot_count, *extent = self.hotspots.agg(
            F.count("*"), F.min("y"), F.max("y"), F.min("x"), F.max("x")
        ).first()
        y_min, y_max, x_min, x_max = extent = [bound or 0 for bound in extent]
        levels = math.ceil(math.log(4 * max(hotspot_count, 1), _SPLIT_FACTOR**2))
        leaf_cell_size = max(y_max - y_min, x_max - x_min) // _SPLIT_FACTOR**levels + 1

        cells = self.hotspots.withColumns(
            {name: F.lit(0).cast("long") for name in _CELL_COLUMNS}
        )
        for level in reversed(range(levels)):
            cell_size = leaf_cell_size * _SPLIT_FACTOR**level
            min_distance = F.lit(0)
            max_distance = F.lit(0)
            for name, position in zip(
                _CELL_COLUMNS, (F.col("y") - y_min, F.col("x") - x_min)
            ):
                first_child = F.col(name) * _SPLIT_FACTOR
                cells = cells.withColumn(
                    name,
                    F.explode(
                        F.sequence(first_child, first_child + (_SPLIT_FACTOR - 1))
                    ),
                )
                offset = position - F.col(name) * cell_size
                min_distance += F.greatest(-offset, offset - cell_size, F.lit(0))
                max_distance += F.greatest(offset, cell_size - offset)
            is_candidate = min_distance <= F.min(max_distance).over(
                Window.partitionBy(*_CELL_COLUMNS)
            )
            cells = cells.withColumn("is_candidate", is_candidate).filter(
                "is_candidate"
            )
        candidate_lists = staged(
            _collect_cell_candidates(cells, F.struct(*_HOTSPOT_COLUMNS))
        )
        return extent, _CellIndex(broadcast_if_small(candidate_lists), leaf_cell_size)


@dataclass(frozen=True)
class _CellIndex:
    """A grid index with cell size ``side`` and a sorted ``_candidates`` array per cell."""

    lists: DataFrame
    side: int

    def join(
        self, points: DataFrame, location: Point, filed_at: Point | None = None
    ) -> DataFrame:
        """Add the columns that ``_match_candidates`` needs. If given, ``filed_at`` overrides which cell is looked up."""
        cell_keys = {
            name: grid_cell_index(position, self.side)
            for name, position in zip(_CELL_COLUMNS, filed_at or location)
        }
        return points.withColumns(
            {"_y": location.y, "_x": location.x, **cell_keys}
        ).join(self.lists, _CELL_COLUMNS, "left")


def _build_cell_index(
    boxes: DataFrame, entry: Column, cell_size: int, size_bytes: int
) -> _CellIndex:
    """Index each bounding box under every cell it intersects. ``size_bytes`` is an upper bound on the index size."""
    boxes = boxes.filter("y_min <= y_max AND x_min <= x_max")
    for name, axis in zip(_CELL_COLUMNS, "yx"):
        cell_range = f"sequence(floor({axis}_min / {cell_size}), floor({axis}_max / {cell_size}))"
        boxes = boxes.selectExpr("*", f"explode({cell_range}) AS {name}")
    return _CellIndex(
        broadcast_if_small(_collect_cell_candidates(boxes, entry), size_bytes),
        cell_size,
    )


def _collect_cell_candidates(cells: DataFrame, entry: Column) -> DataFrame:
    return cells.groupBy(*_CELL_COLUMNS).agg(
        F.sort_array(F.collect_list(entry)).alias("_candidates")
    )


def _match_candidates(template: str) -> Column:
    """Apply ``template`` to each of a point's candidates and concatenate the arrays in order. Never returns null."""
    unrolled = ", ".join(
        f"if(size(_candidates) > {position}, {template.format(c=f'_candidates[{position}]')}, array())"
        for position in range(_UNROLLED_CANDIDATES)
    )
    return F.expr(
        f"""CASE WHEN _candidates IS NULL THEN array()
        WHEN size(_candidates) <= {_UNROLLED_CANDIDATES} THEN concat({unrolled})
        ELSE flatten(transform(_candidates, candidate -> {template.format(c="candidate")})) END"""
    )
