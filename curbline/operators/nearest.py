"""The nearest-line join: for each point, the closest of many lines, however far away it is.

A fixed grid cannot serve both a point downtown and one miles from any street. So the square around all points is
divided again and again, and each cell keeps only the edges that can be nearest to some point in it. A cell is final
once it has few edges or few points. Points are then equi-joined to the edges of their final cell.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from curbline.functions.names import quoted
from curbline.operators.cleaning import drop_incomplete
from curbline.operators.lines import EDGE_COLUMNS
from curbline.workspace import prepare_lookup_table, get_observed_metrics, store

# Each level divides a cell into 4 by 4.
_MAX_LEVELS = 12
# No cell is final before this level. It has at most 65,536 cells, and their counts serve all levels above it.
_BASE_LEVEL = 4
_LEAF_EDGE_THRESHOLD = 48
_LEAF_POINT_THRESHOLD = 24
# A cell with more points is divided in any case, so that no join key is hot.
_HOT_CELL_POINT_THRESHOLD = 100_000


def find_nearest_line(
    points: DataFrame, edges: DataFrame, line: str, tie: float = 0.0
) -> DataFrame:
    """Add to the distinct rows of ``points`` (``x``, ``y``) the nearest ``line`` of ``edges`` and the ``distance``.

    Lines within ``tie`` of the least distance are equally near, and the lowest wins. Without edges there are no rows.
    """
    columns = [quoted(name) for name in points.columns]
    line = quoted(line)
    points, square = _materialize_with_bounds(
        points.filter("abs(x) + abs(y) < double('inf')")
    )
    point_boxes = points.selectExpr(
        "x", "y", "x AS _east", "y AS _north", "1L AS _points"
    )
    boxes = store(square.boxes(point_boxes, _BASE_LEVEL))

    final = []
    placed = points.withColumn("_cell", expr(square.key(_BASE_LEVEL)))
    candidates = edges.selectExpr(
        f"{line} AS _line", *EDGE_COLUMNS, "1L AS _cell"
    ).distinct()
    for level in range(1, _MAX_LEVELS + 1):
        divided, open_cells = _subdivide_cells(
            store(candidates), square.cells(boxes, level), square, level, tie
        )
        candidates = divided.filter("_open").drop("_open")
        if level < _BASE_LEVEL:
            continue
        final.append(divided.filter("NOT _open").drop("_open"))
        if open_cells.isEmpty():
            break
        open_cells = prepare_lookup_table(open_cells)
        boxes = point_boxes.join(
            open_cells, expr(f"_cell = {square.key(level)}"), "left_semi"
        )
        next_cell = expr(f"if(_open, {square.key(level + 1)}, _cell)")
        placed = (
            placed.join(open_cells, "_cell", "left")
            .withColumn("_cell", next_cell)
            .drop("_open")
        )

    # Both joins take the same rows and columns of the index, so they share one shuffle or broadcast of it.
    index = drop_incomplete(
        prepare_lookup_table(reduce(DataFrame.union, final)), EDGE_COLUMNS
    )
    distance = _distance_to_edge_sql("x", "y")
    return (
        placed.join(index, "_cell")
        .groupBy("_cell", *columns)
        .agg(
            expr(f"min({distance}) AS distance"),
            expr(f"min_by(_line, {distance}) AS _nearest"),
        )
        .join(index, "_cell")
        .filter(
            f"coalesce(_line <= _nearest, true) AND {distance} <= distance + {tie}D"
        )
        .groupBy("_cell", *columns, "distance")
        .agg(expr(f"min(_line) AS {line}"))
        .drop("_cell")
    )


@dataclass(frozen=True)
class _BoundingSquare:
    west: float
    south: float
    side: float

    def key(self, level: int) -> str:
        """SQL for the cell of the point ``x``, ``y``. A leading bit keeps the levels apart."""
        column, row = self._numbers(level)
        return f"({1 << 4 * level}L + shiftleft({column}, {2 * level}) + {row})"

    def boxes(self, smaller: DataFrame, level: int) -> DataFrame:
        """One box around the ``smaller`` ones of each ``_cell``: ``_points`` from ``x, y`` to ``_east, _north``."""
        box = (
            "min(x) AS x",
            "min(y) AS y",
            "max(_east) AS _east",
            "max(_north) AS _north",
            "sum(_points) AS _points",
        )
        return smaller.groupBy(expr(f"{self.key(level)} AS _cell")).agg(*map(expr, box))

    def cells(self, boxes: DataFrame, level: int) -> DataFrame:
        """Each ``_cell`` with its ``_parent``, its ``_points``, and their box's center ``_x, _y`` and ``_diagonal``."""
        shape = (
            "(x + _east) / 2 AS _x",
            "(y + _north) / 2 AS _y",
            "hypot(_east - x, _north - y) AS _diagonal",
        )
        return self.boxes(boxes, level).selectExpr(
            "_cell", f"{self.key(level - 1)} AS _parent", "_points", *shape
        )

    def _numbers(self, level: int) -> list[str]:
        axes = (("x", self.west), ("y", self.south))
        return [
            f"floor(({axis} - {origin}D) / {self.side}D * {4**level})"
            for axis, origin in axes
        ]


def _materialize_with_bounds(points: DataFrame) -> tuple[DataFrame, _BoundingSquare]:
    """Store ``points`` and, in the same pass, find the square around them."""
    extent = "greatest(max(x) - min(x), max(y) - min(y)) AS extent"
    bounds = [expr(bound) for bound in ("min(x) AS west", "min(y) AS south", extent)]
    observation = Observation()
    stored = store(points.observe(observation, *bounds))
    found = get_observed_metrics(observation) or stored.select(*bounds).first()
    return stored, _BoundingSquare(
        found["west"] or 0.0, found["south"] or 0.0, 1.001 * (found["extent"] or 1.0)
    )


def _subdivide_cells(
    candidates: DataFrame,
    cells: DataFrame,
    square: _BoundingSquare,
    level: int,
    tie: float,
) -> tuple[DataFrame, DataFrame]:
    """The candidates of the next level's ``cells`` with whether their cell is still ``_open``, and the cells that are.

    A point is at most half a diagonal from the center of its cell's box. So its nearest edge is at most one diagonal
    further from that center than the center's own nearest. The pass that finds the latter also bounds how many edges
    the cell will keep, which spares counting them afterwards.
    """
    width = square.side / 4**level
    distance = _distance_to_edge_sql("_x", "_y")
    margin = f"_diagonal + {math.sqrt(2) * width * 0.001 + tie}D"
    most_edges = f"if(min(_away) <= {width / 2}D, count_if(_away <= {width / 2}D + {margin}), count(*))"
    crowded = f"{most_edges} > {_LEAF_EDGE_THRESHOLD} AND _points > {_LEAF_POINT_THRESHOLD} OR _points > {_HOT_CELL_POINT_THRESHOLD}"
    is_open = f"{level} < {_BASE_LEVEL} OR {level} < {_MAX_LEVELS} AND ({crowded})"
    inherited = candidates.withColumnRenamed("_cell", "_parent")
    verdicts = prepare_lookup_table(
        inherited.join(prepare_lookup_table(cells), "_parent")
        .withColumn("_away", expr(distance))
        .groupBy(*cells.columns)
        .agg(expr(f"min(_away) + {margin} AS _reach"), expr(f"{is_open} AS _open"))
        .drop("_points", "_diagonal")
    )
    kept = inherited.join(verdicts, "_parent").filter(f"{distance} <= _reach")
    return kept.select("_cell", "_line", *EDGE_COLUMNS, "_open"), verdicts.filter(
        "_open"
    ).select("_cell", "_open")


def _distance_to_edge_sql(x: str, y: str) -> str:
    """SQL for the distance from a point to the closest point of an edge."""
    along = f"try_divide(({x} - x0) * (x1 - x0) + ({y} - y0) * (y1 - y0), pow(x1 - x0, 2) + pow(y1 - y0, 2))"
    along = f"least(greatest({along}, 0D), 1D)"
    return f"sqrt(pow({x} - x0 - {along} * (x1 - x0), 2) + pow({y} - y0 - {along} * (y1 - y0), 2))"
