"""Grid index of polygon edges, and a ray-casting point-in-polygon test against the edges of one cell.

A point is inside a ring when an eastward ray from it crosses the ring an odd number of times (the even-odd rule).
Each cell stores the real edges that intersect it. The rest of the ring, further east, only affects the crossing
parity, so it is replaced by a few synthetic vertical edges placed outside the cell.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Edges are oriented northward from (x0, y0) to (x1, y1). Ring 0 is a polygon's exterior ring; the others are holes.
EDGE_DTYPE = np.dtype(
    [
        ("zone", "<i8"),
        ("polygon", "<i4"),
        ("ring", "<i4"),
        ("x0", "<f8"),
        ("y0", "<f8"),
        ("x1", "<f8"),
        ("y1", "<f8"),
    ]
)

_ZONE_BATCH_SIZE = 512
# Pad each edge's extent by this fraction of a cell, so rounding errors never exclude it from a cell it touches.
_MARGIN = 1e-6


def cut_into_cells(
    zones: Iterator[pa.RecordBatch], cell_size: float
) -> Iterator[pa.RecordBatch]:
    """Convert ``zone_id, geometry, layer`` rows into ``cell_x, cell_y, edges, zone, layer`` rows.

    Boundary cells hold their serialized ``edges``. All other cells hold the minimum ``zone`` id that covers them.
    """
    for batch in zones:
        for start in range(0, batch.num_rows, _ZONE_BATCH_SIZE):
            zone_batch = batch.slice(start, _ZONE_BATCH_SIZE)
            for layer in zone_batch["layer"].unique():
                edges = _extract_ring_edges(
                    zone_batch.filter(pc.equal(zone_batch["layer"], layer))
                )
                if len(edges):
                    cells = _cells(*_assign_edges_to_cells(edges, cell_size), cell_size)
                    yield cells.append_column("layer", pa.repeat(layer, cells.num_rows))


def find_min_containing_zone(
    x: pa.Array, y: pa.Array, packed_edges: pa.Array, tolerance: float = 0.0
) -> pa.Array:
    """Return the minimum id of the zones containing each point, given the edges of its cell, or null if none do.

    Points within ``tolerance`` of a zone's boundary are treated as outside it.
    """
    point_idx, edges = _unpack_edges(packed_edges)
    py = y.to_numpy(zero_copy_only=False)[point_idx]
    in_y_range = np.flatnonzero((edges["y0"] <= py) & (py <= edges["y1"]))
    point_idx, edges, py = point_idx[in_y_range], edges.take(in_y_range), py[in_y_range]
    px = x.to_numpy(zero_copy_only=False)[point_idx]

    x0, y0, x1, y1 = (edges[name] for name in ("x0", "y0", "x1", "y1"))
    cross_product = (x1 - x0) * (py - y0) - (y1 - y0) * (px - x0)
    ring_starts = _find_run_starts(
        point_idx, edges["zone"], edges["polygon"], edges["ring"]
    )
    in_ring = np.logical_xor.reduceat((cross_product > 0) & (py < y1), ring_starts)
    collinear = (
        np.abs(cross_product) <= tolerance * np.hypot(x1 - x0, y1 - y0)
        if tolerance
        else cross_product == 0
    )
    on_edge = np.logical_or.reduceat(
        collinear & (np.minimum(x0, x1) <= px) & (px <= np.maximum(x0, x1)), ring_starts
    )

    point_idx = point_idx[ring_starts]
    zone = edges["zone"][ring_starts]
    is_hole = edges["ring"][ring_starts] > 0
    polygon_starts = _find_run_starts(point_idx, zone, edges["polygon"][ring_starts])
    excluded = np.logical_or.reduceat(on_edge | (in_ring & is_hole), polygon_starts)
    matches = polygon_starts[
        np.logical_or.reduceat(in_ring, polygon_starts) & ~excluded
    ]

    min_zone = np.full(len(x), np.iinfo(np.int64).max)
    np.minimum.at(min_zone, point_idx[matches], zone[matches])
    return pa.array(
        min_zone, mask=np.bincount(point_idx[matches], minlength=len(x)) == 0
    )


def _extract_ring_edges(zones: pa.RecordBatch) -> np.ndarray:
    """Return all edges of the zones, closing open rings and dropping invalid vertices."""
    polygons, polygon_to_zone, polygon_pos = _flatten_lists(zones["geometry"])
    rings, ring_to_polygon, ring_pos = _flatten_lists(polygons)
    vertices, vertex_to_ring, _ = _flatten_lists(rings)
    coords, coord_to_vertex, axis = _flatten_lists(vertices)
    start = np.full((len(vertices), 2), np.nan)
    start[coord_to_vertex[axis < 2], axis[axis < 2]] = coords.to_numpy(
        zero_copy_only=False
    )[axis < 2]
    is_valid = np.isfinite(start).all(axis=1)
    start = start[is_valid]
    ring = vertex_to_ring[is_valid]

    next_vertex = np.arange(1, len(ring) + 1)
    ring_starts = _find_run_starts(ring)
    next_vertex[np.roll(ring_starts, -1) - 1] = ring_starts
    end = start[next_vertex]
    northward = start[:, 1:] <= end[:, 1:]
    south = np.where(northward, start, end)
    north = np.where(northward, end, start)
    zone = zones["zone_id"].to_numpy()[polygon_to_zone[ring_to_polygon[ring]]]
    return np.rec.fromarrays(
        [zone, polygon_pos[ring_to_polygon[ring]], ring_pos[ring], *south.T, *north.T],
        dtype=EDGE_DTYPE,
    )


def _assign_edges_to_cells(edges: np.ndarray, cell_size: float) -> list[np.ndarray]:
    """Return parallel arrays of grid column, grid row, assigned edge, and whether the edge is real (not synthetic)."""

    def to_cell(coordinate):
        return np.floor(coordinate / cell_size).astype(np.int64)

    def make_synthetic_edges(edge_idx, x, top_y):
        vertical = edges[edge_idx]
        vertical["x0"], vertical["y0"], vertical["x1"], vertical["y1"] = (
            x,
            (row[edge_idx] - 1) * cell_size,
            x,
            top_y,
        )
        return row[edge_idx], vertical

    edge_idx, row = _expand_inclusive_ranges(to_cell(edges["y0"]), to_cell(edges["y1"]))
    edges = edges[edge_idx]
    x0, y0, x1, y1 = (edges[name] for name in ("x0", "y0", "x1", "y1"))
    dx_dy = (x1 - x0) / np.where(y1 > y0, y1 - y0, 1)
    entry_x = np.where(to_cell(y0) == row, x0, x0 + dx_dy * (row * cell_size - y0))
    exit_x = np.where(to_cell(y1) == row, x1, x0 + dx_dy * ((row + 1) * cell_size - y0))
    min_column = to_cell(np.minimum(entry_x, exit_x) - _MARGIN * cell_size)
    edge_idx, column = _expand_inclusive_ranges(
        min_column, to_cell(np.maximum(entry_x, exit_x) + _MARGIN * cell_size)
    )
    assignments = [(column, row[edge_idx], edges[edge_idx])]

    # If a cell's edge ends further east in the same row, the omitted edges flip the parity below that endpoint.
    for x, y in ((x0[edge_idx], y0[edge_idx]), (x1[edge_idx], y1[edge_idx])):
        ends_east = (to_cell(y) == row[edge_idx]) & (to_cell(x) > column)
        assignments.append(
            (
                column[ends_east],
                *make_synthetic_edges(edge_idx[ends_east], x[ends_east], y[ends_east]),
            )
        )

    # A ring crosses the top of a row in pairs. Between each pair, the omitted edges flip the parity of the whole cell.
    top_idx = np.flatnonzero(to_cell(y1) > row)
    top_idx = top_idx[
        np.lexsort(
            (
                min_column[top_idx],
                row[top_idx],
                *(edges[name][top_idx] for name in ("ring", "polygon", "zone")),
            )
        )
    ]
    pair_idx, column = _expand_inclusive_ranges(
        min_column[top_idx[::2]], min_column[top_idx[1::2]] - 1
    )
    edge_idx = top_idx[::2][pair_idx]
    assignments.append(
        (
            column,
            *make_synthetic_edges(
                edge_idx, (column + 2) * cell_size, (row[edge_idx] + 2) * cell_size
            ),
        )
    )
    arrays = [np.concatenate(parts) for parts in zip(*assignments)]
    return [*arrays, np.arange(len(arrays[0])) < len(assignments[0][0])]


def _cells(
    column: np.ndarray,
    row: np.ndarray,
    edges: np.ndarray,
    is_real: np.ndarray,
    cell_size: float,
) -> pa.RecordBatch:
    order = np.lexsort((edges["ring"], edges["polygon"], edges["zone"], row, column))
    column, row = column[order], row[order]
    cell_starts = _find_run_starts(column, row)
    offsets = np.append(cell_starts, len(order)) * EDGE_DTYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(edges.take(order).tobytes())]
    packed = pa.Array.from_buffers(pa.large_binary(), len(cell_starts), buffers).cast(
        pa.binary()
    )
    column = column[cell_starts]
    row = row[cell_starts]
    is_boundary = np.logical_or.reduceat(is_real[order], cell_starts)
    center_zone = find_min_containing_zone(
        pa.array((column + 0.5) * cell_size), pa.array((row + 0.5) * cell_size), packed
    )
    packed = pc.if_else(is_boundary, packed, None)
    zone = pc.if_else(is_boundary, None, center_zone)
    return pa.record_batch(
        {"cell_x": column, "cell_y": row, "edges": packed, "zone": zone}
    )


def _unpack_edges(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row index of each edge and a zero-copy view of all edges."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    counts = np.diff(offsets) // EDGE_DTYPE.itemsize
    return np.repeat(np.arange(len(packed)), counts), np.frombuffer(
        data, EDGE_DTYPE, counts.sum(), offsets[0]
    )


def _flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened elements, each element's parent list index, and its position in that list."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten(), *_expand_inclusive_ranges(
        np.zeros_like(lengths), lengths - 1
    )


def _expand_inclusive_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive integer ranges into parallel arrays of range index and value."""
    lengths = np.maximum(ends - starts + 1, 0)
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)
