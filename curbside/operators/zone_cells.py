"""Cuts a zone into nested square cells, so that few points need its outline.

A cell wholly inside the zone needs no outline.  A cell on the border holds only
the edges that can decide a point in it.  Cells with many edges are cut again,
so their number follows the length and detail of the border, not the area.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Runs inside Python workers; executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT = 4        # a cell is cut into SPLIT x SPLIT smaller ones
ACROSS = 8       # the largest cells of a zone are an eighth of its extent or more
FEW_EDGES = 8    # a cell with no more edges is not cut again
MAX_LEVEL = 12
EDGE = ["ax", "ay", "bx", "by"]
CELL_SCHEMA = ("zone_id bigint, market_id bigint, _level int, _cx bigint, _cy bigint, "
               "_polygons array<struct<odd:int, edges:array<struct<ax:bigint, ay:bigint, bx:bigint, by:bigint>>>>")
_POLYGONS = pa.list_(pa.struct([("odd", pa.int32()), ("edges", pa.list_(pa.struct([(c, pa.int64()) for c in EDGE])))]))
_ARROW_SCHEMA = pa.schema([("zone_id", pa.int64()), ("market_id", pa.int64()), ("_level", pa.int32()),
                           ("_cx", pa.int64()), ("_cy", pa.int64()), ("_polygons", _POLYGONS)])


def _sides(edges: np.ndarray, x, y) -> tuple[np.ndarray, np.ndarray]:
    """For each edge, on which side of its line a point lies, and the rounding error of that figure."""
    ax, ay, bx, by = edges.T
    one, two = (bx - ax) * (y - ay), (by - ay) * (x - ax)
    return one - two, 1e-14 * (np.abs(one) + np.abs(two))


def _crossed(edges: np.ndarray, x: float, y: float) -> np.ndarray:
    """Edges that a ray from the point towards +x crosses."""
    ay, by = edges[:, 1], edges[:, 3]
    return ((ay > y) != (by > y)) & ((_sides(edges, x, y)[0] > 0) == (by > ay))


def clip_polygon(edges: np.ndarray, odd: int, left: float, low: float, right: float, high: float) -> tuple[np.ndarray, int, bool]:
    """What a rectangle needs of a polygon: edges, parity of the edges left out, and whether its border comes near.

    Left out are edges that no ray from the rectangle towards +x meets, and those
    that every such ray crosses; the latter change the parity.
    """
    ax, ay, bx, by = edges.T
    bottom, top = np.minimum(ay, by), np.maximum(ay, by)
    edges = edges[(top >= low) & (bottom <= high) & (np.maximum(ax, bx) >= left)]
    ax, ay, bx, by = edges.T
    corners = [_sides(edges, x, y) for x in (left, right) for y in (low, high)]
    apart = np.all([s > e for s, e in corners], axis=0) | np.all([s < -e for s, e in corners], axis=0)
    near = ~apart & (np.minimum(ax, bx) <= right)
    through = (np.minimum(ay, by) < low) & (np.maximum(ay, by) > high)
    always = ~near & through & _crossed(edges, (left + right) / 2, (low + high) / 2)
    return edges[near | (~through & (ay != by))], (odd + int(always.sum())) % 2, bool(near.any())


def zone_cells(polygons: list[np.ndarray], grid: int) -> Iterator[tuple[int, int, int, list[tuple[int, np.ndarray]] | None]]:
    """``level, cx, cy, polygons`` of every cell that the zone touches; polygons are None in inner cells.

    Cells of level k have sides of ``grid * SPLIT ** k`` units.  A zone with a vertex out of range has no cells.
    """
    corners = np.concatenate(polygons) if polygons else np.empty((0, 4))
    if not len(corners) or np.isnan(corners).any():
        return
    (x0, y0), (x1, y1) = corners[:, :2].min(axis=0), corners[:, :2].max(axis=0)
    level = 0
    while level < MAX_LEVEL and grid * SPLIT ** level * ACROSS < max(x1 - x0, y1 - y0):
        level += 1
    side = grid * SPLIT ** level
    whole = [(0, edges) for edges in polygons]
    todo = [(level, cx, cy, whole) for cx in range(int(x0 // side), int(x1 // side) + 1)
            for cy in range(int(y0 // side), int(y1 // side) + 1)]
    while todo:
        level, cx, cy, parts = todo.pop()
        side = grid * SPLIT ** level
        # Points are rounded to whole units before they are given a cell, so they may lie half a unit outside it.
        box = (cx * side - 1, cy * side - 1, (cx + 1) * side, (cy + 1) * side)
        left, inner = [], False
        for odd, edges in parts:
            edges, odd, near = clip_polygon(edges, odd, *box)
            if near:
                left.append((odd, edges))
            elif (odd + _crossed(edges, (box[0] + box[2]) / 2, (box[1] + box[3]) / 2).sum()) % 2:
                inner = True
        if inner:
            yield level, cx, cy, None
        elif left and (level == 0 or sum(len(edges) for _, edges in left) <= FEW_EDGES):
            yield level, cx, cy, left
        elif left:
            todo += [(level - 1, cx * SPLIT + i, cy * SPLIT + j, left) for i in range(SPLIT) for j in range(SPLIT)]


def cut_zones(grid: int):
    """For ``mapInArrow`` over ``zone_id, market_id, polygons``: the rows of CELL_SCHEMA; none where polygons are null."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for zone in batch.to_pylist():
                polygons = [np.array([[e[c] for c in EDGE] for e in edges], dtype=float).reshape(-1, 4)
                            for edges in zone["polygons"] or []]
                rows = [(zone["zone_id"], zone["market_id"], level, cx, cy, parts and [
                    {"odd": odd, "edges": [dict(zip(EDGE, map(int, e))) for e in edges]} for odd, edges in parts])
                    for level, cx, cy, parts in zone_cells(polygons, grid)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)],
                                                     schema=_ARROW_SCHEMA)
    return cut
