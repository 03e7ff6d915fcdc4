"""Links between the occupied cells of a space-time grid, found tile by tile.

A tile is a block of ``SIDE`` x ``SIDE`` places over ``DAYS`` days.  It comes
with the cells around it that its own cells may be linked to, so every link is
found in one place.  Linked cells of a tile are joined there already; only
links that leave the tile remain, so what is left of the graph doesn't grow with
the number of cells in crowded regions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Cells along a tile's edges: in latitude and longitude, and in days.
SIDE, DAYS = 8, 16
TILE = ["tile_la", "tile_lo", "tile_d"]
#: Rows worked on at once, unless a single tile has more.
CHUNK_ROWS = 1 << 17
FOUND = "cla long, clo long, d int, node long, part long"


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by tile, as tables that don't cut any tile."""
    held, size, enough = [], 0, CHUNK_ROWS
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size < enough:
            continue
        table = pa.concat_tables(held)
        in_last = np.logical_and.reduce([(at := table[c].to_numpy()) == at[-1] for c in TILE])
        cut = size - int(in_last.sum())
        if cut:
            yield table.slice(0, cut)
        held, size = [table.slice(cut)], size - cut
        enough = max(CHUNK_ROWS, 2 * size)
    if size:
        yield pa.concat_tables(held)


def components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the nodes 0 to ``size`` - 1 that each is connected to by the edges ``a``-``b``."""
    least = np.arange(size)
    while True:
        u, v = least[a], least[b]
        apart = u != v
        if not apart.any():
            return least
        a, b, u, v = a[apart], b[apart], u[apart], v[apart]
        np.minimum.at(least, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(least, least[least]):
            least = least[least]


def _rows_of(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``first`` to ``first + count - 1`` of each range, one range after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def tile_linker(reach: int):
    """A ``mapInArrow`` function that joins linked cells within tiles; cells are ``reach`` units wide.

    Input: rows sorted by tile, with a day ``d``, a latitude ``la``, the extreme
    longitudes ``lo_min`` and ``lo_max`` there, and ``node``, the smallest id.
    Output (``FOUND``): a row for each cell of a tile, with its smallest id as
    ``node`` and that of all cells joined to it as ``part``; and for each link from
    a part to a cell of another tile a row without ``cla``, ``clo`` and ``d``.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            yield link_cells({c: table[c].to_numpy().astype(np.int64) for c in table.column_names})

    def link_cells(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        starts = np.logical_or.reduce([np.diff(rows[c], prepend=rows[c][0]) != 0 for c in TILE])
        # Places within the tile; those around it are at both ends, in latitude only at the upper one.
        x = rows["la"] // reach - rows["tile_la"] * SIDE
        y = rows["lo_min"] // reach - rows["tile_lo"] * SIDE + 1
        z = rows["d"] - rows["tile_d"] * DAYS + 1
        code = ((np.cumsum(starts) * (SIDE + 1) + x) * (SIDE + 2) + y) * (DAYS + 2) + z
        order = np.argsort(code, kind="stable")
        code, first = np.unique(code[order], return_index=True)
        la, lo_min, lo_max = (rows[c][order] for c in ("la", "lo_min", "lo_max"))
        count = np.diff(first, append=len(la))
        south, north = np.minimum.reduceat(la, first), np.maximum.reduceat(la, first)
        west, east = np.minimum.reduceat(lo_min, first), np.maximum.reduceat(lo_max, first)
        node = np.minimum.reduceat(rows["node"][order], first)
        at = order[first]
        own = (x[at] < SIDE) & (y[at] >= 1) & (y[at] <= SIDE) & (z[at] >= 1) & (z[at] <= DAYS)
        home = np.flatnonzero(own)

        def neighbours(up: int, right: int, later: int) -> tuple[np.ndarray, np.ndarray]:
            """The tile's cells that have a neighbour there, and these neighbours."""
            wanted = code[home] + (up * (SIDE + 2) + right) * (DAYS + 2) + later
            found = np.minimum(np.searchsorted(code, wanted), len(code) - 1)
            there = code[found] == wanted
            return home[there], found[there]

        def corners_meet(a: np.ndarray, b: np.ndarray, side: int) -> np.ndarray:
            """Whether any row of the southern cell is in reach of one of the cell diagonally north of it.

            Southern rows reach up to a latitude and out to a longitude.  Going down in
            latitude, the farthest longitude so far tells whether a northern row is in reach.
            """
            pair, high, far, northern = [], [], [], []
            for cell, is_north in ((a, 0), (b, 1)):
                row, which = _rows_of(first[cell], count[cell]), np.repeat(np.arange(len(cell)), count[cell])
                edge = lo_max if (side == 1) != bool(is_north) else lo_min
                pair.append(which)
                high.append(la[row] - is_north * reach)
                far.append(side * (edge[row] - west[a][which] // reach * reach) - is_north * reach)
                northern.append(np.full(len(row), is_north))
            pair, high, far, northern = map(np.concatenate, (pair, high, far, northern))
            by = np.lexsort((northern, -high, pair))
            pair, far, northern = pair[by], far[by] + reach, northern[by] == 1
            # Each pair has a range of numbers of its own, so one running maximum serves them all.
            base = pair * 4 * reach
            best = np.maximum.accumulate(np.where(northern, base - 1, base + far))
            met = np.zeros(len(a), dtype=bool)
            met[pair[northern & (best >= base + far)]] = True
            return met

        links = [neighbours(0, 0, 1)]
        for later in (-1, 0, 1):
            a, b = neighbours(0, 1, later)
            links.append((a[near := west[b] - east[a] <= reach], b[near]))
            a, b = neighbours(1, 0, later)
            links.append((a[near := south[b] - north[a] <= reach], b[near]))
            for side in (1, -1):
                a, b = neighbours(1, side, later)
                gap = west[b] - east[a] if side == 1 else west[a] - east[b]
                near = (gap <= reach) & (south[b] - north[a] <= reach)
                a, b = a[near], b[near]
                links.append((a[met := corners_meet(a, b, side)], b[met]))
        a, b = (np.concatenate(ends) for ends in zip(*links, strict=True))
        inside = own[b]
        least = components(len(code), a[inside], b[inside])
        part = node.copy()
        np.minimum.at(part, least, node)
        part = part[least]
        leaving = np.unique(np.stack([node[b[~inside]], part[a[~inside]]]), axis=1)
        blank = np.zeros(leaving.shape[1], dtype=np.int64)
        cell = [la[first][home] // reach, lo_min[first][home] // reach, rows["d"][at][home]]
        missing = np.concatenate([np.zeros(len(home), dtype=bool), np.ones(len(blank), dtype=bool)])
        places = [pa.array(np.concatenate([c, blank]), kind, mask=missing) for c, kind in zip(cell, (pa.int64(), pa.int64(), pa.int32()), strict=True)]
        ends = [pa.array(np.concatenate([own_end, out])) for own_end, out in zip((node[home], part[home]), leaving, strict=True)]
        return pa.RecordBatch.from_arrays([*places, *ends], ["cla", "clo", "d", "node", "part"])

    return link
