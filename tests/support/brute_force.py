"""Reference implementations of the path algorithms, using one dict of all cells with no tiling."""

import heapq
import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow.parquet as pq

VOID = -32768

Cell = tuple[int, int]
Cells = dict[Cell, int]


@cache
def file_values(data_dir: str) -> Cells:
    """Read the height files in `data_dir` and return the maximum value for each covered cell."""
    squares = []
    for row in pq.read_table(f"{data_dir}/height_files.parquet").to_pylist():
        name_match = re.fullmatch(
            r"([ns])(\d\d)([ew])(\d\d\d)\.hgt", row["path"][-11:], re.A | re.I
        )
        if name_match and row["content"] is not None:
            lat = int(name_match[2]) * (-1 if name_match[1] in "sS" else 1)
            lng = int(name_match[4]) * (-1 if name_match[3] in "wW" else 1)
            content = row["content"][: len(row["content"]) // 2 * 2].ljust(
                29282, b"\0"
            )[:29282]
            if abs(lat) <= 90 and -180 <= lng < 180:
                squares.append(
                    (lat, lng, np.frombuffer(content, ">i2").reshape(121, 121))
                )
    return merge(squares)


def merge(squares: Iterable[tuple[int, int, np.ndarray]]) -> Cells:
    values = {}
    for lat, lng, grid in squares:
        for (r, c), value in np.ndenumerate(grid):
            cell = (180 + lng) * len(grid) + c, (90 - lat) * len(grid) + r
            values[cell] = max(values.get(cell, VOID), int(value))
    return values


def filter_land_cells(values: Cells) -> Cells:
    return {cell: height for cell, height in values.items() if height > 0}


def get_side_neighbours(cell: Cell) -> list[Cell]:
    x, y = cell
    return [(x, y - 1), (x - 1, y), (x + 1, y), (x, y + 1)]


def around(cell: Cell) -> list[Cell]:
    x, y = cell
    return [(x + dx, y + dy) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dx or dy]


def group_by_tile(values: Cells, tile_side: int) -> Iterator[tuple[Cell, list[int]]]:
    tiles = defaultdict(list)
    for (gx, gy), value in values.items():
        tiles[gx // tile_side, gy // tile_side].append(value)
    return iter(tiles.items())


def spread(sources: Iterable[Cell], passable: Cells | set[Cell]) -> Cells:
    """Return breadth-first search distances over 4-connected cells. Sources have distance 1."""
    distances = dict.fromkeys(sources, 1)
    queue = deque(distances)
    while queue:
        cell = queue.popleft()
        for neighbour in get_side_neighbours(cell):
            if neighbour in passable and neighbour not in distances:
                distances[neighbour] = distances[cell] + 1
                queue.append(neighbour)
    return distances


def find_coastal_cells(land: Cells) -> list[Cell]:
    return [
        cell
        for cell in land
        if any(neighbour not in land for neighbour in get_side_neighbours(cell))
    ]


def find_land_masses(land: Cells, square_side: int) -> Iterator[tuple]:
    visited = set()
    for seed in sorted(land, key=lambda cell: cell[::-1]):
        if seed not in visited:
            component = spread([seed], land)
            visited.update(component)
            squares = {(gx // square_side, gy // square_side) for gx, gy in component}
            coast_length = sum(
                neighbour not in land
                for cell in component
                for neighbour in get_side_neighbours(cell)
            )
            yield *seed, len(component), len(squares), coast_length, max(
                land[cell] for cell in component
            )


def compute_flood_stats(land: Cells, tile_side: int) -> Iterator[tuple]:
    coastal_cells = find_coastal_cells(land)
    for sea_level_rise in (5, 20, 100):
        low_cells = {cell for cell, height in land.items() if height <= sea_level_rise}
        flooded = spread(low_cells.intersection(coastal_cells), low_cells)
        for tile, flags in group_by_tile(
            {cell: cell in flooded for cell in low_cells}, tile_side
        ):
            yield sea_level_rise, *tile, len(flags), sum(flags)


def compute_sea_distance_stats(land: Cells, tile_side: int) -> Iterator[tuple]:
    for tile, distances in group_by_tile(
        spread(find_coastal_cells(land), land), tile_side
    ):
        yield *tile, len(distances), sum(distance <= 5 for distance in distances), sum(
            distances
        ), max(distances)


def compute_water_levels(land: Cells) -> Cells:
    levels = {
        cell: land[cell] for cell in land if any(n not in land for n in around(cell))
    }
    queue = sorted((level, cell) for cell, level in levels.items())
    while queue:
        level, cell = heapq.heappop(queue)
        for neighbour in around(cell):
            if neighbour in land and neighbour not in levels:
                levels[neighbour] = max(level, land[neighbour])
                heapq.heappush(queue, (levels[neighbour], neighbour))
    return levels


def compute_lake_stats(land: Cells, tile_side: int) -> Iterator[tuple]:
    depths = {
        cell: level - land[cell] for cell, level in compute_water_levels(land).items()
    }
    for tile, tile_depths in group_by_tile(depths, tile_side):
        yield *tile, len(tile_depths), sum(depth > 0 for depth in tile_depths), sum(
            tile_depths
        ), max(tile_depths)


def find_peaks(land: Cells, min_prominence: int) -> Iterator[tuple]:
    """Yield prominent peaks, finding each saddle by highest-first search for a better-ranked cell."""

    def rank_key(cell: Cell) -> tuple:
        return -land.get(cell, 0), cell[1], cell[0]

    for peak, height in land.items():
        if any(rank_key(neighbour) < rank_key(peak) for neighbour in around(peak)):
            continue
        queue = [(-height, peak)]
        visited = {peak}
        saddle = 0
        while queue and not saddle:
            neg_min_height, cell = heapq.heappop(queue)
            if rank_key(cell) < rank_key(peak):
                saddle = -neg_min_height
            for neighbour in around(cell):
                if neighbour in land and neighbour not in visited:
                    visited.add(neighbour)
                    heapq.heappush(
                        queue, (max(neg_min_height, -land[neighbour]), neighbour)
                    )
        if height - saddle >= min_prominence:
            yield *peak, height, saddle, height - saddle


def compute_flow_targets(land: Cells) -> dict[Cell, Cell]:
    targets = {}
    for cell, height in land.items():
        slopes = {
            n: (height - land.get(n, 0)) / math.dist(cell, n) for n in around(cell)
        }
        if slopes[steepest := max(slopes, key=slopes.get)] > 0:
            targets[cell] = steepest
    return targets


def drainage_basins(land: Cells) -> Iterator[tuple]:
    targets = compute_flow_targets(land)
    path_lengths = defaultdict(list)
    for cell in land:
        steps = 0
        while cell in targets:
            cell, steps = targets[cell], steps + 1
        path_lengths[cell].append(steps)
    for outlet, steps in path_lengths.items():
        yield *outlet, "pit" if outlet in land else "sea", len(steps), max(steps)


def find_river_cells(land: Cells, min_upstream: int) -> Iterator[tuple]:
    targets = compute_flow_targets(land)
    flow_accumulation = Counter()
    for cell in sorted(land, key=land.get, reverse=True):
        flow_accumulation[cell] += 1
        flow_accumulation[targets.get(cell)] += flow_accumulation[cell]
        if flow_accumulation[cell] >= min_upstream:
            yield *cell, flow_accumulation[cell], *targets.get(cell, (None, None))


def fill_voids(values: Cells) -> Iterator[tuple]:
    known = {cell: value for cell, value in values.items() if value != VOID}
    voids = set(values) - set(known)
    candidates, iteration = set(voids), 0
    while candidates:
        iteration += 1
        neighbour_heights = {
            void: [known[n] for n in around(void) if n in known] for void in candidates
        }
        filled = {
            void: sum(heights) // len(heights)
            for void, heights in neighbour_heights.items()
            if heights
        }
        yield from ((*void, value, iteration) for void, value in filled.items())
        known.update(filled)
        voids.difference_update(filled)
        candidates = {
            neighbour
            for void in filled
            for neighbour in around(void)
            if neighbour in voids
        }
    yield from ((*void, None, None) for void in voids)
