"""Terrain statistics that depend only on each cell and its immediate neighbours."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.functions.cells import cell_to_tile
from hypsotile.functions.heights import elevation_band, packed_colour
from hypsotile.functions.keys import ADDRESS, tile_key
from hypsotile.grid import Grid
from hypsotile.operators.pyramid import explode_ancestors
from hypsotile.operators.surface import Surface, square_of_block
from hypsotile.operators.tasks import Columns, Output
from hypsotile.palette import BANDS, Palette
from hypsotile.rasters.block import Block

FACINGS = ("flat", "south", "north", "west", "east")


def extract_land_cells(
    granules: DataFrame, grid: Grid, palette: Palette = BANDS
) -> DataFrame:
    """Return one row per land cell with its coordinates, height, band and packed colour."""

    def extract_cells(tile: Block) -> Output:
        land = tile.cells(tile.heights > 0)
        yield dict(
            {name: land[name].astype(np.int32) for name in land}, x=tile.x, y=tile.y
        )

    schema = "x int, y int, gx array<int>, gy array<int>, elev array<int>"
    tiles = Surface(granules, grid).map_tiles(extract_cells, schema)
    keyed_tiles = tiles.withColumn("tile_key", tile_key(grid.base_zoom))
    cells = keyed_tiles.select("tile_key", F.inline(F.arrays_zip("gx", "gy", "elev")))
    enriched = cells.withColumns(
        {**cell_to_tile(grid), "band": elevation_band("elev", palette)}
    )
    colour = packed_colour("band", palette).alias("colour")
    return enriched.select("gx", "gy", "tile_key", "cx", "cy", "elev", "band", colour)


def compute_band_histograms(
    granules: DataFrame, grid: Grid, palette: Palette = BANDS
) -> DataFrame:
    """Return each base tile's cell ``counts`` per band. Uncovered cells count as sea."""

    def build_histogram(tile: Block) -> Output:
        yield dict(
            x=tile.x, y=tile.y, counts=_band_counts(tile.heights.ravel(), palette)
        )

    return Surface(granules, grid).map_tiles(
        build_histogram, "x int, y int, counts array<int>"
    )


def compute_band_areas(
    granules: DataFrame, grid: Grid, palette: Palette = BANDS
) -> DataFrame:
    """Compute the covered cell count and true ground area per degree of latitude and band."""

    def compute_areas(square: Block) -> Output:
        row_counts = _band_counts(square.heights, palette)
        areas = (
            row_counts @ _east_west_scale(square, grid) * (grid.cell_metres / 1000) ** 2
        )
        bands = np.arange(len(row_counts))
        lat = square_of_block(square)["lat"]
        yield Columns(lat=lat, band=bands, cells=row_counts.sum(axis=1), area_km2=areas)

    squares = Surface(granules, grid, side=grid.granule_side)
    partials = squares.map(
        compute_areas, "lat int, band int, cells bigint, area_km2 double"
    )
    totals = (F.sum(name).alias(name) for name in ("cells", "area_km2"))
    return partials.filter("cells > 0").groupBy("lat", "band").agg(*totals)


def compute_height_summaries(granules: DataFrame, grid: Grid) -> DataFrame:
    """Compute covered and land cell counts and land height statistics per tile at every zoom."""

    def summarise_tile(tile: Block) -> Output:
        land = tile.heights[tile.heights > 0]
        stats = (
            dict(low=land.min(), high=land.max(), total=land.sum()) if land.size else {}
        )
        counts = dict(covered=np.count_nonzero(tile.covered), land=land.size)
        yield dict(stats | counts, z=grid.base_zoom, x=tile.x, y=tile.y)

    schema = (
        "z int, x int, y int, covered int, land int, low int, high int, total bigint"
    )
    return (
        explode_ancestors(Surface(granules, grid).map_tiles(summarise_tile, schema))
        .groupBy(*ADDRESS)
        .agg(
            F.sum("covered").alias("covered_cells"),
            F.sum("land").alias("land_cells"),
            F.min("low").alias("min_elev"),
            F.max("high").alias("max_elev"),
            F.try_divide(F.sum("total"), F.sum("land")).alias("mean_elev"),
        )
    )


def compute_slope_stats(granules: DataFrame, grid: Grid) -> DataFrame:
    """Compute land cell counts and slope statistics in degrees, per base tile and aspect."""

    def summarise_tile(tile: Block) -> Output:
        is_land = tile.core() > 0
        distance = 2 * grid.cell_metres
        east_rise, north_rise = tile.rises()
        dzdx = (east_rise / (distance * _east_west_scale(tile, grid)[:, None]))[is_land]
        dzdy = north_rise[is_land] / distance
        slopes = np.degrees(np.arctan(np.sqrt(dzdx**2 + dzdy**2)))
        aspects = np.where(
            abs(dzdy) >= abs(dzdx), (dzdy > 0) + 2 * (dzdy < 0), 4 - (dzdx > 0)
        )
        for code, aspect in enumerate(FACINGS):
            if (angles := slopes[aspects == code]).size:
                stats = dict(
                    cells=angles.size, mean_slope=angles.mean(), max_slope=angles.max()
                )
                yield dict(stats, x=tile.x, y=tile.y, facing=aspect)

    schema = (
        "x int, y int, facing string, cells int, mean_slope double, max_slope double"
    )
    return Surface(granules, grid, halo=1).map_tiles(summarise_tile, schema)


def find_spikes(granules: DataFrame, grid: Grid, threshold: int = 500) -> DataFrame:
    """Find cells more than ``threshold`` metres above or below all their neighbours.

    ``repaired_elev`` is the lower median of the neighbouring heights.
    """

    def find_outliers(block: Block) -> Output:
        heights = block.core()
        neighbours = block.neighbours()
        is_spike = heights - neighbours.max(axis=0) > threshold
        is_pit = neighbours.min(axis=0) - heights > threshold
        if (is_outlier := (is_spike | is_pit) & block.core(block.covered)).any():
            kinds = np.where(is_spike[is_outlier], "spike", "pit")
            medians = np.sort(neighbours[:, is_outlier], axis=0)[3]
            yield Columns(block.cells(is_outlier), kind=kinds, repaired_elev=medians)

    schema = "gx int, gy int, kind string, elev int, repaired_elev int"
    return Surface(granules, grid, halo=1).map(find_outliers, schema)


def find_summits(granules: DataFrame, grid: Grid, top_n: int = 3) -> DataFrame:
    """Find the ``top_n`` highest summits per tile at every zoom. Ties favour north, then west."""

    def find_top_summits(tile: Block) -> Output:
        heights, (preceding, following) = tile.core(), np.split(tile.neighbours(), 2)
        summits = tile.cells(
            (heights > preceding.max(axis=0)) & (heights >= following.max(axis=0))
        )
        top_indexes = np.argsort(-summits["elev"], kind="stable")[:top_n]
        cells = {name: values[top_indexes] for name, values in summits.items()}
        yield Columns(cells, z=grid.base_zoom, x=tile.x, y=tile.y)

    schema = "z int, x int, y int, gx int, gy int, elev int"
    candidates = explode_ancestors(
        Surface(granules, grid, halo=1).map_tiles(find_top_summits, schema)
    )
    # Spark applies the window limit per task before the shuffle, so zoom 0 does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy(*ADDRESS).orderBy(F.desc("elev"), "gy", "gx")
    )
    ranked = candidates.withColumn("place", rank).filter(F.col("place") <= top_n)
    return ranked.select(tile_key().alias("tile_key"), "place", "gx", "gy", "elev")


def _band_counts(heights: np.ndarray, palette: Palette) -> np.ndarray:
    """Count heights per band along the last axis. Bands form the first axis of the result."""
    cumulative = [
        np.count_nonzero(heights <= upper_bound, axis=-1)
        for upper_bound in palette.tops
    ]
    return np.diff(cumulative, axis=0, prepend=0, append=heights.shape[-1]).astype(
        np.int32
    )


def _east_west_scale(block: Block, grid: Grid) -> np.ndarray:
    """Return the ground width of a cell in each row, relative to a cell at the equator."""
    return abs(np.cos(np.radians(grid.centre_lat(block.north + np.arange(block.side)))))
