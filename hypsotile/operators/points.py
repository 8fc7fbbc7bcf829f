"""Look up the terrain under large sets of positions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.cells import position_to_cell
from hypsotile.functions.columns import div, is_finite
from hypsotile.functions.heights import elevation_band
from hypsotile.grid import Grid
from hypsotile.operators.skew import exact_percentile, salted_join
from hypsotile.operators.surface import Surface, default_block_side
from hypsotile.operators.tasks import Columns, Output, Record
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import NEIGHBOURS
from hypsotile.sources.parquet import materialize_as_table

CELL_KEYS = ["gx", "gy"]
# The columns that hold the heights of a cell's neighbours, in the order of NEIGHBOURS.
NEIGHBOUR_COLUMNS = [
    "elev_nw",
    "elev_n",
    "elev_ne",
    "elev_w",
    "elev_e",
    "elev_sw",
    "elev_s",
    "elev_se",
]


def look_up_elevations(
    points: DataFrame, granules: DataFrame, grid: Grid, around: bool = False
) -> DataFrame:
    """Each point once, with its cell ``gx``, ``gy`` and that cell's ``elev``.

    The cell is null for an invalid position, and the height also for an uncovered cell. With
    ``around``, the columns of `AROUND` are added.

    Only distinct cells are sent to the rasters, so a block's work is bounded by its own size
    however many points crowd onto it. The way back to the points is a salted join.
    """
    steps = {
        "elev": (0, 0),
        **(dict(zip(NEIGHBOUR_COLUMNS, NEIGHBOURS)) if around else {}),
    }
    side = default_block_side(grid)

    def read_cells(block: Block, wanted: Record) -> Output:
        covered = wanted.cells[block.core(block.covered).ravel()[wanted.cells]]
        place = rows, columns = np.divmod(covered, side)
        heights = {
            name: block.core(dy=dy, dx=dx)[place] for name, (dy, dx) in steps.items()
        }
        yield Columns(heights, gx=block.west + columns, gy=block.north + rows)

    placed = points.withColumns(position_to_cell(grid))
    counts = placed.groupBy(*CELL_KEYS).count()
    # Using the counts, under keys that are never null, lets this share its shuffle with the salts.
    x, y = (F.coalesce(div(name, side), F.lit(-1)) for name in CELL_KEYS)
    wanted = (
        counts.filter("count > 0")
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(F.expr(f"collect_list(gy % {side} * {side} + gx % {side}) as cells"))
    )
    schema = ", ".join(f"{name} int" for name in (*CELL_KEYS, *steps))
    heights = Surface(granules, grid, halo=int(around)).map_with(
        wanted, read_cells, schema
    )
    distinct = placed.dropDuplicates(["point_id"])
    return salted_join(distinct, heights, CELL_KEYS, "point_id", "left", counts=counts)


def look_up_covered_points(
    points: DataFrame, granules: DataFrame, grid: Grid, around: bool = False
) -> DataFrame:
    """Like `look_up`, but only the points with a valid position in a covered cell."""
    return look_up_elevations(points, granules, grid, around).filter("elev is not null")


def interpolate_elevation(grid: Grid) -> Column:
    """The height interpolated between the four cell centres around a looked-up point."""
    east = grid.gx(F.col("lng")) - 0.5 - F.col("gx")
    south = grid.gy(F.col("lat")) - 0.5 - F.col("gy")

    def blend(offset: Column, before: Column, middle: Column, after: Column) -> Column:
        return middle + F.abs(offset) * (
            F.when(offset < 0, before).otherwise(after) - middle
        )

    cells = [
        F.col(name) for name in (*NEIGHBOUR_COLUMNS[:4], "elev", *NEIGHBOUR_COLUMNS[4:])
    ]
    return blend(
        south, *(blend(east, *cells[first : first + 3]) for first in (0, 3, 6))
    )


def compute_accuracy_by_band(
    points: DataFrame, granules: DataFrame, grid: Grid
) -> DataFrame:
    """Per band, the surface's error against measured heights, with an exact 90th percentile."""
    measured = points.filter(is_finite("measured_elev"))
    errors = materialize_as_table(
        look_up_covered_points(measured, granules, grid).select(
            elevation_band("elev").alias("band"),
            (F.col("elev") - F.col("measured_elev")).alias("error"),
        )
    )
    moments = errors.groupBy("band").agg(
        F.count("*").alias("n_points"),
        F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
    )
    sizes = errors.select("band", F.abs("error").alias("error_90"))
    return moments.join(exact_percentile(sizes, "band", "error_90", 90), "band")
