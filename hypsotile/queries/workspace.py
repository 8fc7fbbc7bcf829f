"""Input and output helpers shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from hypsotile.grid import COARSE_GRID, Grid
from hypsotile.operators import granules, puts
from hypsotile.operators.tiles import with_checksum
from hypsotile.session import new_scratch_path
from hypsotile.sources.parquet import get_raster_write_options, save
from hypsotile.sources.staging import Staging
from hypsotile.sources.tables import HEIGHT_FILES, STAGED_GRANULES, TILE_PUTS
from hypsotile.sources.tile_store import TileStore

# The grid used by all input tables except the fine height files.
GRID = COARSE_GRID


class Workspace:
    """The output directory for a single query run."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self._spark = spark
        self._root = out_dir or new_scratch_path(spark, "query")

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self._root}/{name}"

    def staging(self, extra_columns: str = "", grid: Grid = GRID) -> Staging:
        """Return the staging table for this run."""
        return Staging(self._spark, self.path("staging"), grid, extra_columns)

    def store(self, extra_columns: str = "", grid: Grid = GRID) -> TileStore:
        """Return the tile store for this run."""
        return TileStore(self._spark, self.path("store"), grid, extra_columns)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame as a table and read it back."""
        return save(df, self.path(name))

    def save_rasters(
        self, tiles: DataFrame, name: str, raster_column: str
    ) -> DataFrame:
        """Like `save`, for one base tile raster per row, sorted by x and y within partitions."""
        options = get_raster_write_options(raster_column, 4 * GRID.tile_side**2)
        return save(
            tiles.sortWithinPartitions("x", "y"), self.path(name), options=options
        )


def read_file_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid granules from the input height files."""
    return granules.from_files(HEIGHT_FILES.read(spark, data_dir), GRID)


def read_surface_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_file_granules`, but avoids a scan. Use only for building the merged surface."""
    return granules.from_files_keep_unreadable(HEIGHT_FILES.read(spark, data_dir), GRID)


def staged_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the granules staged by previous runs."""
    return granules.from_arrays(STAGED_GRANULES.read(spark, data_dir))


def read_logged_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each tile from the store's write log."""
    return puts.get_latest_puts(TILE_PUTS.read(spark, data_dir), GRID)


def compute_tile_checksums(store: TileStore, *expressions: str) -> DataFrame:
    """Select the given SQL expressions for each stored tile, plus the ``rgb_md5`` of its PNG."""
    return with_checksum(store.read().selectExpr(*expressions, "png"), store.grid)


def with_upsert_action(after: DataFrame, before: DataFrame, join_key: str) -> DataFrame:
    """Add an ``action`` column (``inserted``, ``replaced`` or ``kept``) by comparing snapshots."""
    prior = before.selectExpr(join_key, "version as earlier")
    action = "case when earlier is null then 'inserted' when earlier < version then 'replaced'"
    return after.join(prior, join_key, "left").selectExpr(
        "*", f"{action} else 'kept' end as action"
    )
