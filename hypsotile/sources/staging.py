"""The staging table: decoded granules, one per source path."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hypsotile.grid import Grid
from hypsotile.operators import granules
from hypsotile.sources.parquet import get_raster_write_options
from hypsotile.sources.tables import STAGED_GRANULES
from hypsotile.sources.versioned import VersionedTable

# Reading one square from a sorted table decodes at most this many unrelated rasters per write.
GRANULES_PER_ROW_GROUP = 32


class Staging(VersionedTable):
    """Granules keyed by path, using the schema defined in `hypsotile.operators.granules`.

    ``extra_schema`` is a DDL string of additional columns to store with each granule.
    """

    def __init__(
        self, spark: SparkSession, path: str, grid: Grid, extra_schema: str = ""
    ) -> None:
        schema = (
            f"{granules.SCHEMA}, {extra_schema}" if extra_schema else granules.SCHEMA
        )
        options = get_raster_write_options(
            "heights", grid.granule_bytes, GRANULES_PER_ROW_GROUP
        )
        sizes = {"granule_side": grid.granule_side}
        super().__init__(
            spark, path, schema, key=["path"], options=options, sizes=sizes
        )
        self.grid = grid

    @cached_property
    def quarantine(self) -> VersionedTable:
        """The table of rejected paths and their rejection reasons."""
        return self.side_table("quarantine", "path string, reason string", ["path"])

    @cached_property
    def merged(self) -> "Staging":
        """One raster per square with many granules, maintained by `hypsotile.plans.squares`."""
        extra_schema = "through int, n_copies bigint"
        return Staging(self.spark, f"{self.path}/merged", self.grid, extra_schema)

    def _cluster(self, rows: DataFrame) -> DataFrame:
        return granules.sort_by_square(rows)


def read_staged(spark: SparkSession, path: str, grid: Grid) -> DataFrame:
    """Read a `Staging` table, or a plain table of ``path``, ``staged_at`` and ``elev`` arrays.

    A plain table may contain invalid file names, for which ``lat`` and ``lng`` are null.
    """
    staging = Staging(spark, path, grid)
    if staging.version():
        return staging.read().drop("version")
    return granules.parse_staged_arrays(STAGED_GRANULES.read_path(spark, path))
