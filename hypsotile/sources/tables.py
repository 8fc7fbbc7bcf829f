"""Input table definitions. Explicit schemas avoid a schema inference job for each table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hypsotile.session import configure_arrow_batch_size

# By default, a file stream ignores files over a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path within a data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a table with this schema from the given path."""
        return spark.read.schema(self.schema).parquet(path)

    def read_stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Stream Parquet files with this schema from a directory tree."""
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(input_dir, recursiveFileLookup=True)


class RasterTable(InputTable):
    """An input table with one raster per row, which requires small Arrow batches."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Apply `configure_arrow_batch_size` to the session and read from a data directory."""
        configure_arrow_batch_size(spark)
        return super().read(spark, data_dir)

    def read_stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Apply `configure_arrow_batch_size` to the session and stream from a directory tree."""
        configure_arrow_batch_size(spark)
        return super().read_stream(spark, input_dir, files_per_batch)


FILES_SCHEMA = "path string, file_name string, modified_at timestamp, length bigint, content binary"

HEIGHT_FILES = RasterTable("height_files", FILES_SCHEMA)
FINE_HEIGHT_FILES = RasterTable("fine_height_files", FILES_SCHEMA)
STAGED_GRANULES = RasterTable(
    "staged_granules", "path string, staged_at timestamp, elev array<smallint>"
)
IMAGE_TILES = RasterTable(
    "image_tiles",
    "render_id bigint, z int, x int, y int, rendered_at timestamp, rgb binary",
)
TILE_PUTS = RasterTable(
    "tile_puts",
    "put_id bigint, tile_key string, position_path string, put_at timestamp, png binary",
)
SURVEY_POINTS = InputTable(
    "survey_points",
    "point_id bigint, track_id bigint, recorded_at timestamp, lat double, lng double, "
    "measured_elev double, cover string",
)
MAP_AREAS = InputTable(
    "map_areas",
    "area_id bigint, area_name string, min_zoom int, max_zoom int, "
    "outline array<struct<lat: double, lng: double>>",
)
PALETTES = InputTable("palettes", "palette string, min_elev int, r int, g int, b int")
