"""The tile store: PNG tiles keyed by layer and ``z/x/y``."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, tile_key
from hypsotile.grid import Grid
from hypsotile.layers import TERRAIN, Layer
from hypsotile.operators.granules import SquareKey
from hypsotile.sources.parquet import get_raster_write_options
from hypsotile.sources.versioned import VersionedTable

_SCHEMA = (
    "layer string, z int, x int, y int, tile_key string, position_path string, "
    "put_id bigint, render_id bigint, put_at timestamp, png binary"
)
_SORT_COLUMNS = ["z", "layer", "x", "y"]


class TileStore(VersionedTable):
    """Tiles partitioned by zoom and sorted by address, to enable data skipping on range reads.

    Writers must supply ``z``, ``x``, ``y`` and ``png``. ``layer`` defaults to terrain,
    ``position_path`` to the tile key, and ``put_at`` to the write time. ``put_id`` or
    ``render_id`` identifies the logged put or rendered image that a tile came from.
    ``extra_schema`` is a DDL string of additional columns to store with each tile.
    """

    def __init__(
        self, spark: SparkSession, path: str, grid: Grid, extra_schema: str = ""
    ) -> None:
        schema = f"{_SCHEMA}, {extra_schema}" if extra_schema else _SCHEMA
        options = get_raster_write_options("png", grid.image_bytes)
        key = ["layer", *ADDRESS]
        super().__init__(
            spark,
            path,
            schema,
            key,
            partition_by=["z"],
            options=options,
            sizes=asdict(grid),
        )
        self.grid = grid

    def tiles(
        self,
        layer: Layer = TERRAIN,
        z: int | None = None,
        x: tuple[int, int] | None = None,
        y: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read a layer's tiles, optionally filtered by zoom and inclusive x and y ranges."""
        predicate = F.col("layer") == layer.name
        if z is not None:
            predicate &= F.col("z") == z
        for name, bounds in (("x", x), ("y", y)):
            if bounds:
                predicate &= F.col(name).between(*bounds)
        return self.read().filter(predicate)

    def around(self, squares: Collection[SquareKey]) -> DataFrame:
        """Read the tiles overlapping the given squares, and their sibling tiles.

        The filter is pushed down to the scan and may match additional tiles.
        """
        grid = self.grid

        def get_tile_indexes(origins: set[int]) -> set[int]:
            side = grid.tile_side
            bounds = (
                (origin // side, (origin + grid.granule_side - 1) // side)
                for origin in origins
            )
            return {index for low, high in bounds for index in range(low, high + 1)}

        x_origins = {grid.gx(lng) for _, lng in squares}
        y_origins = {grid.gy(lat) for lat, _ in squares}
        return self.around_tiles(
            get_tile_indexes(x_origins), get_tile_indexes(y_origins)
        )

    def around_tiles(
        self, x_indexes: Collection[int], y_indexes: Collection[int]
    ) -> DataFrame:
        """Read the base tiles at the given indexes, their ancestors, and the siblings of both."""

        def format_in_list(base_indexes: Collection[int], z: int) -> str:
            ancestors = {index >> (self.grid.base_zoom - z) for index in base_indexes}
            return ", ".join(
                map(str, sorted(ancestors | {index ^ 1 for index in ancestors}))
            )

        zoom_predicates = (
            f"z = {z} and x in ({format_in_list(x_indexes, z)}) and y in ({format_in_list(y_indexes, z)})"
            for z in range(self.grid.base_zoom + 1)
        )
        return self.read().filter(
            " or ".join(zoom_predicates) if x_indexes and y_indexes else "false"
        )

    def _complete(self, rows: DataFrame) -> DataFrame:
        key, input_columns = tile_key(), rows.columns
        defaults = {
            "layer": F.lit(TERRAIN.name),
            "tile_key": key,
            "position_path": key,
            "put_at": F.current_timestamp(),
        }
        missing_columns = {
            name: value for name, value in defaults.items() if name not in input_columns
        }
        return rows.withColumns(missing_columns).sortWithinPartitions(*_SORT_COLUMNS)

    def _cluster(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*_SORT_COLUMNS)
