"""Validate and deduplicate the tile store's write log and rendered images awaiting storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, parse_tile_key, is_valid_tile_index
from hypsotile.grid import Grid
from hypsotile.layers import TERRAIN
from hypsotile.operators.skew import get_latest_per_key
from hypsotile.operators.tiles import encode_images

PUT_ORDER = ["put_at", "put_id"]


def filter_valid_puts(puts: DataFrame, grid: Grid) -> DataFrame:
    """Return the puts with a valid tile key, parsing the key into ``z``, ``x`` and ``y``."""
    return puts.withColumns(parse_tile_key("tile_key", grid)).filter("z is not null")


def filter_invalid_puts(puts: DataFrame, grid: Grid) -> DataFrame:
    """Return the puts rejected by `filter_valid_puts`, deduplicated by ``put_id``."""
    return puts.filter(parse_tile_key("tile_key", grid)["z"].isNull()).dropDuplicates(
        ["put_id"]
    )


def get_latest_puts(puts: DataFrame, grid: Grid) -> DataFrame:
    """Return the latest put per valid key, which is the store's state after replaying the log."""
    return filter_valid_puts(get_latest_per_key(puts, ["tile_key"], PUT_ORDER), grid)


def has_png() -> Column:
    """Check that a row's ``png`` is non-empty, without validating its contents."""
    return F.octet_length("png") > 0


def image_rejection_reason(grid: Grid) -> Column:
    """Return ``bad_address`` or ``bad_size`` for an image that cannot be stored, otherwise null."""
    has_valid_address = (
        (F.col("z") == grid.base_zoom)
        & is_valid_tile_index("x", grid)
        & is_valid_tile_index("y", grid)
    )
    has_valid_size = F.octet_length("rgb").eqNullSafe(grid.image_bytes)
    return F.when(~has_valid_address, "bad_address").when(~has_valid_size, "bad_size")


def get_latest_images(images: DataFrame, grid: Grid) -> DataFrame:
    """Return the latest valid image for each base tile."""
    return get_latest_per_key(
        images.filter(image_rejection_reason(grid).isNull()),
        ADDRESS,
        ["rendered_at", "render_id"],
    )


def filter_upsert_candidates(
    incoming: DataFrame, held: DataFrame, version_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Drop incoming rows whose address is already stored in ``held`` at the same or a later version.

    If two rows tie on ``version_columns`` but differ in ``id_column``, the incoming row is kept.
    """
    version = F.struct(*version_columns)
    stored_version = F.col("rival")
    stored = held.select(
        *ADDRESS, version.alias("rival"), F.col(id_column).alias("rival_id")
    )
    is_redundant = (version < stored_version) | (
        (version == stored_version) & (F.col(id_column) == F.col("rival_id"))
    )
    joined = incoming.join(stored, ADDRESS, "left")
    return joined.filter(~is_redundant.eqNullSafe(True)).drop("rival", "rival_id")


def images_as_tiles(
    images: DataFrame, grid: Grid, held: DataFrame | None = None
) -> DataFrame:
    """Encode the latest images as terrain tiles, using their render time as ``put_at``.

    Images that are already stored in ``held``, or are older than the stored tile, are skipped.
    """
    layer = F.lit(TERRAIN.name).alias("layer")
    put_at = F.col("rendered_at").alias("put_at")
    latest = get_latest_images(images, grid).select(
        layer, *ADDRESS, put_at, "render_id", "rgb"
    )
    upserts = (
        filter_upsert_candidates(latest, held, ["put_at"], "render_id")
        if held
        else latest
    )
    return encode_images(upserts, grid)
