"""Data quality checks for the tile store and its write log."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, parse_tile_key, ancestor_address, tile_key
from hypsotile.grid import Grid
from hypsotile.layers import TERRAIN, Layer
from hypsotile.operators.granules import SQUARE, explode_covering_tiles
from hypsotile.operators.puts import PUT_ORDER, has_png, filter_valid_puts
from hypsotile.operators.pyramid import build_parent_images
from hypsotile.operators.skew import with_range_slices
from hypsotile.operators.tasks import (
    Output,
    Record,
    map_groups,
    map_partitions,
    map_rows,
)
from hypsotile.operators.tiles import decoded
from hypsotile.palette import SEA_COLOUR
from hypsotile.rasters import png
from hypsotile.rasters.images import count_changes
from hypsotile.session import materialize

_CHANGE_COLUMNS = [
    "put_id",
    "tile_key",
    "previous_put_id",
    "changed_pixels",
    "drowned_pixels",
]
_CHANGE_SCHEMA = "put_id bigint, tile_key string, previous_put_id bigint, changed_pixels int, drowned_pixels int"

DecodedPut = tuple[Record, np.ndarray]


def find_put_errors(puts: DataFrame, grid: Grid) -> DataFrame:
    """Return a row per put and error: ``bad_key``, ``bad_position``, ``no_png`` or ``bad_png``."""

    def validate_png(put: Record) -> Output:
        is_valid = png.is_valid_png(put.png, grid.image_side) if put.png else None
        yield dict(put._asdict(), sound=is_valid)

    schema = "put_id bigint, tile_key string, position_path string, sound boolean"
    checked = map_rows(
        puts.select("put_id", "tile_key", "position_path", "png"), validate_png, schema
    )
    error_codes = F.array(
        F.when(parse_tile_key("tile_key", grid)["z"].isNull(), "bad_key"),
        F.when(~F.col("position_path").eqNullSafe(F.col("tile_key")), "bad_position"),
        F.when(F.isnull("sound"), "no_png").when(~F.col("sound"), "bad_png"),
    )
    errors = checked.select("put_id", F.explode(error_codes).alias("fault"), "tile_key")
    return errors.filter("fault is not null").distinct()


def audit_parent_tiles(
    tiles: DataFrame, grid: Grid, layer: Layer = TERRAIN
) -> DataFrame:
    """Compare each parent tile with the image rebuilt from its children.

    Tiles with an invalid PNG are treated as missing.
    """

    def audit_parent(
        address: tuple[int, int, int], group: Iterator[DecodedPut]
    ) -> dict:
        z, x, y = address
        images = {(row.z, row.x, row.y): pixels for row, pixels in group}
        stored = images.pop(address, None)
        result = dict(z=z, x=x, y=y, n_children=len(images))
        if stored is None or not images:
            return dict(result, state="missing" if images else "childless")
        children = {child[1:]: pixels for child, pixels in images.items()}
        expected = build_parent_images(children, layer, grid)[x, y]
        n_mismatched, n_changed_to_fill = count_changes(expected, stored, layer.fill)
        state = "differs" if n_mismatched else "ok"
        return dict(
            result,
            state=state,
            wrong_pixels=n_mismatched,
            drowned_pixels=n_changed_to_fill,
        )

    def audit_partition(rows: Iterator[Record]) -> Output:
        groups = groupby(
            _decode_valid_rows(rows, grid), lambda decoded_tile: decoded_tile[0][:3]
        )
        return (audit_parent(address, group) for address, group in groups)

    # Emit each tile twice: once keyed by its own address and once by its parent's.
    exploded = tiles.withColumn("levels", F.explode(F.lit([0, 1])))
    keys = {f"head_{name}": value for name, value in ancestor_address("levels").items()}
    keyed = exploded.withColumns(keys).filter(
        F.col("head_z").between(0, grid.base_zoom - 1)
    )
    groups = (
        keyed.select(*keys, *ADDRESS, "png")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    schema = "z int, x int, y int, n_children int, state string, wrong_pixels int, drowned_pixels int"
    results = map_partitions(groups, audit_partition, schema)
    return results.select(tile_key().alias("tile_key"), "*").drop(*ADDRESS)


def find_stale_tiles(granules: DataFrame, puts: DataFrame, grid: Grid) -> DataFrame:
    """Find ``missing``, ``stale`` and ``orphan`` tiles by comparing source and put timestamps."""
    squares = granules.groupBy(*SQUARE).agg(F.max("version_at").alias("source_at"))
    source_times = explode_covering_tiles(squares, grid).select(*ADDRESS, "source_at")
    put_times = filter_valid_puts(puts, grid).select(*ADDRESS, "put_at")
    latest = (
        source_times.unionByName(put_times, allowMissingColumns=True)
        .groupBy(*ADDRESS)
        .agg(F.max("source_at").alias("source_at"), F.max("put_at").alias("put_at"))
    )
    reason = (
        F.when(F.isnull("put_at"), "missing")
        .when(F.isnull("source_at"), "orphan")
        .when(F.col("put_at") < F.col("source_at"), "stale")
    )
    statuses = latest.select(
        tile_key().alias("tile_key"), reason.alias("reason"), "source_at", "put_at"
    )
    return statuses.filter("reason is not null")


def count_versions(puts: DataFrame) -> DataFrame:
    """Count distinct puts (``n_versions``) and sum their PNG sizes (``total_bytes``) per key."""
    sizes = puts.select(
        "tile_key", "put_id", F.octet_length("png").alias("size")
    ).distinct()
    return sizes.groupBy("tile_key").agg(
        F.count("*").alias("n_versions"),
        F.zeroifnull(F.sum("size")).alias("total_bytes"),
    )


def compute_change_history(puts: DataFrame, grid: Grid) -> DataFrame:
    """Count the pixels each valid put changed, and changed to sea, since the previous valid put.

    The log is range-partitioned into even slices, which spreads a hot key over many tasks. Each
    task also emits its first and last image so a second pass can diff across slice boundaries.
    """

    def diff_within_slice(rows: Iterator[Record]) -> Output:
        previous = None
        for current in _decode_valid_rows(rows, grid):
            if previous is None:
                yield current[0]._asdict()
            elif previous[0].tile_key == current[0].tile_key:
                yield _diff_versions(previous, current)
            previous = current
        if previous is not None:
            yield previous[0]._asdict()

    def diff_across_slices(boundary_rows: Iterator[Record]) -> Output:
        pairs = pairwise(_decode_valid_rows(boundary_rows, grid))
        return (
            _diff_versions(old, new)
            for old, new in pairs
            if old[0].slice != new[0].slice
        )

    sort_keys = ["tile_key", *PUT_ORDER]
    versions = (
        filter_valid_puts(puts.filter(has_png()), grid)
        .select(*sort_keys, "png")
        .distinct()
    )
    sorted_versions = with_range_slices(versions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = f"{_CHANGE_SCHEMA}, put_at timestamp, png binary, slice int"
    slice_results = materialize(
        map_partitions(sorted_versions, diff_within_slice, schema)
    )
    boundary_rows = slice_results.filter("slice is not null")
    boundary_diffs = map_groups(
        boundary_rows, ["tile_key"], diff_across_slices, _CHANGE_SCHEMA, PUT_ORDER
    )
    return (
        slice_results.filter("slice is null")
        .select(*_CHANGE_COLUMNS)
        .union(boundary_diffs)
    )


def _decode_valid_rows(rows: Iterator[Record], grid: Grid) -> Iterator[DecodedPut]:
    return ((row, pixels) for row, pixels in decoded(rows, grid) if pixels is not None)


def _diff_versions(before: DecodedPut, after: DecodedPut) -> dict:
    (old, old_pixels), (new, new_pixels) = before, after
    counts = count_changes(old_pixels, new_pixels, SEA_COLOUR)
    return dict(zip(_CHANGE_COLUMNS, (new.put_id, new.tile_key, old.put_id, *counts)))
