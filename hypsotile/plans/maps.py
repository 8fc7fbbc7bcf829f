"""Jobs that render granules into a tile store and keep the map up to date."""

import logging
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.grid import FULL_GRID, Grid
from hypsotile.layers import TERRAIN, Layer, max_halo
from hypsotile.operators import granules as granule_ops
from hypsotile.operators.pyramid import (
    ancestors,
    render_map,
    rerender_changed_tiles,
    rerender_ancestors,
)
from hypsotile.operators.tiles import render_base_tiles
from hypsotile.plans.ingest import ingest, ingest_changes, merge_granules
from hypsotile.plans.maintenance import get_skipped_paths_table
from hypsotile.plans.squares import read_surface
from hypsotile.session import run_concurrently
from hypsotile.sources.staging import Staging, read_staged
from hypsotile.sources.tile_store import TileStore
from hypsotile.sources.versioned import Marks

log = logging.getLogger(__name__)

# Keys of a store's commit metadata (marks): the last completed zoom, the rendered staging version,
# the source table id, the layer checksum, and the base tile version that a layer's parents reflect.
_ZOOM = "zoom"
_STAGED = "staged"
_SOURCE = "source"
_LAYERS = "layers"
_PARENTS = "parents of {layer}"

_STORE_MISMATCH_MESSAGE = (
    "the store holds other tiles; create it anew or put the map over them"
)


@dataclass(frozen=True)
class BuildReport:
    """Summary of a map build. ``skipped`` lists the ``path`` of rows with an invalid name."""

    store: TileStore
    granules_read: int
    skipped: DataFrame


def build_map(
    spark: SparkSession,
    staging_path: str,
    store_path: str,
    grid: Grid = FULL_GRID,
    layers: Sequence[Layer] = (TERRAIN,),
    zooms_per_commit: int = 1,
) -> BuildReport:
    """Render a staging table into an empty store, or resume an interrupted build.

    If a `Staging` table has changed since the build, the map is refreshed. Raises `ValueError` if a
    plain table has changed or the store was built from a different table.
    """
    staging = Staging(spark, staging_path, grid)
    store = TileStore(spark, store_path, grid)
    version = staging.version()
    staged = read_staged(spark, staging_path, grid)
    # A plain table has no table id, so identify it by a checksum of its paths and timestamps.
    hash_sum = F.sum(F.hash("path", "version_at"))
    granules_read, checksum = staged.agg(F.count("lat"), F.zeroifnull(hash_sum)).first()
    source_id = staging.marks().get("table", checksum)
    resuming = _is_built_from(store, source_id, layers)
    skipped = get_skipped_paths_table(store)

    def build_tiles() -> None:
        if not resuming:
            granules = (
                read_surface(staging)
                if version
                else granule_ops.filter_valid_names(staged)
            )
            store_base(
                render_base_tiles(granules, grid, layers),
                store,
                _marks(source_id, version, layers),
            )
        finish_pyramid(store, layers, zooms_per_commit=zooms_per_commit)
        if version:
            refresh_map(staging, store, layers)

    def write_skipped_paths() -> None:
        if not resuming or not skipped.version():
            skipped.create(staged.filter("lat is null").select("path").distinct())

    run_concurrently(spark, build_tiles, write_skipped_paths)
    log.info(
        "read %d granules; skipped paths are in %s/skipped", granules_read, store_path
    )
    return BuildReport(store, granules_read, skipped.read().select("path"))


def files_to_map(
    spark: SparkSession,
    landing_folder: str,
    staging_path: str,
    store_path: str,
    grid: Grid = FULL_GRID,
    layers: Sequence[Layer] = (TERRAIN,),
) -> TileStore:
    """Ingest a folder in full, then `refresh_map`. Skipped paths are in the staging quarantine."""
    store = TileStore(spark, store_path, grid)
    validate_store(Staging(spark, staging_path, grid), store, layers)
    refresh_map(ingest(spark, landing_folder, staging_path, grid), store, layers)
    return store


def build_by_zoom(
    granules: DataFrame,
    store: TileStore,
    layers: Sequence[Layer] = (TERRAIN,),
    min_zoom: int = 0,
    zooms_per_commit: int = 1,
) -> None:
    """Render granules into a store zoom by zoom, skipping zooms that are already stored."""
    if store.marks().get(_ZOOM) is None:
        store_base(render_base_tiles(granules, store.grid, layers), store)
    finish_pyramid(store, layers, min_zoom, zooms_per_commit)


def store_base(tiles: DataFrame, store: TileStore, marks: Marks | None = None) -> None:
    """Write the base tiles of a new pyramid to an empty store."""
    if store.version() and not store.read().isEmpty():
        raise ValueError(_STORE_MISMATCH_MESSAGE)
    store.create(tiles, {**(marks or {}), _ZOOM: store.grid.base_zoom})


def finish_pyramid(
    store: TileStore,
    layers: Sequence[Layer] = (TERRAIN,),
    min_zoom: int = 0,
    zooms_per_commit: int = 1,
) -> None:
    """Resume the pyramid build from the last completed zoom, reading only the store.

    Each zoom is committed before the next one begins and serves as a checkpoint. A higher
    ``zooms_per_commit`` trades checkpoints for fewer jobs.
    """
    completed_zoom = store.marks().get(_ZOOM)
    if completed_zoom is None:
        raise ValueError("the store has no complete base zoom to build on")
    for zoom in range(completed_zoom, min_zoom, -zooms_per_commit):
        target_zoom = max(zoom - zooms_per_commit, min_zoom)
        children = store.read().filter(f"z = {zoom}")
        store.append(
            ancestors(children, store.grid, layers, zoom, target_zoom),
            {_ZOOM: target_zoom},
        )
        log.info("stored zooms %d to %d", zoom - 1, target_zoom)


def upsert_map(
    granules: DataFrame, store: TileStore, layers: Sequence[Layer] = (TERRAIN,)
) -> None:
    """Upsert a full map in one commit, replacing tiles with matching keys and keeping the rest."""
    store.upsert(render_map(granules, store.grid, layers))


def add_delivery(
    delivery: DataFrame,
    staging: Staging,
    store: TileStore,
    layers: Sequence[Layer] = (TERRAIN,),
) -> None:
    """Stage new granules and re-render the affected tiles."""
    validate_store(staging, store, layers)
    merge_granules(staging, delivery)
    refresh_map(staging, store, layers)


def update_from_folder(
    landing_folder: str,
    staging: Staging,
    store: TileStore,
    layers: Sequence[Layer] = (TERRAIN,),
    clamp: bool = False,
    strict: bool = False,
) -> None:
    """Stage the new and changed files of a folder and re-render the affected tiles."""
    validate_store(staging, store, layers)
    ingest_changes(landing_folder, staging, clamp, strict)
    refresh_map(staging, store, layers)


def withdraw(
    paths: DataFrame,
    staging: Staging,
    store: TileStore,
    layers: Sequence[Layer] = (TERRAIN,),
) -> None:
    """Delete granules from staging by ``path``, and re-render or delete the affected tiles."""
    validate_store(staging, store, layers)
    staging.delete(staging.read().join(paths, "path", "left_semi"))
    refresh_map(staging, store, layers)


def refresh_map(
    staging: Staging, store: TileStore, layers: Sequence[Layer] = (TERRAIN,)
) -> None:
    """Sync a store with the current contents of staging in one commit.

    The store records its source table and version, so only tiles affected by later changes are
    rendered, and the next refresh catches up after a failed one. A full render runs if the store is
    empty or its staging table was recreated. See `validate_store` for which stores are rejected.
    """
    source_marks = staging.marks()
    rendered_version = (
        store.marks()[_STAGED]
        if _is_built_from(store, source_marks.get("table"), layers)
        else 0
    )
    if not source_marks or source_marks["version"] == rendered_version:
        return
    marks = {**_marks(source_marks["table"], source_marks["version"], layers), _ZOOM: 0}
    if rendered_version < source_marks["created"]:
        store.create(render_map(read_surface(staging), store.grid, layers), marks)
        return

    finish_pyramid(store, layers)
    changed = granule_ops.with_coordinates(staging.changed_keys(since=rendered_version))
    halo = max_halo(layers)
    tiles = granule_ops.cover(changed, store.grid, halo)
    if squares := granule_ops.collect_distinct_squares(
        granule_ops.explode_overlapping_squares(tiles, store.grid, halo)
    ):
        surface = read_surface(staging, squares)
        stored = store.around(squares)
        rerendered = rerender_changed_tiles(
            changed, surface, stored, store.grid, layers
        )
        store.upsert(rerendered.withColumn("deleted", F.isnull("png")), marks)


def refresh_parents(store: TileStore, layer: Layer = TERRAIN) -> None:
    """Re-render the ancestors of base tiles that were written or deleted since the last refresh.

    The first refresh covers all writes since the store was created, and the next refresh catches up
    after a failed one. Parents with no remaining children are deleted. Unaffected parents are
    assumed to be correct; `plans.maintenance.repair_pyramid` checks them too.
    """
    marks = store.marks()
    checkpoint_key = _PARENTS.format(layer=layer.name)
    grid = store.grid
    if marks.get(_ZOOM):
        raise ValueError("the store's pyramid is unfinished; resume its build first")
    changed_keys = store.changed_keys(
        since=marks.get(checkpoint_key, marks.get("created", 0))
    )
    base_keys = changed_keys.filter(
        (F.col("layer") == layer.name) & (F.col("z") == grid.base_zoom)
    ).distinct()
    # Collects at most one value per column and per row of the base zoom.
    n_changed, columns, rows = base_keys.agg(
        F.count("*"), *map(F.collect_set, "xy")
    ).first()
    if n_changed:
        stored = store.around_tiles(columns, rows).filter(F.col("layer") == layer.name)
        rerendered = rerender_ancestors(base_keys, n_changed, stored, grid, layer)
        store.upsert(
            rerendered.withColumn("deleted", F.isnull("png")),
            {checkpoint_key: marks["version"]},
        )
        log.info("redrew the ancestors of %d base tiles", n_changed)


def validate_store(staging: Staging, store: TileStore, layers: Sequence[Layer]) -> None:
    """Raise `ValueError` if the store's tiles come from a different staging table or layer set."""
    _is_built_from(store, staging.marks().get("table"), layers)


def _is_built_from(
    store: TileStore, source_id: int | None, layers: Sequence[Layer]
) -> bool:
    """Return True if the store matches the source and layers, False if it is empty, else raise."""
    marks = store.marks()
    same_source = marks.get(_SOURCE) == (source_id or 0)
    if same_source and marks.get(_LAYERS) == _checksum(layers):
        return True
    if not marks or store.read().isEmpty():
        return False
    if not same_source:
        raise ValueError(_STORE_MISMATCH_MESSAGE)
    stored_layers = sorted(
        layer for (layer,) in store.read().select("layer").distinct().collect()
    )
    raise ValueError(
        f"the store has the layers {stored_layers}; name just those that it was drawn with"
    )


def _marks(source_id: int, version: int, layers: Sequence[Layer]) -> Marks:
    return {_SOURCE: source_id, _STAGED: version, _LAYERS: _checksum(layers)}


def _checksum(layers: Sequence[Layer]) -> int:
    return zlib.crc32(repr(sorted(layer.name for layer in layers)).encode())
