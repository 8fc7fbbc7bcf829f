"""Tests that every query expressible in SQL matches its cell-level DuckDB reference query."""

import pytest

from hypsotile.queries import (
    deliveries,
    deliveries_sql,
    layers,
    layers_sql,
    maps,
    maps_sql,
    overlays,
    overlays_sql,
    staging,
    staging_sql,
    steps,
    steps_sql,
    store,
    store_sql,
    terrain,
    terrain_sql,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    staging.ingest_incremental: staging_sql.INGEST_INCREMENTAL,
    staging.elevation_clamp: staging_sql.ELEVATION_CLAMP,
    staging.granule_tile_index: staging_sql.GRANULE_TILE_INDEX,
    staging.tile_mosaic: staging_sql.TILE_MOSAIC,
    staging.newest_value_mosaic: staging_sql.NEWEST_VALUE_MOSAIC,
    staging.fine_to_coarse_granules: staging_sql.FINE_TO_COARSE_GRANULES,
    staging.points_to_height_files: staging_sql.POINTS_TO_HEIGHT_FILES,
    maps.build_map: maps_sql.BUILD_MAP,
    maps.build_map_resume: maps_sql.BUILD_MAP_RESUME,
    maps.pyramid_from_images: maps_sql.PYRAMID_FROM_IMAGES,
    maps.update_map_incremental: maps_sql.UPDATE_MAP_INCREMENTAL,
    maps.withdraw_files_from_map: maps_sql.WITHDRAW_FILES_FROM_MAP,
    layers.gradient_map: layers_sql.GRADIENT_MAP,
    layers.south_west_anchor_map: layers_sql.SOUTH_WEST_ANCHOR_MAP,
    layers.restyle_map: layers_sql.RESTYLE_MAP,
    layers.height_encoded_tiles: layers_sql.HEIGHT_ENCODED_TILES,
    layers.hillshade_tiles: layers_sql.HILLSHADE_TILES,
    layers.web_mercator_tiles: layers_sql.WEB_MERCATOR_TILES,
    layers.prune_flat_tiles: layers_sql.PRUNE_FLAT_TILES,
    layers.contour_segments: layers_sql.CONTOUR_SEGMENTS,
    layers.summit_labels: layers_sql.SUMMIT_LABELS,
    deliveries.granule_stats: deliveries_sql.GRANULE_STATS,
    deliveries.validate_height_files: deliveries_sql.VALIDATE_HEIGHT_FILES,
    deliveries.redelivery_conflicts: deliveries_sql.REDELIVERY_CONFLICTS,
    deliveries.duplicate_files: deliveries_sql.DUPLICATE_FILES,
    deliveries.near_duplicate_granules: deliveries_sql.NEAR_DUPLICATE_GRANULES,
    deliveries.seam_mismatches: deliveries_sql.SEAM_MISMATCHES,
    deliveries.coverage_gaps: deliveries_sql.COVERAGE_GAPS,
    deliveries.spike_cells: deliveries_sql.SPIKE_CELLS,
    deliveries.elevation_change: deliveries_sql.ELEVATION_CHANGE,
    store.tile_store_compact: store_sql.TILE_STORE_COMPACT,
    store.tile_store_rollback: store_sql.TILE_STORE_ROLLBACK,
    store.stale_tiles: store_sql.STALE_TILES,
    store.tile_export_xyz: store_sql.TILE_EXPORT_XYZ,
    store.tile_bundle_export: store_sql.TILE_BUNDLE_EXPORT,
    terrain.land_cell_table: terrain_sql.LAND_CELL_TABLE,
    terrain.tile_band_counts: terrain_sql.TILE_BAND_COUNTS,
    terrain.band_area_by_latitude: terrain_sql.BAND_AREA_BY_LATITUDE,
    terrain.tile_height_summary: terrain_sql.TILE_HEIGHT_SUMMARY,
    terrain.slope_aspect_stats: terrain_sql.SLOPE_ASPECT_STATS,
    terrain.approx_height_quantiles: terrain_sql.HEIGHT_QUANTILES,
    overlays.point_elevation_lookup: overlays_sql.POINT_ELEVATION_LOOKUP,
    overlays.survey_accuracy: overlays_sql.SURVEY_ACCURACY,
    overlays.track_profiles: overlays_sql.TRACK_PROFILES,
    overlays.area_elevation_stats: overlays_sql.AREA_ELEVATION_STATS,
    overlays.area_tile_packs: overlays_sql.AREA_TILE_PACKS,
    steps.granule_locate: steps_sql.GRANULE_LOCATE,
    steps.granule_decode: steps_sql.GRANULE_DECODE,
    steps.stage_write: steps_sql.STAGE_WRITE,
    steps.stage_read: steps_sql.STAGE_READ,
    steps.cell_place: steps_sql.CELL_PLACE,
    steps.tile_locate: steps_sql.TILE_LOCATE,
    steps.granule_cover: steps_sql.GRANULE_COVER,
    steps.granule_cut: steps_sql.GRANULE_CUT,
    steps.elevation_classify: steps_sql.ELEVATION_CLASSIFY,
    steps.elevation_colorize: steps_sql.ELEVATION_COLORIZE,
    steps.elevation_gradient: steps_sql.ELEVATION_GRADIENT,
    steps.tile_resample: steps_sql.TILE_RESAMPLE,
    steps.tile_render: steps_sql.TILE_RENDER,
    steps.pyramid_step: steps_sql.PYRAMID_STEP,
    steps.pyramid_build: steps_sql.PYRAMID_BUILD,
    steps.tile_store_write: steps_sql.TILE_STORE_WRITE,
    steps.tile_key: steps_sql.TILE_KEY,
    steps.tile_parent: steps_sql.TILE_PARENT,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)
