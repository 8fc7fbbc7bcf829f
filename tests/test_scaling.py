"""Tests that code paths for large or skewed inputs preserve results and plans avoid extra scans and shuffles."""

import re
from collections import Counter
from contextlib import ExitStack

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hypsotile.grid import COARSE_GRID as GRID
from hypsotile.operators import (
    areas,
    granules,
    lanes,
    mosaics,
    puts,
    quality,
    skew,
    surface,
)
from hypsotile.operators.connectivity import land_masses
from hypsotile.operators.distance import distance_tiles
from hypsotile.operators.drainage import rivers
from hypsotile.operators.mercator import render_mercator_map
from hypsotile.queries import (
    learning,
    overlays,
    overlays_sql,
    staging_sql,
    steps,
    terrain,
)
from hypsotile.queries.layers import restyle_map
from hypsotile.queries.maps import build_map, update_map_incremental
from hypsotile.queries.staging import tile_mosaic, void_fill
from hypsotile.queries.workspace import (
    Workspace,
    read_file_granules,
    read_logged_tiles,
    staged_granules,
)
from hypsotile.rasters.polygons import find_interior_spans
from hypsotile.session import setting
from hypsotile.sources.tables import HEIGHT_FILES, IMAGE_TILES, STAGED_GRANULES
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "merge",
    [
        lambda files: mosaics.height_tiles(granules.from_files(files, GRID), GRID),
        lambda files: quality.find_redelivery_conflicts(
            granules.from_files(files, GRID), GRID
        ),
        lambda files: mosaics.mosaic_by_latest(files, GRID),
        lambda files: quality.find_seam_mismatches(
            granules.from_files(files, GRID), GRID
        ),
        lambda files: render_mercator_map(granules.from_files(files, GRID), GRID),
        lambda files: rivers(granules.from_files(files, GRID), GRID),
        lambda files: mosaics.compute_height_changes(
            *(
                granules.from_files(files.where(f"hash(path) {op} 0"), GRID)
                for op in "<>"
            ),
            GRID,
        ),
    ],
    ids=[
        "greatest",
        "conflicts",
        "newest",
        "seams",
        "mercator",
        "two passes",
        "two surfaces",
    ],
)
def test_salted_merges_match_unsalted_results(spark, given_dir, monkeypatch, merge):
    files = HEIGHT_FILES.read(spark, given_dir)
    expected = collect_rows(merge(files))
    monkeypatch.setattr(lanes, "HOT_COPIES", 2)
    monkeypatch.setattr(lanes, "_COPIES_PER_TASK", 1)
    assert_rows(merge(files.repartition(12, "path")), expected)


@pytest.mark.parametrize(("tasks", "partitions"), [(8, 8), (32, 8), (8, 8000)])
def test_only_hot_squares_are_preaggregated(spark, capsys, tasks, partitions):
    content = F.concat(F.col("id").cast("string").cast("binary"), F.lit(b"\0")).alias(
        "content"
    )
    path = F.expr("concat(id, if(id < 3, '/N50E050.hgt', '/N00E000.hgt'))").alias(
        "path"
    )
    files = spark.range(0, 1000, 1, tasks).select(
        path, F.now().alias("modified_at"), content
    )
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        granules_df = granules.from_files(files, GRID)
        cold_df, hot_df = surface.Surface(granules_df, GRID, GRID.granule_side).gathered
        assert max(Counter(hot_df.select("x", "y").collect()).values()) <= 4
        assert_rows(cold_df.select("x", "y"), [(230, 40)])
        assert len(re.findall(r"\bExchange ", get_final_plan(cold_df, capsys))) == 1


def test_mosaic_with_hot_square_scans_rasters_once(spark, sample_dir, tmp_path, capsys):
    # Synthetic redeliveries of one square, each higher in some cells and lower in others.
    redeliveries = spark.range(0, 200, 1, 8).selectExpr(
        "concat(id, '/N01E001.hgt') as path",
        "now()",
        "array(smallint(id), smallint(200 - id))",
    )
    staged = STAGED_GRANULES.read(spark, sample_dir).union(redeliveries)
    pq.write_table(
        staged.toArrow(), STAGED_GRANULES.path(str(tmp_path)), row_group_size=20
    )
    with (
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
        setting(spark, "spark.sql.files.maxPartitionBytes", "4k"),
    ):
        plan = get_final_plan(
            mosaics.height_tiles(staged_granules(spark, str(tmp_path)), GRID), capsys
        )
        tiles = tile_mosaic(spark, str(tmp_path))
    assert plan.count("elev:array") == 1 and re.search(
        r"ReusedExchange .*heights#.*lane#", plan
    )
    assert_matches_sql(tiles, staging_sql.TILE_MOSAIC, str(tmp_path))


def test_salting_splits_hot_keys_and_preserves_join_results(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id end as key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id as key", "-id as value")
    salted_df, _ = skew.add_salts(
        skewed_df, lookup_df, ["key"], "id", rows_per_salt=100
    )
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 150
    joined_df = skew.salted_join(
        skewed_df, lookup_df, ["key"], "id", "left", rows_per_salt=100
    )
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))


def test_area_queries_match_sql_when_salted_without_broadcast(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(areas, "AREAS_PER_SALT", 2)
    monkeypatch.setattr(lanes, "HOT_COPIES", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        stats = overlays.area_elevation_stats(spark, sample_dir)
        assert_matches_sql(stats, overlays_sql.AREA_ELEVATION_STATS, sample_dir)
        packs = overlays.area_tile_packs(spark, sample_dir)
        assert_matches_sql(packs, overlays_sql.AREA_TILE_PACKS, sample_dir)


@pytest.mark.parametrize("hot_from", [1, 64])
def test_aqe_skew_join_does_not_split_blocks_across_partitions(
    spark, given_dir, monkeypatch, hot_from
):
    aggressive_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 0.5,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    }
    repartitioned_df = read_file_granules(spark, given_dir).repartition(6, "path")
    expected = collect_rows(rivers(repartitioned_df, GRID))
    monkeypatch.setattr(lanes, "HOT_COPIES", hot_from)
    with ExitStack() as stack:
        for name, value in aggressive_skew_conf.items():
            stack.enter_context(setting(spark, name, value))
        assert_rows(rivers(repartitioned_df, GRID), expected)


@pytest.mark.parametrize("percent", [1, 90, 100])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    df = spark.range(2001).selectExpr(
        "int(log2(id + 1)) as key", "id * 37 % 101 / 4 as value"
    )
    pandas_df = df.toArrow().to_pandas()
    expected = [
        (key, np.sort(group.value)[-(-percent * len(group) // 100) - 1])
        for key, group in pandas_df.groupby("key")
    ]
    assert_rows(skew.exact_percentile(df, "key", "value", percent), expected)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (terrain.tile_band_counts, 1),
        (terrain.slope_aspect_stats, 1),
        (steps.pyramid_build, 3),
    ],
)
def test_plans_have_expected_shuffle_count(spark, sample_dir, capsys, query, shuffles):
    assert (
        len(
            re.findall(r"\bExchange ", get_final_plan(query(spark, sample_dir), capsys))
        )
        == shuffles
    )


@pytest.mark.parametrize("partitions", [2, 200])
@pytest.mark.parametrize("operator", [land_masses, rivers, distance_tiles])
def test_two_pass_operators_reuse_scan_and_shuffle(
    spark, sample_dir, capsys, operator, partitions
):
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        plan = get_final_plan(
            operator(read_file_granules(spark, sample_dir), GRID), capsys
        )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("operator", [rivers, distance_tiles])
def test_two_pass_operators_reuse_both_hot_square_shuffles(
    spark, sample_dir, capsys, monkeypatch, operator
):
    monkeypatch.setattr(lanes, "HOT_COPIES", 1)
    plan = get_final_plan(operator(read_file_granules(spark, sample_dir), GRID), capsys)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange hashpartitioning.*lane.*REPARTITION", plan)) == 2


def test_upsert_shuffles_images_once_and_prunes_stored_png_column(
    spark, sample_dir, capsys
):
    store = Workspace(spark).store()
    store.create(read_logged_tiles(spark, sample_dir))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        upserts_df = puts.images_as_tiles(
            IMAGE_TILES.read(spark, sample_dir), GRID, store.tiles(z=8)
        )
        plan = get_final_plan(upserts_df, capsys)
    assert len(re.findall(r"\bExchange ", plan)) == 2 and "png:binary" not in plan


def test_point_lookup_finds_cells_and_hot_keys_in_one_scan(spark, sample_dir, capsys):
    plan = get_final_plan(overlays.point_elevation_lookup(spark, sample_dir), capsys)
    assert re.search(r"ReusedExchange \[gx#\d+, gy#\d+, count#", plan)


def test_per_block_outlines_prune_distant_vertices_and_preserve_spans(spark):
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    radii = 8 + np.random.default_rng(1).random(len(angles))
    lats = radii * np.sin(2 * angles)
    lngs = radii * np.cos(angles)
    schema = "area_id bigint, outline array<struct<lat double, lng double>>"
    figure_eight_df = spark.createDataFrame(
        [(1, list(zip(lats.tolist(), lngs.tolist())))], schema
    )
    side = surface.default_block_side(GRID)
    outlines = areas.outlines_per_block(
        areas.with_bounding_box(figure_eight_df, GRID), GRID, side
    ).collect()
    assert len(outlines) > 30 and sum(
        len(outline.lats) for outline in outlines
    ) < 2 * len(angles)
    for outline in outlines:
        gx, gy = (
            side * block_index + np.arange(side)
            for block_index in (outline.x, outline.y)
        )
        centres = GRID.centre_lat(gy), GRID.centre_lng(gx)
        actual = find_interior_spans(
            np.array(outline.lats), np.array(outline.lngs), *centres
        )
        assert np.array_equal(actual, find_interior_spans(lats, lngs, *centres))


def test_granule_locate_prunes_content_column(spark, sample_dir, capsys):
    assert "struct<path:string>" in get_final_plan(
        steps.granule_locate(spark, sample_dir), capsys
    )


def test_hot_square_detection_prunes_content_column(spark, tmp_path):
    # The content column is deliberately numeric, so any attempt to read it fails.
    files = spark.range(100).selectExpr(
        "concat(id, '/N00E000.hgt') as path", "id as content"
    )
    files.write.parquet(HEIGHT_FILES.path(str(tmp_path)))
    band_counts_df = terrain.tile_band_counts(spark, str(tmp_path))
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        band_counts_df.collect()


def test_area_statistics_scan_rasters_once(spark, sample_dir, capsys):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_final_plan(overlays.area_elevation_stats(spark, sample_dir), capsys)
    assert plan.count("content:binary") == 1


@pytest.mark.parametrize(
    "query",
    [
        build_map,
        update_map_incremental,
        restyle_map,
        void_fill,
        learning.learned_band_breaks,
        learning.terrain_type_clusters,
        learning.ground_cover_model,
        learning.height_correction_model,
        learning.void_height_model,
    ],
)
def test_queries_with_intermediate_actions_handle_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
