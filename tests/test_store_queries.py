"""Compare queries that decode stored PNGs with plain Python implementations on the same tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from hypsotile.queries import maps, overlays, steps, steps_sql, store, store_sql
from tests.support import pngs, stores
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.stores import format_tile_key, md5


def test_create_stores_only_latest_images(spark, data_dir):
    result_df = store.tile_store_create(spark, data_dir)
    images = stores.get_latest_images(data_dir).items()
    expected = [
        (format_tile_key(tile), format_tile_key(tile), md5(image["pixels"]), True)
        for tile, image in images
    ]
    assert_rows(result_df.withColumn("png_bytes", result_df.png_bytes > 0), expected)
    assert_matches_sql(result_df.drop("png_bytes"), store_sql.LOADED_TILES, data_dir)


def test_png_encoding_round_trips(spark, data_dir):
    images = stores.get_latest_images(data_dir).items()
    expected = [(x, y, md5(image["pixels"])) for (_, x, y), image in images]
    assert_rows(steps.tile_encode_png(spark, data_dir).drop("png_bytes"), expected)


def test_upsert_keeps_latest_version_per_key(spark, data_dir):
    tile_states = {
        tile: ("kept", put["put_at"], md5(put["pixels"]))
        for tile, put in stores.get_latest_puts(data_dir).items()
    }
    for tile, image in stores.get_latest_images(data_dir).items():
        if tile not in tile_states or image["rendered_at"] >= tile_states[tile][1]:
            action = "replaced" if tile in tile_states else "inserted"
            tile_states[tile] = action, image["rendered_at"], md5(image["pixels"])
    expected = [(format_tile_key(tile), *state) for tile, state in tile_states.items()]
    result_df = store.tile_store_upsert(spark, data_dir)
    assert_rows(result_df, expected)
    assert_matches_sql(result_df.drop("rgb_md5"), store_sql.UPSERT_OUTCOMES, data_dir)


def test_rerun_upserts_rendered_tiles_and_preserves_others(spark, data_dir):
    puts = stores.get_latest_puts(data_dir)
    tile_states = {tile: ("kept", md5(put["pixels"])) for tile, put in puts.items()}
    for z, x, y, checksum in collect_rows(run_sql(steps_sql.PYRAMID_BUILD, data_dir)):
        tile_states[z, x, y] = (
            "replaced" if (z, x, y) in tile_states else "inserted"
        ), checksum
    expected = [(format_tile_key(tile), *state) for tile, state in tile_states.items()]
    assert_rows(maps.rerun_map_over_store(spark, data_dir), expected)


def test_put_audit_reports_all_validation_errors(spark, data_dir):
    expected = [
        (put["put_id"], error_type, put["tile_key"])
        for put in stores.log(data_dir)
        for error_type, has_error in {
            "bad_key": put["address"] is None,
            "bad_position": put["position_path"] != put["tile_key"],
            "no_png": not put["png"],
            "bad_png": put["png"] and put["pixels"] is None,
        }.items()
        if has_error
    ]
    assert_rows(store.tile_put_audit(spark, data_dir), expected)


def test_pyramid_audit_compares_parents_with_their_children(spark, data_dir):
    tiles = stores.get_valid_tiles(data_dir)
    expected = []
    parents = {(z - 1, x // 2, y // 2) for z, x, y in tiles}
    for tile in (tile for tile in parents | set(tiles) if 0 <= tile[0] < 8):
        child_count = sum(child in tiles for child in stores.get_child_tiles(tile))
        state = ("missing" if child_count else "childless", None, None)
        if child_count and tile in tiles:
            counts = stores.count_changed_pixels(
                stores.build_parent_image(tile, tiles), tiles[tile]
            )
            state = ("differs" if counts[0] else "ok", *counts)
        expected.append((format_tile_key(tile), child_count, *state))
    assert_rows(store.pyramid_audit(spark, data_dir), expected)


def test_repair_rebuilds_overview_levels(spark, data_dir):
    stored = stores.get_latest_puts(data_dir)
    valid_tiles = stores.get_valid_tiles(data_dir)
    rebuilt = stores.build_pyramid(
        {tile: image for tile, image in valid_tiles.items() if tile[0] == 8}
    )
    expected = []
    for tile in (tile for tile in {*stored, *rebuilt} if tile[0] < 8):
        checksum = md5(rebuilt.get(tile))
        if tile in stored and tile in rebuilt:
            action = "kept" if md5(stored[tile]["pixels"]) == checksum else "rewritten"
        else:
            action = "added" if tile in rebuilt else "deleted"
        expected.append((format_tile_key(tile), action, checksum))
    assert_rows(maps.pyramid_repair(spark, data_dir), expected)


def test_change_history_compares_consecutive_valid_puts(spark, data_dir):
    latest_puts, expected = {}, []
    for put in stores.log(data_dir):
        if put["address"] and put["pixels"] is not None:
            if previous := latest_puts.get(put["address"]):
                counts = stores.count_changed_pixels(previous["pixels"], put["pixels"])
                expected.append(
                    (put["put_id"], put["tile_key"], previous["put_id"], *counts)
                )
            latest_puts[put["address"]] = put
    assert_rows(store.tile_change_history(spark, data_dir), expected)


def test_dedup_stores_each_image_once(spark, data_dir, tmp_path):
    tiles_by_checksum = defaultdict(list)
    for tile, pixels in stores.get_valid_tiles(data_dir).items():
        tiles_by_checksum[md5(pixels)].append(tile)
    expected = [
        (format_tile_key(tile), checksum, len(tiles), format_tile_key(min(tiles)))
        for checksum, tiles in tiles_by_checksum.items()
        for tile in tiles
    ]
    assert_rows(store.tile_dedup(spark, data_dir, str(tmp_path)), expected)
    written_pngs = pq.read_table(tmp_path / "images")["png"].to_pylist()
    assert sorted(md5(pngs.read(png)) for png in written_pngs) == sorted(
        tiles_by_checksum
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    tiles_by_zoom = defaultdict(list)
    for (z, _, _), pixels in stores.get_valid_tiles(data_dir).items():
        tiles_by_zoom[z].append(pixels)
    rows = store.approx_tile_variety(spark, data_dir).collect()
    assert {row.z: row.n_tiles for row in rows} == {
        z: len(tiles) for z, tiles in tiles_by_zoom.items()
    }
    for row in rows:
        distinct_images = len(set(map(md5, tiles_by_zoom[row.z])))
        distinct_colours = len(
            np.unique(np.reshape(tiles_by_zoom[row.z], (-1, 3)), axis=0)
        )
        assert abs(row.n_images - distinct_images) <= max(2, 0.05 * distinct_images)
        assert abs(row.n_colours - distinct_colours) <= max(2, 0.05 * distinct_colours)


def test_colour_quantization_is_no_worse_than_most_frequent_colours(spark, data_dir):
    images = stores.get_latest_images(data_dir)
    rows = store.indexed_colour_tiles(spark, data_dir).collect()
    assert sorted((8, row.x, row.y) for row in rows) == sorted(images)
    for row in rows:
        original = images[8, row.x, row.y]["pixels"].reshape(-1, 3).astype(int)
        quantized = np.frombuffer(bytes.fromhex(row.rgb_hex), np.uint8).reshape(-1, 3)
        counts = Counter(map(tuple, original.tolist()))
        top_colours = np.array(
            sorted(counts, key=lambda colour: (-counts[colour], colour))[:16]
        )
        baseline_error = (
            ((original[:, None] - top_colours) ** 2).sum(axis=2).min(axis=1).sum()
        )
        assert (
            row.squared_error == ((original - quantized) ** 2).sum() <= baseline_error
        )
        assert row.colours_before == len(counts)
        assert row.colours_after == len(np.unique(quantized, axis=0)) <= 16


def test_snapshots_are_cropped_from_highest_zoom_that_fits(spark, data_dir, tmp_path):
    base_tiles = {
        tile: image["pixels"]
        for tile, image in stores.get_latest_images(data_dir).items()
    }
    tiles = stores.build_pyramid(base_tiles)
    sea_tile = np.full((32, 32, 3), stores.SEA_COLOUR, np.uint8)
    expected = []
    for area in pq.read_table(f"{data_dir}/map_areas.parquet").to_pylist():
        outline = (
            vertex or dict(lat=None, lng=None) for vertex in area["outline"] or []
        )
        vertices = np.array(
            [(vertex["lat"], vertex["lng"]) for vertex in outline], float
        )
        if len(vertices) < 3 or not (abs(vertices) <= (90, 180)).all():
            continue
        gx = [math.floor((180 + lng) * 121) for lng in vertices[:, 1]]
        gy = [math.floor((90 - lat) * 121) for lat in vertices[:, 0]]
        for z in range(8, -1, -1):
            span = 85 * 2 ** (8 - z)
            x_range, y_range = (
                range(32 * min(g) // span, 32 * max(g) // span + 1) for g in (gx, gy)
            )
            if max(len(x_range), len(y_range)) <= 256:
                break
        coords = ((i, j) for j in y_range for i in x_range)
        pixels = [
            tiles.get((z, i // 32, j // 32), sea_tile)[j % 32, i % 32]
            for i, j in coords
        ]
        expected.append(
            (area["area_id"], z, len(x_range), len(y_range), md5(np.array(pixels)))
        )

    assert_rows(overlays.area_snapshots(spark, data_dir, str(tmp_path)), expected)
    files = {
        file.name: pngs.read(file.read_bytes())
        for file in (tmp_path / "snapshots").iterdir()
    }
    assert {name: md5(image) for name, image in files.items()} == {
        f"{row[0]}.png": row[-1] for row in expected
    }
