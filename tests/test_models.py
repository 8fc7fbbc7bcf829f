"""Tests for models and sampling, evaluated on held-out data or against the full population."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hypsotile.grid import COARSE_GRID
from hypsotile.models import ground
from hypsotile.operators.points import NEIGHBOUR_COLUMNS
from hypsotile.operators.statistics import sample_bands
from hypsotile.queries import learning, terrain, terrain_sql
from hypsotile.queries.common_sql import MAPPED_POINTS, SURFACE
from hypsotile.queries.workspace import read_file_granules
from tests.support import brute_force, sample_world
from tests.support.compare import assert_rows, collect_rows, run_sql


def read_as_pandas(relation: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM {relation}", data_dir).to_pandas()


def join_ground_truth(predictions_df, data_dir: str) -> pd.DataFrame:
    points = read_as_pandas(MAPPED_POINTS, data_dir)
    joined = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(points, on="point_id", how="outer", validate="1:1")
    )
    assert (joined.elev == joined.h).all() and (
        joined.held_out == (joined.track_id % 5 == 0)
    ).all()
    return joined


def make_flat_terrain_points(spark, count: int, **expressions: str):
    """Create elevation lookup results on locally flat terrain, holding out every fifth point."""
    columns = {"elev": "int(id * 7 % 3000)", "lat": "0.5d", "held_out": "id % 5 = 0"}
    points = spark.range(count).selectExpr(
        "id", *(f"{sql} as {c}" for c, sql in columns.items())
    )
    extra_columns = dict.fromkeys(NEIGHBOUR_COLUMNS, "elev") | expressions
    return points.withColumns(
        {name: F.expr(sql) for name, sql in extra_columns.items()}
    )


def test_cover_model_outperforms_majority_class_baseline(spark, data_dir):
    points = join_ground_truth(learning.ground_cover_model(spark, data_dir), data_dir)
    train_labels = points[~points.held_out].cover.dropna()
    test_points = points[points.held_out].dropna(subset="cover")
    assert set(points.predicted_cover) <= set(train_labels)
    baseline = (test_points.cover == train_labels.mode()[0]).mean()
    assert (test_points.predicted_cover == test_points.cover).mean() >= baseline + 0.15


def test_height_correction_reduces_median_absolute_error(spark, data_dir):
    points = join_ground_truth(
        learning.height_correction_model(spark, data_dir), data_dir
    )
    assert np.isfinite(points.corrected_elev).all()
    for _, split in points[np.isfinite(points.measured_elev)].groupby("held_out"):
        before, after = (
            (split[c] - split.measured_elev).abs() for c in ("elev", "corrected_elev")
        )
        assert after.median() <= 0.75 * before.median()


def test_predictions_are_independent_of_held_out_labels_and_partitioning(spark):
    points = make_flat_terrain_points(
        spark, 3000, cover="string(elev div 800)", measured_elev="elev * 0.9d"
    )
    bad_labels = dict(
        cover="if(held_out, 'lava', cover)",
        measured_elev="if(held_out, 0, measured_elev)",
    )
    altered = points.withColumns(
        {name: F.expr(sql) for name, sql in bad_labels.items()}
    ).repartition(3)
    models = {
        "predicted_cover": ground.predict_cover,
        "corrected_elev": ground.correct_heights,
    }
    for name, model in models.items():
        assert_rows(
            model(altered).select("id", name),
            collect_rows(model(points).select("id", name)),
        )


def test_empty_training_set_yields_no_predictions_or_corrections(spark):
    points = make_flat_terrain_points(
        spark, 50, cover="'rock'", measured_elev="5d", held_out="true"
    )
    assert ground.predict_cover(points).where("predicted_cover is null").count() == 50
    assert ground.correct_heights(points).where("corrected_elev = elev").count() == 50


def test_height_correction_removes_large_bias(spark):
    points_in_feet = make_flat_terrain_points(
        spark, 3000, measured_elev="elev / 0.3048d"
    )
    corrected = ground.correct_heights(points_in_feet).where("held_out")
    assert (
        corrected.agg(F.expr("median(abs(corrected_elev - measured_elev))")).first()[0]
        < 0.5
    )


def test_height_correction_pools_sparse_height_ranges(spark):
    heights = dict.fromkeys(["elev", *NEIGHBOUR_COLUMNS], F.expr("int(9 * id * id)"))
    points = make_flat_terrain_points(
        spark, 30, measured_elev="9 * id * id + 40d"
    ).withColumns(heights)
    assert (
        ground.correct_heights(points).where("corrected_elev = elev + 40").count() == 30
    )


def test_cover_model_supports_high_cardinality_labels(spark):
    common = make_flat_terrain_points(spark, 20_000, cover="concat('kind ', id % 101)")
    summit_heights = dict.fromkeys(["elev", *NEIGHBOUR_COLUMNS], F.lit(8000))
    rare = make_flat_terrain_points(spark, 20, cover="'ice'").withColumns(
        summit_heights
    )
    predicted = ground.predict_cover(common.unionByName(rare)).where(
        "predicted_cover = 'ice'"
    )
    assert_rows(predicted.select("cover"), [("ice",)] * 20)


def test_cover_model_learns_small_pure_groups_and_ignores_label_noise(spark):
    def make_points(height: int, count: int, cover: str):
        heights = dict.fromkeys(["elev", *NEIGHBOUR_COLUMNS], F.lit(height))
        return make_flat_terrain_points(spark, count, cover=cover).withColumns(heights)

    points = make_points(400, 500, "if(id % 3 = 0, 'grass', 'forest')").union(
        make_points(10, 5, "'marsh'")
    )
    predicted = ground.predict_cover(points.union(make_points(300, 2, "'mistaken'")))
    expected = [(10, "marsh"), (300, "forest"), (400, "forest")]
    assert_rows(predicted.select("elev", "predicted_cover").distinct(), expected)


def test_height_correction_does_not_degrade_unbiased_heights(spark):
    points = make_flat_terrain_points(
        spark, 3000, measured_elev="elev + if(id % 3 = 0, id % 11 - 2.5d, 0.01d)"
    )
    corrected = ground.correct_heights(points).where("not held_out")
    errors = (
        F.expr(f"median(abs({name} - measured_elev))")
        for name in ("corrected_elev", "elev")
    )
    after, before = corrected.agg(*errors).first()
    assert after <= before


def test_void_model_outperforms_neighbour_mean_on_test_cells(spark, data_dir):
    values = brute_force.file_values(data_dir)
    expected = []
    for (gx, gy), value in values.items():
        if value == brute_force.VOID or (
            0 < value < 9000 and (gx + 10 * gy) % 101 == 0
        ):
            neighbours = [values.get(cell, 0) for cell in brute_force.around((gx, gy))]
            if min(neighbours) > 0 and max(neighbours) < 9000:
                kind_and_elev = ("void", None) if value < 0 else ("test", value)
                expected.append((gx, gy, *kind_and_elev, sum(neighbours) / 8))
    result = learning.void_height_model(spark, data_dir).toArrow()
    assert_rows(result.drop_columns("predicted_elev"), expected)
    assert np.isfinite(result["predicted_elev"].to_numpy()).all()
    test_df = result.to_pandas().query("kind == 'test'")
    baseline_errors, model_errors = (
        (test_df[c] - test_df.elev).abs() for c in ("neighbour_mean", "predicted_elev")
    )
    assert model_errors.median() <= 0.9 * baseline_errors.median()


def test_learned_bands_partition_heights_with_locally_optimal_breaks(spark, data_dir):
    heights = read_as_pandas(SURFACE, data_dir).query("0 < h < 9000").h
    classes = sorted(learning.learned_band_breaks(spark, data_dir).collect())
    assert [row.class_no for row in classes] == [1, 2, 3, 4, 5]
    assert sum(row.cells for row in classes) == len(heights)
    for row in classes:
        members = heights[heights.between(row.min_elev, row.max_elev)]
        assert row[1:4] == (members.min(), members.max(), len(members))
        assert row.mean_elev == pytest.approx(members.mean())
    for lower, upper in zip(classes, classes[1:]):
        assert (
            lower.max_elev <= (lower.mean_elev + upper.mean_elev) / 2 <= upper.min_elev
        )


def test_low_cardinality_input_yields_one_class_per_height(spark, tmp_path: Path):
    files = [sample_world.make_file_row("N01E001.hgt", 1, np.array([7, 7, 300, 9000]))]
    data_dir = sample_world.write(tmp_path, {"height_files": files})
    expected = [(1, 7, 7, 2, 7.0), (2, 300, 300, 1, 300.0)]
    assert_rows(learning.learned_band_breaks(spark, data_dir), expected)


def test_terrain_clusters_have_lower_inertia_than_main_band_groups(spark, data_dir):
    counts = read_as_pandas(f"({terrain_sql.TILE_BAND_COUNTS})", data_dir)
    shares = (
        counts.pivot(index="tile_key", columns="band", values="cells").fillna(0) / 85**2
    )
    result = learning.terrain_type_clusters(spark, data_dir).toArrow().to_pandas()
    assert len(result) == len(shares)
    result = result.set_index("8/" + result.x.astype(str) + "/" + result.y.astype(str))

    def compute_centroid_distances(groups: pd.Series) -> pd.Series:
        return ((shares - shares.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        ) ** 0.5

    result = result.loc[shares.index]
    assert (result.main_band == shares.idxmax(axis=1)).all()
    assert result.cluster_no.between(0, 7).all()
    assert np.allclose(result.distance, compute_centroid_distances(result.cluster_no))
    assert (result.distance**2).sum() < (
        compute_centroid_distances(result.main_band) ** 2
    ).sum()


def test_band_samples_are_uniform_and_independent_of_partitioning(spark, data_dir):
    land = (
        read_as_pandas(SURFACE, data_dir).query("h > 0").rename(columns={"h": "elev"})
    )
    result = terrain.band_sample_cells(spark, data_dir)
    repartitioned_result = sample_bands(
        read_file_granules(spark, data_dir).repartition(5), COARSE_GRID
    )
    assert_rows(repartitioned_result, collect_rows(result))
    sample = result.toArrow().to_pandas().merge(land, validate="1:1")
    for band, cells in land.groupby("band"):
        sampled = sample[sample.band == band]
        assert len(sampled) == min(500, len(cells))
        assert np.allclose(sampled.weight, len(cells) / len(sampled))
        for name in ("gx", "gy", "elev"):
            values = np.unique(cells[name])
            sample_cdf, full_cdf = (
                np.sort(df[name]).searchsorted(values, "right") / len(df)
                for df in (sampled, cells)
            )
            assert abs(sample_cdf - full_cdf).max() <= 0.12
