"""Tests that MinHash finds pairs at the similarity threshold and no false positives are reported."""

import numpy as np
import pytest

from hypsotile.grid import COARSE_GRID as GRID
from hypsotile.operators import near_duplicates
from tests.support.frames import create_granules_df


def make_island(seed: int, cells: int, changed: int = 0) -> np.ndarray:
    """Create a raster with ``cells`` land cells, raising the first ``changed`` by one metre."""
    values = np.zeros(121 * 121, int)
    values[:cells] = np.random.default_rng(seed).integers(1, 3000, cells)
    values[:changed] += 1
    return values.reshape(121, 121)


@pytest.mark.parametrize("cells", [108, 14_634])
def test_finds_pairs_at_threshold_and_excludes_pairs_below(spark, cells):
    # Changing a ninth of the cells gives a Jaccard similarity of 0.8.
    changes = {lng: cells // 9 + (lng < 0) for lng in range(-20, 100)}
    squares = [(0, lng, make_island(lng + 20, cells)) for lng in changes]
    squares += [
        (1, lng, make_island(lng + 20, cells, changed))
        for lng, changed in changes.items()
    ]
    pairs = near_duplicates.find_similar_granules(
        create_granules_df(spark, squares, GRID), GRID
    ).collect()
    assert {pair.similarity for pair in pairs} == {0.8}
    assert len(pairs) == len(set(pairs)) >= 99


def test_salted_duplicates_are_paired_only_across_squares(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_COPIES_PER_SALT", 4)
    squares = [(1, 1, make_island(1, 500))] * 30 + [(2, 2, make_island(1, 500))] * 9
    squares += [(1, 1, make_island(1, 500, changed)) for changed in (1, 2)]
    pairs = near_duplicates.find_similar_granules(
        create_granules_df(spark, squares, GRID), GRID
    ).collect()
    assert len(pairs) == len(set(pairs)) == 32 * 9
    assert sum(pair.similarity == 1 for pair in pairs) == 30 * 9


def test_partial_matches_skip_exact_raster_comparison(spark, monkeypatch):
    def make_partial_match(seed: int) -> np.ndarray:
        return np.vstack([make_island(0, 14_641)[:90], make_island(seed, 14_641)[90:]])

    pair_counts = []
    original_measure = near_duplicates._measure

    def count_and_measure(pairs, *args):
        pair_counts.append(pairs.count())
        return original_measure(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_measure", count_and_measure)
    squares = [(0, lng, make_partial_match(lng)) for lng in range(1, 101)]
    assert near_duplicates.find_similar_granules(
        create_granules_df(spark, squares, GRID), GRID
    ).isEmpty()
    assert pair_counts == [0]


@pytest.mark.parametrize("cells", [500, 14_641])
def test_partial_matches_produce_few_candidate_pairs(spark, cells):
    def make_partial_match(seed: int) -> np.ndarray:
        shared_mask = np.arange(121 * 121).reshape(121, 121) < 0.65 * cells
        return np.where(shared_mask, make_island(0, cells), make_island(seed, cells))

    squares = [(lng % 2, lng // 2, make_partial_match(lng)) for lng in range(1, 201)]
    signatures = near_duplicates._compute_signatures(
        create_granules_df(spark, squares, GRID), GRID, 0.8, 100
    )
    representatives = signatures.selectExpr("*", "path as model", "1 as salts")
    assert near_duplicates._find_candidate_pairs(
        representatives, 0.8
    ).count() < 3 * len(squares)
