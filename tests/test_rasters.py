"""Unit and property-based tests for the NumPy helpers. These do not require Spark."""

import itertools
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hypsotile.palette import Palette
from hypsotile.rasters import images, png
from hypsotile.rasters.block import Block
from hypsotile.rasters.clustering import find_optimal_breaks
from hypsotile.rasters.heights import clamp_to_byte, cut
from hypsotile.rasters.polygons import find_interior_spans
from tests.support import pngs

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.integers(0, 40), st.integers(0, 40), st.integers(2, 12), st.integers(0, 2))
def test_cut_assigns_each_cell_to_exactly_one_block_core(west, north, side, halo):
    values = np.arange(1, 50, dtype=np.int16).reshape(7, 7)
    actual = []
    for fragment in cut(values, west, north, side, halo):
        block = Block.merge([SimpleNamespace(**fragment)], side, halo)
        actual += zip(*block.cells(block.core(block.covered)).values())
    assert sorted(actual) == sorted(
        (west + c, north + r, v) for (r, c), v in np.ndenumerate(values)
    )


def test_clamp_shifts_negative_values_once_and_caps_the_rest():
    values = np.array([-32768, -300, -1, 0, 255, 256, 32767], np.int16)
    assert clamp_to_byte(values).tolist() == [-32512, -44, 255, 0, 255, 255, 255]


@deterministic_settings
@given(
    st.integers(1, 12).flatmap(lambda n: arrays(np.uint8, (n, n, 3))), st.integers(1, 8)
)
def test_downsample_matches_area_weighted_mean(cells, side):
    size = len(cells)
    upsampled = cells.astype(int).repeat(side, axis=0).repeat(side, axis=1)
    totals = upsampled.reshape(side, size, side, size, 3).sum(axis=(1, 3))
    assert np.array_equal(
        images.downsample(cells, side), (2 * totals + size**2) // (2 * size**2)
    )


@pytest.mark.parametrize("dtype", [np.uint8, np.int16])
def test_downsample_does_not_overflow_on_full_size_tiles(dtype):
    max_value = np.iinfo(dtype).max
    assert (
        images.halve(images.downsample(np.full((844, 844, 1), max_value, dtype), 256))
        == max_value
    ).all()


def test_halving_rounds_half_up():
    grass, sea = (0, 179, 0), (0, 75, 255)
    block = np.array([[grass, sea], [sea, grass]], np.uint8)
    assert images.halve(block).tolist() == [[[0, 127, 128]]]


@deterministic_settings
@given(
    arrays(np.uint8, (3, 6, 6, 3)),
    st.lists(st.integers(0, 4), min_size=1),
    st.booleans(),
)
def test_pngs_round_trip_with_an_independent_codec(rgb_images, filters, split):
    files = [pngs.write(image, filters, split) for image in rgb_images]
    first, missing, *rest = png.decode_batch([files[0], None, *files[1:]], 6)
    assert missing is None and np.array_equal([first, *rest], rgb_images)
    assert np.array_equal(pngs.read(png.encode(rgb_images[0, :4])), rgb_images[0, :4])


def test_png_validation_rejects_truncation_and_bit_flips():
    # The corruption in this test is synthetic.
    encoded = png.encode(np.arange(48, dtype=np.uint8).reshape(4, 4, 3))
    assert png.is_valid_png(encoded, 4) and not png.is_valid_png(encoded, 8)
    for offset in range(len(encoded)):
        assert not png.is_valid_png(encoded[:offset], 4)
        assert not png.is_valid_png(
            encoded[:offset] + bytes([encoded[offset] ^ 4]) + encoded[offset + 1 :], 4
        )


@pytest.mark.parametrize(
    "lines", [bytes(51), bytes(53), bytes(10**7), b"\5" + bytes(51)], ids=len
)
def test_png_validation_rejects_malformed_scanlines_with_valid_checksums(lines):
    header = png.encode(np.zeros((4, 4, 3), np.uint8))[:33]
    chunks = pngs.encode_chunk(b"IDAT", zlib.compress(lines)) + pngs.encode_chunk(
        b"IEND", b""
    )
    assert not png.is_valid_png(header + chunks, 4)


@deterministic_settings
@given(
    st.dictionaries(
        st.integers(1, 8999), st.integers(1, 10**6), min_size=1, max_size=11
    )
)
def test_class_breaks_minimise_weighted_squared_error(histogram):
    values, weights = np.array(sorted(histogram.items())).T

    def compute_error(breaks) -> float:
        classes = zip(np.split(values, breaks), np.split(weights, breaks))
        return sum(w @ (v - np.average(v, weights=w)) ** 2 for v, w in classes)

    starts = find_optimal_breaks(values, weights, 5)
    assert len(starts) == min(5, len(values))
    candidates = itertools.combinations(range(1, len(values)), len(starts) - 1)
    assert compute_error(starts[1:]) == pytest.approx(
        min(map(compute_error, candidates)), rel=1e-6, abs=0.1
    )


@deterministic_settings
@given(
    arrays(float, st.tuples(st.just(2), st.integers(3, 9)), elements=st.integers(-2, 9))
)
def test_spans_follow_even_odd_rule_including_vertices_and_edges(outline):
    lats = np.arange(7.0, -1, -1)
    lngs = np.arange(8.0)
    edges = list(zip(outline.T, np.roll(outline.T, 1, axis=0)))

    def is_inside(lat: float, lng: float) -> bool:
        crossing_edges = ((a, b) for a, b in edges if (a[0] > lat) != (b[0] > lat))
        crossing_lngs = (
            a[1] + (lat - a[0]) * (b[1] - a[1]) / (b[0] - a[0])
            for a, b in crossing_edges
        )
        return sum(crossing_lng > lng for crossing_lng in crossing_lngs) % 2 == 1

    expected = [
        i
        for i, centre in enumerate(itertools.product(lats, lngs))
        if is_inside(*centre)
    ]
    assert [
        i for span in find_interior_spans(*outline, lats, lngs) for i in range(*span)
    ] == expected


@pytest.mark.parametrize("tops", [(0,), (5, 5), (5, 0)])
def test_palette_rejects_invalid_upper_bounds(tops):
    with pytest.raises(ValueError):
        Palette(tops, ((0, 0, 0),) * 3)
