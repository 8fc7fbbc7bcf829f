"""Test that windowed processing matches full-text results in bounded memory, on synthetic text."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from hypsotile.llm import decontamination, shingles, simhash, words
from hypsotile.llm.language_id import LanguageModel
from hypsotile.llm.lattice import PieceTrie
from hypsotile.llm.text_features import extract_features
from tests.llm.support import generate_prose

PIECES = [*(bytes([value]) for value in range(256)), b" ba", b"ki", b"su"]
# Two nearly identical languages, so the confidence score does not saturate even on long texts.
LOG_PROBS = np.log(np.random.default_rng(1).uniform(0.1, 0.1001, (2, len(PIECES))))
MODEL = LanguageModel(
    PieceTrie(PIECES), ("one", "other"), np.log([0.4, 0.6]), LOG_PROBS
)

KERNELS: dict[str, Callable[[str], object]] = {
    "features": lambda text: extract_features(pa.array([text])),
    "language": lambda text: MODEL.predict(pa.array([text])).field("score").to_numpy(),
    "fingerprint": lambda text: list(simhash._simhash(text.encode(), 4)),
    "shingles": lambda text: shingles.shingle_set(text.encode(), 3),
    "word bounds": lambda text: np.array(decontamination._word_bounds(text)),
}


@pytest.mark.parametrize("kernel", KERNELS)
@pytest.mark.parametrize("size", [7, 100])
def test_windowed_result_matches_full_text_result(monkeypatch, kernel, size):
    punctuation_runs = f"{'!' * 300} lone {'?' * 300}"
    text = f" {generate_prose(1, 200)} {'x' * 500} {punctuation_runs} {'日本語' * 70} {'again ' * 60}{generate_prose(1, 50)} {punctuation_runs}"
    expected = KERNELS[kernel](text)
    monkeypatch.setattr(words, "WINDOW_CHARS", size)
    monkeypatch.setattr(shingles, "WINDOW_BYTES", size)
    assert KERNELS[kernel](text) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("kernel", KERNELS)
def test_peak_memory_is_under_ten_bytes_per_character(monkeypatch, kernel):
    monkeypatch.setattr(words, "WINDOW_CHARS", 20_000)
    monkeypatch.setattr(shingles, "WINDOW_BYTES", 20_000)
    text = generate_prose(1, 20_000)
    KERNELS[kernel](text)
    text = " ".join([text] * 12)
    tracemalloc.start()
    try:
        KERNELS[kernel](text)
        assert tracemalloc.get_traced_memory()[1] < 10 * len(text)
    finally:
        tracemalloc.stop()
