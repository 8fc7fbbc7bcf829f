"""Deterministic integer hashing, so that task retries produce the same pseudorandom values."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective hash with uniformly distributed unsigned 64-bit output."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31
