"""Shared test utilities: sample data, brute-force implementations and comparison helpers."""
