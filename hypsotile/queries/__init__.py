"""Predefined jobs and reports over a data folder that holds the input tables.

Each takes a session and that folder and returns a DataFrame. Those that write output also take
``out_dir``, a new output directory; without one they write to a temporary location.
"""
