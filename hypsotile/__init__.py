"""Spark jobs that turn elevation files into zoomable terrain maps and analyse the terrain."""

from hypsotile.grid import COARSE_GRID, FULL_GRID, Grid

__all__ = ["COARSE_GRID", "FULL_GRID", "Grid"]
