"""NumPy helpers that tasks apply to one granule, tile or block of tiles at a time."""
