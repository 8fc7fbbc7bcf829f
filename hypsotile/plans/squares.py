"""Read the surface of staged squares at a cost that does not grow with their redeliveries.

A staging side table caches one merged raster for each square with many copies, along with the
staging version it covers and the number of copies merged. An entry stays valid while staging has
that many copies at or below that version. Replacing or deleting a copy changes the count, which
invalidates the entry so that the square is merged again.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.operators.granules import SQUARE, SquareKey, is_in_squares
from hypsotile.operators.mosaics import mosaic_by_max
from hypsotile.sources.staging import Staging

MAX_UNMERGED_COPIES = 32


def read_surface(
    staging: Staging, squares: Collection[SquareKey] | None = None
) -> DataFrame:
    """Return granules that make up the staged surface of the given squares, by default all."""
    copies = (
        staging.read()
        if squares is None
        else staging.read().filter(is_in_squares(squares))
    )
    merged = staging.merged.read()
    with_cache_info = copies.join(
        F.broadcast(merged.select(*SQUARE, "through", "n_copies")), SQUARE, "left"
    )
    # Safe to collect: at most one row per square of the globe, and no rasters are read.
    copy_counts = with_cache_info.groupBy(*SQUARE, "through", "n_copies").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("version") <= F.col("through")).alias("old"),
    )
    cached_versions, squares_to_merge = {}, []
    for lat, lng, merged_version, n_copies, total, n_covered in copy_counts.collect():
        if n_covered == n_copies:
            cached_versions[lat, lng], total = merged_version, total - n_covered
        if total > MAX_UNMERGED_COPIES:
            squares_to_merge.append((lat, lng))

    granules = copies.select(*SQUARE, "heights")
    if cached_versions:
        # The first predicate lets the scan skip whole files; the second is the exact filter.
        is_unmerged = (F.col("version") > min(cached_versions.values())) & (
            F.col("version") > F.col("through")
        )
        parts = with_cache_info.filter(
            is_in_squares(cached_versions) & is_unmerged
        ), merged.filter(is_in_squares(cached_versions))
        granules = granules.filter(~is_in_squares(cached_versions))
        for part in parts:
            granules = granules.union(part.select(granules.columns))
    if not squares_to_merge:
        return granules

    counts = F.broadcast(copy_counts.select(*SQUARE, F.col("total").alias("n_copies")))
    mosaics = mosaic_by_max(
        granules.filter(is_in_squares(squares_to_merge)), staging.grid
    ).join(counts, SQUARE)
    staging.merged.upsert(mosaics.withColumn("through", F.lit(staging.version())))
    refreshed = (
        staging.merged.read()
        .filter(is_in_squares(squares_to_merge))
        .select(granules.columns)
    )
    return granules.filter(~is_in_squares(squares_to_merge)).union(refreshed)
