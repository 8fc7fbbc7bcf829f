"""Cluster base tiles by the fraction of their cells in each altitude band."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import Grid
from hypsotile.operators.terrain import compute_band_histograms
from hypsotile.palette import BANDS
from hypsotile.rasters.clustering import refine_clusters
from hypsotile.session import materialize

# Six fractions that sum to 1, each rounded down to twelfths, give fewer than 20,000 combinations.
_SHARE_STEPS = 12


def cluster_tiles(granules: DataFrame, grid: Grid, n_clusters: int = 8) -> DataFrame:
    """Return each base tile's dominant band, cluster and distance to the cluster centroid.

    K-means is initialized from the grouping by dominant band, so it can only improve on it. It
    runs on the means of buckets of similar tiles, which takes one pass over the tiles instead of
    one per iteration.
    """
    bands = range(len(BANDS.colours))
    if n_clusters < len(bands):
        raise ValueError(
            f"there must be room for {len(bands)} clusters, one per main band"
        )
    tiles_df = materialize(
        compute_band_histograms(granules, grid).selectExpr(
            "x",
            "y",
            "int(array_position(counts, array_max(counts)) - 1) as main_band",
            f"transform(counts, cells -> cells / {grid.tile_side**2}) as shares",
        )
    )
    mean_shares = F.array(*(F.avg(F.col("shares")[band]) for band in bands)).alias(
        "mean"
    )
    quantized_shares = F.transform(
        "shares", lambda share: F.floor(share * _SHARE_STEPS)
    ).alias("mix")
    buckets = sorted(
        tiles_df.groupBy("main_band", quantized_shares)
        .agg(mean_shares, F.count("*"))
        .collect()
    )
    centres = np.zeros((1, len(bands)))
    if buckets:
        main_bands, _, bucket_means, bucket_sizes = map(np.array, zip(*buckets))
        centres = refine_clusters(bucket_means, bucket_sizes, main_bands, n_clusters)

    squared_distances = F.transform(F.lit(centres.tolist()), _squared_distance)
    nearest_cluster = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
    assigned_df = tiles_df.withColumn("cluster_no", nearest_cluster)
    centroids_df = F.broadcast(assigned_df.groupBy("cluster_no").agg(mean_shares))
    distance = F.sqrt(_squared_distance(F.col("mean"))).alias("distance")
    return assigned_df.join(centroids_df, "cluster_no").select(
        "x", "y", "main_band", "cluster_no", distance
    )


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with(
        "shares", centre, lambda share, mean: (share - mean) ** 2
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
