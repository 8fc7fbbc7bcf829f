"""Models trained on terrain data and ground measurements.

Each model is trained on all rows, using counts or sums aggregated by Spark whose size is
independent of the data volume. This also makes the models independent of partitioning.
"""
