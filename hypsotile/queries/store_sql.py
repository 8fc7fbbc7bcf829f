"""DuckDB reference SQL for the queries in `store`."""

from hypsotile.queries.common_sql import (
    LATEST_IMAGES,
    IS_LATEST_PUT,
    PARENT,
    STORE,
    VALID_PUTS,
    at_all_zooms,
    values,
)

_IS_ROLLED_BACK = "put_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00'"

# SQL cannot encode or decode PNGs, so the next two queries omit the columns that require it.
LOADED_TILES = f"""
SELECT concat_ws('/', z, x, y) AS tile_key, tile_key AS position_path, md5(rgb) AS rgb_md5
FROM {LATEST_IMAGES}
"""

UPSERT_OUTCOMES = f"""
SELECT concat_ws('/', z, x, y) AS tile_key,
    CASE WHEN put_id IS NULL THEN 'inserted' WHEN rendered_at >= held.put_at THEN 'replaced'
        ELSE 'kept' END AS action,
    greatest(rendered_at, held.put_at) AS put_at
FROM {STORE} AS held FULL JOIN {LATEST_IMAGES} USING (z, x, y)
"""

TILE_STORE_COMPACT = f"""
SELECT tile_key, z, x, y, {PARENT}, put_id, md5(png) AS png_md5,
    count(*) OVER (PARTITION BY tile_key) AS n_versions,
    (sum(size) OVER (PARTITION BY tile_key) - size)::BIGINT AS freed_bytes
FROM (SELECT *, coalesce(octet_length(png), 0) AS size FROM {VALID_PUTS}) QUALIFY {IS_LATEST_PUT}
"""

TILE_STORE_ROLLBACK = f"""
WITH logged AS (
    SELECT tile_key, count(*) FILTER ({_IS_ROLLED_BACK}) AS undone_puts FROM {VALID_PUTS} GROUP BY ALL),
held AS (SELECT * FROM {VALID_PUTS} WHERE NOT {_IS_ROLLED_BACK} QUALIFY {IS_LATEST_PUT})
SELECT tile_key,
    CASE WHEN put_id IS NULL THEN 'deleted' WHEN undone_puts > 0 THEN 'restored'
        ELSE 'kept' END AS action,
    put_id, md5(png) AS png_md5, undone_puts
FROM logged LEFT JOIN held USING (tile_key)
"""

STALE_TILES = f"""
WITH fed AS (
    SELECT tile_key, max(version_at) AS source_at FROM {at_all_zooms(values())} GROUP BY ALL)
SELECT tile_key,
    CASE WHEN put_at IS NULL THEN 'missing' WHEN source_at IS NULL THEN 'orphan'
        WHEN put_at < source_at THEN 'stale' END AS reason,
    source_at, put_at
FROM fed FULL JOIN {STORE} USING (tile_key) WHERE reason IS NOT NULL
"""

TILE_EXPORT_XYZ = f"""
SELECT tile_key || '.png' AS file_path, octet_length(png) AS size_bytes, md5(png) AS png_md5
FROM {STORE} WHERE size_bytes > 0
"""

TILE_BUNDLE_EXPORT = f"""
SELECT tile_key, concat_ws('/', z, x // 16, y // 16) AS bundle,
    (sum(size_bytes) OVER (PARTITION BY bundle ORDER BY y, x) - size_bytes)::BIGINT AS byte_offset,
    size_bytes, md5(png) AS png_md5
FROM (SELECT *, octet_length(png) AS size_bytes FROM {STORE}) WHERE size_bytes > 0
"""
