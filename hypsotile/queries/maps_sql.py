"""DuckDB reference SQL for the queries in `maps`."""

from hypsotile.queries.common_sql import (
    FILES,
    IMAGE_PIXELS,
    STAGED,
    at_all_zooms,
    pyramid,
    terrain_map,
    values,
)

_IS_OLD = "modified_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'"

BUILD_MAP = f"SELECT tile_key, z, x, y, rgb_md5 FROM {terrain_map(STAGED)}"

BUILD_MAP_RESUME = f"""
SELECT tile_key, z, if(z >= 6, 1, 2) AS stored_by_run, rgb_md5 FROM {terrain_map()}
"""

PYRAMID_FROM_IMAGES = f"""
WITH tiles AS MATERIALIZED {pyramid(IMAGE_PIXELS)}
SELECT p.z, p.x, p.y, count(*)::INT AS n_children, p.r_sum, p.g_sum, p.b_sum, p.rgb_md5
FROM tiles p JOIN tiles c ON c.z - 1 = p.z AND c.x // 2 = p.x AND c.y // 2 = p.y
GROUP BY ALL
"""

UPDATE_MAP_INCREMENTAL = f"""
WITH touched AS (
    SELECT DISTINCT tile_key FROM {at_all_zooms(values(f"(FROM {FILES} WHERE NOT {_IS_OLD})"))})
SELECT tile_key,
    CASE WHEN old.rgb_md5 IS NULL THEN 'added' WHEN tile_key NOT IN (FROM touched) THEN 'untouched'
        WHEN old.rgb_md5 = new.rgb_md5 THEN 'same' ELSE 'changed' END AS action,
    new.rgb_md5
FROM {terrain_map()} new
LEFT JOIN {terrain_map(f"(FROM {FILES} WHERE {_IS_OLD})")} old USING (tile_key)
"""

WITHDRAW_FILES_FROM_MAP = f"""
SELECT tile_key, if(new.rgb_md5 IS NULL, 'deleted', 'redrawn') AS action,
    old.rgb_md5 AS old_md5, new.rgb_md5 AS new_md5
FROM {terrain_map()} old
LEFT JOIN {terrain_map(f"(FROM {FILES} WHERE octet_length(content) = 29282)")} new USING (tile_key)
WHERE old.rgb_md5 IS DISTINCT FROM new.rgb_md5
"""
