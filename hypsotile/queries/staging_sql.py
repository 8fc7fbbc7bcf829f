"""DuckDB reference SQL for the queries in `staging`."""

from hypsotile.queries.common_sql import (
    POINTS,
    STAGED,
    SURFACE,
    at_all_zooms,
    elev_md5,
    file_granules,
    surface,
    values,
)

_LATEST_STAGED = f"(SELECT DISTINCT ON (path) * FROM {STAGED} ORDER BY staged_at DESC)"
_VERSIONS = f"path, version_at, {elev_md5('v', 'i')} AS elev_md5"

INGEST_INCREMENTAL = f"""
WITH held AS (SELECT {_VERSIONS} FROM {values(_LATEST_STAGED)} GROUP BY ALL),
offered AS (SELECT {_VERSIONS} FROM {values()} GROUP BY ALL)
SELECT path,
    CASE WHEN held.path IS NULL THEN 'inserted'
        WHEN offered.version_at > held.version_at THEN 'replaced' ELSE 'kept' END AS action,
    if(action = 'kept', held.version_at, offered.version_at) AS version_at,
    if(action = 'kept', held.elev_md5, offered.elev_md5) AS elev_md5
FROM held FULL JOIN offered USING (path)
"""

ELEVATION_CLAMP = f"""
SELECT path, count_if(v < 0)::INT AS shifted_cells, count_if(v > 255)::INT AS capped_cells,
    min(clamped) AS min_value, max(clamped) AS max_value, {elev_md5("clamped", "i")} AS elev_md5
FROM (SELECT *, least(if(v < 0, v + 256, v), 255) AS clamped FROM {values()})
GROUP BY path
"""

GRANULE_TILE_INDEX = f"""
SELECT path, z, tx AS x, ty AS y, count(*)::INT AS cells FROM {at_all_zooms(values())} GROUP BY ALL
"""

TILE_MOSAIC = f"""
WITH tiles AS (
    SELECT gx // 85 AS x, gy // 85 AS y, count(DISTINCT path) AS n_paths
    FROM {values(STAGED)} GROUP BY ALL),
places AS (
    SELECT *, x * 85 + p % 85 AS gx, y * 85 + p // 85 AS gy
    FROM (SELECT *, unnest(range(85 * 85)) AS p FROM tiles))
SELECT x, y, n_paths, count(h)::INT AS covered_cells, max(h) AS max_elev,
    sum(h)::BIGINT AS elev_sum, {elev_md5("coalesce(h, 0)", "p")} AS elev_md5
FROM places LEFT JOIN {surface(STAGED)} USING (x, y, gx, gy)
GROUP BY ALL
"""

NEWEST_VALUE_MOSAIC = f"""
WITH cells AS (
    SELECT lat, lng, i, arg_max(path, (version_at, path)) AS newest_path,
        arg_max(path, (version_at, path)) FILTER (stored != -32768) AS source,
        arg_max(v, (version_at, path)) FILTER (stored != -32768) AS value
    FROM {values()} GROUP BY ALL)
SELECT lat, lng, newest_path, (count(*) FILTER (source != newest_path))::INT AS patched_cells,
    count_if(value IS NULL)::INT AS void_cells,
    {elev_md5("coalesce(value, -32768)", "i")} AS elev_md5
FROM cells GROUP BY ALL
"""

FINE_TO_COARSE_GRANULES = f"""
WITH in_rows AS (
    SELECT *, unnest(generate_series((r + 4) // 10, (r + 5) // 10)) AS coarse_r
    FROM {surface(file_granules("fine_height_files"), 1201)}),
reduced AS (
    SELECT lat, lng, coarse_r AS r, coarse_c AS c,
        ((2 * sum(h) + count(*)) // (2 * count(*)))::INT AS mean
    FROM (SELECT *, unnest(generate_series((c + 4) // 10, (c + 5) // 10)) AS coarse_c FROM in_rows)
    GROUP BY lat, lng, coarse_r, coarse_c)
SELECT lat, lng, {elev_md5("mean", "r, c")} AS elev_md5,
    sum((abs(mean - h) > 10)::INT)::INT AS differing_cells, max(abs(mean - h)) AS max_gap
FROM reduced LEFT JOIN {SURFACE} USING (lat, lng, r, c)
GROUP BY ALL
"""

POINTS_TO_HEIGHT_FILES = f"""
WITH reached AS (
    SELECT point_id, gx + dx AS cx, gy + dy AS cy, 25 - dx * dx - dy * dy AS weight,
        try_cast(floor((floor(2 * measured_elev) + 1) / 2) AS BIGINT) AS metres
    FROM {POINTS}, range(-4, 5) AS eastward(dx), range(-4, 5) AS southward(dy)
    WHERE valid AND measured_elev >= -500 AND measured_elev < 9000 AND metres IS NOT NULL
        AND weight > 0 AND cx BETWEEN 0 AND 360 * 121 - 1 AND cy BETWEEN 0 AND 181 * 121 - 1),
means AS (
    SELECT cx, cy, sum(weight * (2 * (metres + 500) + 1)) // (2 * sum(weight)) - 500 AS v
    FROM reached GROUP BY ALL),
squares AS (
    SELECT 90 - cy // 121 AS lat, cx // 121 - 180 AS lng, count(DISTINCT point_id) AS n_points
    FROM reached GROUP BY ALL),
places AS (
    SELECT *, (180 + lng) * 121 + i % 121 AS cx, (90 - lat) * 121 + i // 121 AS cy
    FROM (SELECT *, unnest(range(121 * 121)) AS i FROM squares))
SELECT printf('%s%02d%s%03d.hgt', if(lat < 0, 'S', 'N'), abs(lat), if(lng < 0, 'W', 'E'), abs(lng))
        AS file_name,
    n_points, count_if(v IS NULL)::INT AS void_cells,
    {elev_md5("coalesce(v, -32768)::INT", "i")} AS elev_md5
FROM places LEFT JOIN means USING (cx, cy) GROUP BY lat, lng, n_points
"""
