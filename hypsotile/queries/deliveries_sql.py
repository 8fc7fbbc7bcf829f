"""DuckDB reference SQL for the queries in `deliveries`."""

from hypsotile.queries.common_sql import (
    FILES,
    NEIGHBOURS,
    STAGED,
    SURFACE,
    elev_md5,
    with_coordinates,
    surface,
    values,
)

GRANULE_STATS = f"""
SELECT (SELECT count(*) FROM height_files) AS n_files, count(DISTINCT path) AS n_granules,
    count(DISTINCT (lat, lng)) AS n_squares, min(nullif(v, -32768)) AS min_elev,
    max(nullif(v, -32768)) AS max_elev, count(*) FILTER (v = -32768) AS void_cells
FROM {values()}
"""

VALIDATE_HEIGHT_FILES = f"""
WITH decoded AS (SELECT path, list_filter(elev, lambda v: v != -32768) AS known FROM {FILES})
SELECT path, octet_length(content) AS n_bytes,
    CASE WHEN lat IS NULL THEN 'bad_name' WHEN content IS NULL THEN 'unreadable'
        WHEN n_bytes = 0 THEN 'empty' WHEN n_bytes % 2 = 1 THEN 'odd_length'
        WHEN n_bytes < 29282 THEN 'short' WHEN n_bytes > 29282 THEN 'long'
        WHEN len(known) = 0 THEN 'all_void'
        WHEN list_min(known) < -500 OR list_max(known) >= 9000 THEN 'out_of_range'
        ELSE 'ok' END AS verdict
FROM {with_coordinates("height_files")} LEFT JOIN decoded USING (path)
"""

REDELIVERY_CONFLICTS = f"""
WITH cells AS MATERIALIZED {values()},
versions AS (
    SELECT lat, lng, count(*) AS n_files, count(DISTINCT grid) AS n_versions
    FROM (SELECT lat, lng, path, {elev_md5("v", "i")} AS grid FROM cells GROUP BY ALL)
    GROUP BY ALL HAVING n_files > 1),
spreads AS (
    SELECT lat, lng, i, coalesce(max(v) - min(nullif(v, -32768)), 0) AS spread
    FROM cells GROUP BY ALL)
SELECT lat, lng, n_files, n_versions, count_if(spread > 0)::INT AS conflict_cells,
    max(spread) AS max_spread
FROM versions JOIN spreads USING (lat, lng) GROUP BY ALL
"""

DUPLICATE_FILES = f"""
SELECT path, arg_min(path, (modified_at, path)) OVER same AS first_path,
    count(*) OVER same AS group_size, (count(DISTINCT lat * 360 + lng) OVER same)::INT AS n_squares
FROM {with_coordinates("height_files")} WHERE octet_length(content) > 0
WINDOW same AS (PARTITION BY content) QUALIFY group_size > 1
"""

NEAR_DUPLICATE_GRANULES = f"""
WITH land AS MATERIALIZED (
    SELECT path, lat * 360 + lng AS square, i, v, count(*) OVER (PARTITION BY path) AS members
    FROM {values()} WHERE v > 0 QUALIFY members >= 100)
SELECT a.path AS path_a, b.path AS path_b, count(*) / (a.members + b.members - count(*)) similarity
FROM land a JOIN land b USING (i, v)
WHERE a.path < b.path AND a.square != b.square
GROUP BY a.path, b.path, a.members, b.members HAVING similarity >= 0.8
"""

SEAM_MISMATCHES = f"""
WITH surface AS MATERIALIZED {SURFACE},
pairs AS (
    SELECT a.lat, a.lng, 'east' AS side, abs(a.h - b.h) AS gap
    FROM surface a JOIN surface b ON b.gx = a.gx + 1 AND b.gy = a.gy WHERE a.c = 120
    UNION ALL
    SELECT a.lat, a.lng, 'south', abs(a.h - b.h)
    FROM surface a JOIN surface b ON b.gx = a.gx AND b.gy = a.gy + 1 WHERE a.r = 120)
SELECT lat, lng, side, count_if(gap > 0)::INT AS differing_cells, max(gap) AS max_gap,
    sum(gap)::BIGINT AS gap_sum
FROM pairs GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH surface AS MATERIALIZED {SURFACE},
facing AS (
    SELECT lat + unnest([1, -1, 0, 0]) AS lat, lng + unnest([0, 0, -1, 1]) AS lng, h,
        unnest([r = 0, r = 120, c = 0, c = 120]) AS on_edge, unnest([1, 2, 3, 4]) AS side
    FROM surface)
SELECT lat, lng, count(DISTINCT side)::INT AS covered_sides,
    count_if(h > 0)::INT AS land_edge_cells, max(h) AS max_edge_elev
FROM facing ANTI JOIN (SELECT DISTINCT lat, lng FROM surface) USING (lat, lng)
WHERE on_edge AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 179
GROUP BY ALL HAVING land_edge_cells > 0
"""

SPIKE_CELLS = f"""
WITH surface AS MATERIALIZED {SURFACE}
SELECT gx, gy, if(h > max(other), 'spike', 'pit') AS kind, h AS elev,
    list_sort(list(other))[4] AS repaired_elev
FROM {NEIGHBOURS} GROUP BY gx, gy, h HAVING h - max(other) > 500 OR min(other) - h > 500
"""

ELEVATION_CHANGE = f"""
SELECT x, y, count(*)::INT AS compared_cells, count_if(new.h - old.h > 10)::INT AS raised_cells,
    count_if(new.h - old.h < -10)::INT AS lowered_cells, sum(new.h - old.h)::BIGINT AS net_change,
    count_if(new.band != old.band)::INT AS band_changes
FROM {surface(STAGED)} old JOIN {SURFACE} new USING (x, y, gx, gy)
WHERE old.h > 0 AND new.h > 0 GROUP BY ALL
"""
