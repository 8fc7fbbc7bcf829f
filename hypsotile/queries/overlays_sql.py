"""DuckDB reference SQL for the queries in `overlays`."""

from hypsotile.queries.common_sql import MAPPED_POINTS, POINTS, STORE, SURFACE

_VALID_AREAS = """(
    SELECT *, [p.lat FOR p IN outline] AS lats, [p.lng FOR p IN outline] AS lngs FROM map_areas
    WHERE len(outline) >= 3 AND len(outline)
        = len([p FOR p IN outline IF p.lat BETWEEN -90 AND 90 AND p.lng BETWEEN -180 AND 180]))"""

POINT_ELEVATION_LOOKUP = f"""
WITH surface AS MATERIALIZED {SURFACE},
points AS MATERIALIZED {POINTS},
corners AS (
    SELECT point_id, (180 + lng) * 121 - 0.5 AS u, (90 - lat) * 121 - 0.5 AS v,
        floor(u) + unnest([0, 1, 0, 1]) AS gx, floor(v) + unnest([0, 0, 1, 1]) AS gy
    FROM points WHERE valid),
smooth AS (
    SELECT point_id, sum(h * (1 - abs(u - gx)) * (1 - abs(v - gy))) AS blend
    FROM corners JOIN surface USING (gx, gy) GROUP BY ALL)
SELECT point_id,
    CASE WHEN gx IS NULL THEN 'bad_position' WHEN h IS NULL THEN 'uncovered'
        ELSE 'ok' END AS status,
    '8/' || gx // 85 || '/' || gy // 85 AS tile_key, gx % 85 AS cx, gy % 85 AS cy, h AS elev,
    if(h IS NULL, NULL, blend) AS smooth_elev
FROM points LEFT JOIN surface USING (gx, gy) LEFT JOIN smooth USING (point_id)
"""

SURVEY_ACCURACY = f"""
SELECT band, count(*) AS n_points, avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse,
    list_sort(list(abs(miss)))[(9 * count(*) + 9) // 10] AS error_90
FROM (SELECT band, h - measured_elev AS miss FROM {MAPPED_POINTS} WHERE isfinite(measured_elev))
GROUP BY band
"""

TRACK_PROFILES = f"""
WITH legs AS (
    SELECT track_id, h, coalesce(h - lag(h) OVER walk, 0) AS climb,
        coalesce(sin(radians(lat - lag(lat) OVER walk) / 2) ** 2
            + cos(radians(lat)) * cos(radians(lag(lat) OVER walk))
                * sin(radians(lng - lag(lng) OVER walk) / 2) ** 2, 0) AS haversine
    FROM {MAPPED_POINTS} WINDOW walk AS (PARTITION BY track_id ORDER BY recorded_at, point_id))
SELECT track_id, count(*) AS n_points, sum(2 * 6371 * asin(sqrt(least(haversine, 1)))) distance_km,
    sum(greatest(climb, 0))::BIGINT AS ascent, sum(greatest(-climb, 0))::BIGINT AS descent,
    max(h) AS max_elev
FROM legs GROUP BY track_id
"""

AREA_ELEVATION_STATS = f"""
WITH surface AS MATERIALIZED {SURFACE},
areas AS MATERIALIZED {_VALID_AREAS},
edges AS (
    SELECT area_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b FROM areas),
lines AS (SELECT DISTINCT gy, 90 - (gy + 0.5::DOUBLE) / 121 AS centre FROM surface),
crossings AS (
    SELECT area_id, gy, list(a.lng + (centre - a.lat) * (b.lng - a.lng) / (b.lat - a.lat)) AS cuts
    FROM edges JOIN lines ON least(a.lat, b.lat) <= centre AND centre < greatest(a.lat, b.lat)
    GROUP BY ALL),
inside AS (
    SELECT area_id, h, nullif(h, 0) AS land FROM crossings JOIN surface USING (gy)
    WHERE len([cut FOR cut IN cuts IF cut > (gx + 0.5::DOUBLE) / 121 - 180]) % 2 = 1)
SELECT area_id, count(h) AS covered_cells, count(land) AS land_cells, min(land) AS min_elev,
    max(land) AS max_elev, avg(land) AS mean_elev
FROM (SELECT area_id FROM areas) LEFT JOIN inside USING (area_id) GROUP BY area_id
"""

AREA_TILE_PACKS = f"""
WITH zooms AS (
    SELECT *, 85 << (8 - z) AS w FROM (SELECT *, unnest(range(9)) AS z FROM {_VALID_AREAS})
    WHERE z >= coalesce(min_zoom, 0) AND z <= coalesce(max_zoom, 8)),
strips AS (
    SELECT area_id, z,
        unnest(generate_series(floor((180 + list_min(lngs)) * 121)::INT // w,
            floor((180 + list_max(lngs)) * 121)::INT // w)) AS x,
        generate_series(floor((90 - list_max(lats)) * 121)::INT // w,
            floor((90 - list_min(lats)) * 121)::INT // w) AS ys
    FROM zooms),
options AS (
    SELECT area_id, concat_ws('/', z, x, y) AS wanted, up,
        concat_ws('/', z - up, x >> up, y >> up) AS candidate
    FROM (
        SELECT *, unnest(range(z + 1)) AS up
        FROM (SELECT area_id, z, x, unnest(ys) AS y FROM strips)))
SELECT area_id, wanted AS tile_key, arg_min(s.tile_key, up) AS served_key,
    arg_min(octet_length(png), up) AS size_bytes
FROM options LEFT JOIN {STORE} s ON s.tile_key = candidate AND octet_length(png) > 0
GROUP BY area_id, wanted
"""
