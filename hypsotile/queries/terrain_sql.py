"""DuckDB reference SQL for the queries in `terrain`."""

from hypsotile.queries.common_sql import (
    STAGED,
    SURFACE,
    at_all_zooms,
    surface,
    with_gradients,
)

_SCALE = "abs(cos(radians(90 - (gy + 0.5::DOUBLE) / 121)))"

LAND_CELL_TABLE = f"""
SELECT gx, gy, concat_ws('/', 8, x, y) AS tile_key, gx % 85 AS cx, gy % 85 AS cy, h AS elev, band,
    [45824, 7829308, 7556390, 13408614, 15921906][band] AS colour
FROM {surface(STAGED)} WHERE h > 0
"""

TILE_BAND_COUNTS = f"""
SELECT concat_ws('/', 8, x, y) AS tile_key, band, cells::INT AS cells
FROM (
    SELECT x, y, unnest([0, 1, 2, 3, 4, 5]) AS band, unnest(counts) AS cells
    FROM (
        SELECT x, y, [85 * 85 - count_if(h > 0), count_if(band = 1), count_if(band = 2),
            count_if(band = 3), count_if(band = 4), count_if(band = 5)] AS counts
        FROM {SURFACE} GROUP BY x, y))
WHERE cells > 0
"""

BAND_AREA_BY_LATITUDE = f"""
SELECT lat, band, count(*) AS cells, fsum(0.919 * 0.919 * {_SCALE}) AS area_km2
FROM {SURFACE} GROUP BY ALL
"""

TILE_HEIGHT_SUMMARY = f"""
SELECT z, tx AS x, ty AS y, count(*) AS covered_cells, count(nullif(h, 0)) AS land_cells,
    min(nullif(h, 0)) AS min_elev, max(nullif(h, 0)) AS max_elev, avg(nullif(h, 0)) AS mean_elev
FROM {at_all_zooms(SURFACE)} GROUP BY z, tx, ty
"""

SLOPE_ASPECT_STATS = f"""
WITH surface AS MATERIALIZED {SURFACE},
slopes AS (
    SELECT x, y, east_rise / (1838 * {_SCALE}) AS p, north_rise / 1838 AS q,
        degrees(atan(sqrt(p * p + q * q))) AS slope
    FROM {with_gradients("surface")} WHERE h > 0)
SELECT x, y,
    CASE WHEN p = 0 AND q = 0 THEN 'flat' WHEN abs(q) >= abs(p) THEN if(q > 0, 'south', 'north')
        ELSE if(p > 0, 'west', 'east') END AS facing,
    count(*)::INT AS cells, avg(slope) AS mean_slope, max(slope) AS max_slope
FROM slopes GROUP BY ALL
"""

HEIGHT_QUANTILES = f"""
SELECT x, y, unnest([5, 25, 50, 75, 95]) AS "percent", land_cells, unnest(heights) AS elev
FROM (
    SELECT gx // 1360 AS x, gy // 1360 AS y, count(*) AS land_cells,
        quantile_disc(h, [0.05, 0.25, 0.5, 0.75, 0.95]) AS heights
    FROM {SURFACE} WHERE h > 0 GROUP BY 1, 2)
"""
