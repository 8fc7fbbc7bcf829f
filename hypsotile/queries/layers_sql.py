"""DuckDB reference SQL for the queries in `layers`."""

from hypsotile.queries.common_sql import (
    BLENDED_COLOUR,
    NEIGHBOURS,
    STAGED,
    SURFACE,
    at_all_zooms,
    coloured,
    pyramid,
    resample_to_pixels,
    surface,
    terrain_map,
    with_gradients,
)

GRADIENT_MAP = f"""
SELECT tile_key, z, rgb_md5 FROM {pyramid(resample_to_pixels(coloured(colour=BLENDED_COLOUR)))}
"""

SOUTH_WEST_ANCHOR_MAP = f"""
WITH moved AS (SELECT * REPLACE (lat + 1 AS lat) FROM {STAGED} WHERE lat < 90)
SELECT tile_key, z, rgb_md5 FROM {terrain_map("moved")}
"""

RESTYLE_MAP = f"""
WITH steps AS (
    SELECT palette, least(greatest(r, 0), 255) AS r, least(greatest(g, 0), 255) AS g,
        least(greatest(b, 0), 255) AS b, if(row_number() OVER rising = 1, 0, min_elev) AS bottom,
        lead(min_elev, 1, 32768) OVER rising AS top
    FROM palettes WINDOW rising AS (PARTITION BY palette ORDER BY min_elev)),
styles AS (
    SELECT palette, {{name: palette, r: r, g: g, b: b}} AS style
    FROM steps WHERE bottom <= 0 AND 0 < top),
cells AS (
    SELECT style, gx, gy, steps.r, g, b
    FROM {surface(STAGED)} JOIN steps ON bottom <= h AND h < top JOIN styles USING (palette))
SELECT layer AS palette, tile_key, rgb_md5 FROM {pyramid(resample_to_pixels("cells"))}
"""

HEIGHT_ENCODED_TILES = f"""
WITH cells AS (
    SELECT {{name: '', r: 0, g: 0, b: 0}} AS style, gx, gy, h AS r, 0 AS g, 0 AS b FROM {SURFACE})
SELECT tile_key, r_max AS max_elev, r_sum AS elev_sum, rgb_md5
FROM {pyramid(resample_to_pixels("cells"), code="(r + 32768) * 256")}
"""

HILLSHADE_TILES = f"""
WITH surface AS MATERIALIZED {SURFACE},
places AS (
    SELECT x * 85 + p % 85 AS gx, y * 85 + p // 85 AS gy
    FROM (SELECT *, unnest(range(85 * 85)) AS p FROM (SELECT DISTINCT x, y FROM surface))),
shades AS (
    SELECT gx, gy, east_rise / 1838 AS p, north_rise / 1838 AS q,
        floor(greatest(255 * (p / 2 - q / 2 + sqrt(0.5)) / sqrt(1 + p * p + q * q), 0) + 0.5)::INT v
    FROM {with_gradients("places")}),
cells AS (
    SELECT {{name: '', r: 180, g: 180, b: 180}} AS style, gx, gy, v AS r, v AS g, v AS b
    FROM shades)
SELECT tile_key, r_sum AS shade_sum, rgb_md5 FROM {pyramid(resample_to_pixels("cells"))}
"""

WEB_MERCATOR_TILES = f"""
WITH across AS (
    SELECT i, floor((180 + (360 * (i + 0.5::DOUBLE) / 16384 - 180)) * 121) AS gx
    FROM range(16384) t(i)),
down AS (
    SELECT j, floor((90 - degrees(atan(sinh(pi() * (1 - (j + 0.5::DOUBLE) / 8192))))) * 121) AS gy
    FROM range(16384) t(j)),
samples AS (SELECT *, 9 AS z FROM {coloured()} JOIN across USING (gx) JOIN down USING (gy))
SELECT z, x, y, rgb_md5 FROM {pyramid("samples")}
"""

PRUNE_FLAT_TILES = f"""
WITH tiles AS MATERIALIZED {terrain_map()},
subtrees AS (
    SELECT concat_ws('/', z - up, x >> up, y >> up) AS root, count(*) - 1 AS below,
        min(least_code) = max(greatest_code) AS flat
    FROM (SELECT *, unnest(range(z + 1)) AS up FROM tiles) GROUP BY root)
SELECT tile_key, flat, if(flat, below, 0) AS dropped_below, rgb_md5
FROM tiles JOIN subtrees ON root = tile_key
WHERE concat_ws('/', z - 1, x // 2, y // 2) NOT IN (SELECT root FROM subtrees WHERE flat)
"""

CONTOUR_SEGMENTS = f"""
WITH surface AS MATERIALIZED {SURFACE},
blocks AS (
    SELECT a.x, a.y, a.h AS nw, b.h AS ne, c.h AS sw, d.h AS se,
        unnest([0, 200, 600, 2000, 3500]) AS level
    FROM surface a
    JOIN surface b ON b.gx = a.gx + 1 AND b.gy = a.gy
    JOIN surface c ON c.gx = a.gx AND c.gy = a.gy + 1
    JOIN surface d ON d.gx = a.gx + 1 AND d.gy = a.gy + 1),
crossed AS (
    SELECT *, level + 0.5::DOUBLE AS cut, list_filter([
        if((nw > level) != (ne > level), [(cut - nw) / (ne - nw), 0], NULL),
        if((ne > level) != (se > level), [1, (cut - ne) / (se - ne)], NULL),
        if((sw > level) != (se > level), [(cut - sw) / (se - sw), 1], NULL),
        if((nw > level) != (sw > level), [0, (cut - nw) / (sw - nw)], NULL)
    ], lambda point: point IS NOT NULL) AS p
    FROM blocks WHERE least(nw, ne, sw, se) <= level AND greatest(nw, ne, sw, se) > level)
SELECT x, y, level, sum(len(p) // 2)::INT AS n_segments,
    sum(CASE WHEN len(p) = 2 THEN list_distance(p[1], p[2])
        WHEN nw > level THEN list_distance(p[4], p[1]) + list_distance(p[2], p[3])
        ELSE list_distance(p[1], p[2]) + list_distance(p[3], p[4]) END) AS total_length
FROM crossed GROUP BY ALL
"""

SUMMIT_LABELS = f"""
WITH surface AS MATERIALIZED {SURFACE},
summits AS (
    SELECT gx, gy, h FROM {NEIGHBOURS} WHERE h > 0 GROUP BY ALL
    HAVING bool_and(h > other OR h = other AND (dy > 0 OR dy = 0 AND dx > 0)))
SELECT tile_key, (row_number() OVER (PARTITION BY tile_key ORDER BY h DESC, gy, gx))::INT AS place,
    gx, gy, h AS elev
FROM {at_all_zooms("summits")} QUALIFY place <= 3
"""
