"""DuckDB reference SQL for the queries in `steps`."""

from hypsotile.queries.common_sql import (
    BAND_COLOUR,
    BLENDED_COLOUR,
    LATEST_IMAGES,
    IMAGE_PIXELS,
    PARENT,
    STAGED,
    SURFACE,
    VALID_PUTS,
    band,
    coloured,
    elev_md5,
    with_coordinates,
    pyramid,
    resample_to_pixels,
    surface,
    terrain_map,
    values,
)

_ELEV_MD5 = f"{elev_md5('v', 'i')} AS elev_md5"
_LAND_HEIGHTS = (
    f"(SELECT h, count(*) AS cells, band FROM {SURFACE} WHERE h > 0 GROUP BY ALL)"
)

GRANULE_LOCATE = f"SELECT path, lat, lng FROM {with_coordinates('height_files')}"

GRANULE_DECODE = f"""
SELECT path, {_ELEV_MD5}, min(nullif(v, -32768)) AS min_elev, max(nullif(v, -32768)) AS max_elev,
    count_if(v = -32768)::INT AS void_cells
FROM {values()} GROUP BY path
"""

STAGE_WRITE = (
    f"SELECT path, lat, lng, version_at, {_ELEV_MD5} FROM {values()} GROUP BY ALL"
)

STAGE_READ = f"""
WITH versions AS (SELECT DISTINCT * FROM {STAGED})
SELECT path, version_at, {_ELEV_MD5} FROM {values("versions")} GROUP BY ALL
"""

CELL_PLACE = f"""
SELECT gy, count(*) AS n_values, min(gx) AS min_gx, max(gx) AS max_gx, sum(v)::BIGINT AS value_sum
FROM {values(STAGED)} GROUP BY gy
"""

TILE_LOCATE = f"""
SELECT gx // 85 AS x, gy // 85 AS y, count(*) AS n_values, min(gx % 85) AS min_cx,
    max(gx % 85) AS max_cx, min(gy % 85) AS min_cy, max(gy % 85) AS max_cy
FROM {values(STAGED)} GROUP BY ALL
"""

GRANULE_COVER = f"SELECT DISTINCT path, gx // 85 AS x, gy // 85 AS y FROM {values()}"

GRANULE_CUT = f"""
SELECT path, gx // 85 AS x, gy // 85 AS y, min(gx % 85) AS cx, min(gy % 85) AS cy,
    count(DISTINCT gx)::INT AS width, count(DISTINCT gy)::INT AS height, {_ELEV_MD5}
FROM {values()} GROUP BY ALL
"""

ELEVATION_CLASSIFY = f"""
SELECT band, count(*) AS n_values, min(v) AS min_elev, max(v) AS max_elev, band = 0 AS is_sea
FROM (SELECT v, {band("v")} AS band FROM {values(STAGED)}) GROUP BY band
"""

ELEVATION_COLORIZE = (
    f"SELECT h AS elev, cells, band, {BAND_COLOUR} FROM {_LAND_HEIGHTS}"
)

ELEVATION_GRADIENT = (
    f"SELECT h AS elev, cells, band, {BLENDED_COLOUR} FROM {_LAND_HEIGHTS}"
)

TILE_RESAMPLE = f"""
WITH drawn AS MATERIALIZED {resample_to_pixels(coloured(surface(STAGED)))},
places AS (
    SELECT *, unnest(range(1024))::INT AS p FROM (SELECT DISTINCT i // 32 x, j // 32 y FROM drawn))
SELECT x, y, p % 32 AS px, p // 32 AS py,
    coalesce(r, 0) AS r, coalesce(g, 75) AS g, coalesce(b, 255) AS b
FROM places LEFT JOIN drawn ON i = x * 32 + p % 32 AND j = y * 32 + p // 32
"""

TILE_RENDER = f"SELECT z, x, y, rgb_md5 FROM {terrain_map()} WHERE z = 8"

PYRAMID_STEP = f"SELECT z, x, y, rgb_md5 FROM {pyramid(IMAGE_PIXELS)} WHERE z = 7"

PYRAMID_BUILD = f"SELECT z, x, y, rgb_md5 FROM {terrain_map()}"

TILE_STORE_WRITE = f"""
SELECT concat_ws('/', z, x, y) AS tile_key, tile_key AS position_path, rendered_at AS put_at,
    md5(rgb) AS rgb_md5
FROM {LATEST_IMAGES}
"""

TILE_KEY = f"""
SELECT tile_key, z, x, y
FROM (SELECT DISTINCT tile_key FROM tile_puts)
LEFT JOIN (SELECT DISTINCT tile_key, z, x, y FROM {VALID_PUTS}) USING (tile_key)
"""

TILE_PARENT = f"SELECT DISTINCT tile_key, {PARENT} FROM {VALID_PUTS}"
