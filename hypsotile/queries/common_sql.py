"""Shared DuckDB SQL fragments for computing expected query results at cell level.

The ``*_sql`` modules define a reference statement for each query that can be expressed in SQL.
They read the input tables as views, share no logic with the Spark code, and run only in tests.
"""

_NAME = "upper(right(path, 11))"


def with_coordinates(table: str) -> str:
    """Add ``lat`` and ``lng`` parsed from the file name. Both are null if the name is invalid."""
    return f"""(
    SELECT * EXCLUDE (a, b, valid), if(valid, a, NULL) AS lat, if(valid, b, NULL) AS lng
    FROM (
        SELECT *,
            try_cast({_NAME}[2:3] AS INT) * if({_NAME}[1] = 'S', -1, 1) AS a,
            try_cast({_NAME}[5:7] AS INT) * if({_NAME}[4] = 'W', -1, 1) AS b,
            regexp_full_match(right(path, 11), '[NnSs][0-9]{{2}}[EeWw][0-9]{{3}}[.][Hh][Gg][Tt]')
                AND a BETWEEN -90 AND 90 AND b BETWEEN -180 AND 179 AS valid
        FROM {table}))"""


def file_granules(table: str = "height_files") -> str:
    """Decode a table of height files into granules, with the raw values in the ``elev`` list."""
    return f"""(
    SELECT *, modified_at AS version_at,
        list_transform(regexp_extract_all(hex(content), '....'),
            lambda word: xor(('0x' || word)::INT, 32768) - 32768) AS elev
    FROM {with_coordinates(table)} WHERE lat IS NOT NULL AND content IS NOT NULL)"""


FILES = file_granules()
STAGED = f"""(
    SELECT *, staged_at AS version_at FROM {with_coordinates("staged_granules")} WHERE lat IS NOT NULL)"""


def values(granules: str = FILES, granule_size: int = 121) -> str:
    """Explode granules into one row per value ``v``. ``stored`` is null where ``v`` is padding."""
    return f"""(
    SELECT *, coalesce(stored, 0)::INT AS v, i // {granule_size} AS r, i % {granule_size} AS c,
        ((180 + lng) * {granule_size} + c)::INT AS gx, ((90 - lat) * {granule_size} + r)::INT AS gy
    FROM (
        SELECT path, version_at, lat, lng,
            unnest(range({granule_size * granule_size})) AS i, unnest(elev[:{granule_size * granule_size}]) AS stored
        FROM {granules}))"""


def band(height_expr: str) -> str:
    """Return a CASE expression that maps a height to its elevation band."""
    return (
        f"CASE WHEN {height_expr} <= 0 THEN 0 WHEN {height_expr} <= 200 THEN 1 WHEN {height_expr} <= 600 THEN 2 "
        f"WHEN {height_expr} <= 2000 THEN 3 WHEN {height_expr} <= 3500 THEN 4 ELSE 5 END"
    )


def surface(granules: str = FILES, granule_size: int = 121) -> str:
    """Merge granules into one row per covered cell, with its height ``h``, band and base tile."""
    tile_size = granule_size * 360 // 512
    return f"""(
    SELECT lat, lng, r, c, gx, gy, gx // {tile_size} AS x, gy // {tile_size} AS y,
        greatest(max(v), 0) AS h, {band("h")} AS band
    FROM {values(granules, granule_size)} GROUP BY lat, lng, r, c, gx, gy)"""


SURFACE = surface()

# RGB channel values for the six elevation bands.
CHANNELS = {
    "r": "[0, 0, 119, 115, 204, 242]",
    "g": "[75, 179, 119, 77, 153, 242]",
    "b": "[255, 0, 60, 38, 102, 242]",
}
_EDGES = "[0, 200, 600, 2000, 3500, 9000]"
BAND_COLOUR = ", ".join(
    f"{levels}[band + 1] AS {channel}" for channel, levels in CHANNELS.items()
)
BLENDED_COLOUR = ", ".join(
    f"""if(band = 0, {levels}[1],
        ({levels}[band] * ({_EDGES}[band + 1] - least(h, 9000))
            + {levels}[band + 1] * (least(h, 9000) - {_EDGES}[band]))
        // ({_EDGES}[band + 1] - {_EDGES}[band])) AS {channel}"""
    for channel, levels in CHANNELS.items()
)
SEA_STYLE = "{name: '', r: 0, g: 75, b: 255} AS style"


def elev_md5(value_expr: str, order_by: str) -> str:
    """Return an aggregate expression for the MD5 checksum of the ordered heights."""
    return f"md5(unhex(string_agg(printf('%04x', ({value_expr})::INT & 65535), '' ORDER BY {order_by})))"


def coloured(cells: str = SURFACE, colour: str = BAND_COLOUR) -> str:
    """Select cells with ``r``, ``g``, ``b`` and a ``style`` struct (layer name and fill colour)."""
    return f"(SELECT {SEA_STYLE}, gx, gy, {colour} FROM {cells})"


def resample_to_pixels(cells: str, tile_size: int = 85, image_size: int = 32) -> str:
    """Resample coloured cells to global pixels ``i``, ``j`` at zoom 8, weighted by overlap area."""
    area = tile_size * tile_size
    channel_means = ", ".join(
        f"((2 * (sum(w * ({ch} - style.{ch})) + {area} * style.{ch}) + {area}) // {2 * area})::INT {ch}"
        for ch in "rgb"
    )
    x_overlap, y_overlap = (
        f"(least(({cell_col} + 1) * {image_size}, ({pixel_col} + 1) * {tile_size})"
        f" - greatest({cell_col} * {image_size}, {pixel_col} * {tile_size}))"
        for cell_col, pixel_col in (("gx", "i"), ("gy", "j"))
    )
    return f"""(
    SELECT style, 8 AS z, i, j, {channel_means}
    FROM (
        SELECT *, greatest({x_overlap}, 0)::BIGINT * greatest({y_overlap}, 0) AS w
        FROM (
            SELECT *, gx * {image_size} // {tile_size} + unnest([0, 1, 0, 1]) AS i,
                gy * {image_size} // {tile_size} + unnest([0, 0, 1, 1]) AS j
            FROM {cells}))
    WHERE w > 0 GROUP BY style, i, j)"""


def pyramid(
    pixels: str, image_size: int = 32, code: str = "65536 * r + 256 * g + b"
) -> str:
    """Build a tile pyramid from global pixels, with one row per tile from their zoom to zoom 0."""
    downsampled_channels = ", ".join(
        f"((sum({ch} - style.{ch}) + 4 * style.{ch} + 2) // 4)::INT" for ch in "rgb"
    )
    filled_channels = ", ".join(f"coalesce({ch}, style.{ch}) AS {ch}" for ch in "rgb")
    channel_sums = ", ".join(f"sum({ch})::BIGINT AS {ch}_sum" for ch in "rgb")
    return f"""(
    WITH RECURSIVE drawn AS (
        SELECT style, z, i::INT AS i, j::INT AS j, r, g, b FROM {pixels}
        UNION ALL
        SELECT style, z - 1, i // 2, j // 2, {downsampled_channels}
        FROM drawn WHERE z > 0 GROUP BY style, z, i // 2, j // 2),
    places AS (
        SELECT *, x * {image_size} + p % {image_size} AS i, y * {image_size} + p // {image_size} AS j
        FROM (
            SELECT *, unnest(range({image_size * image_size})) AS p
            FROM (SELECT DISTINCT style, z, i // {image_size} AS x, j // {image_size} AS y FROM drawn))),
    complete AS (
        SELECT style, z, x, y, p, {filled_channels} FROM places LEFT JOIN drawn USING (style, z, i, j))
    SELECT style.name AS layer, z, x, y, concat_ws('/', z, x, y) AS tile_key, {channel_sums},
        max(r) AS r_max, min({code}) AS least_code, max({code}) AS greatest_code,
        count_if({code} = 19455)::INT AS sea_pixels,
        md5(unhex(string_agg(printf('%06x', {code}), '' ORDER BY p))) AS rgb_md5
    FROM complete GROUP BY style, z, x, y)"""


def terrain_map(granules: str = FILES) -> str:
    """Build the tile pyramid for the given granules using the default band colours."""
    return pyramid(resample_to_pixels(coloured(surface(granules))))


def at_all_zooms(cells: str) -> str:
    """Explode each cell into one row per zoom ``z``, with its tile's ``tx``, ``ty`` and key."""
    return f"""(
    SELECT *, gx // (85 << (8 - z)) AS tx, gy // (85 << (8 - z)) AS ty,
        concat_ws('/', z, tx, ty) AS tile_key
    FROM (SELECT *, unnest(range(9))::INT AS z FROM {cells}))"""


# Join each ``surface`` cell to its eight neighbours; ``other`` is the neighbour's height.
NEIGHBOURS = """(
    SELECT s.*, coalesce(n.h, 0) AS other
    FROM (
        SELECT *, unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS dx,
            unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS dy
        FROM surface) s
    LEFT JOIN surface n ON n.gx = s.gx + dx AND n.gy = s.gy + dy)"""


def with_gradients(cells: str) -> str:
    """Add the eastward and northward central differences of ``surface`` heights to each cell."""
    return f"""(
    SELECT s.*, coalesce(e.h, 0) - coalesce(w.h, 0) AS east_rise,
        coalesce(n.h, 0) - coalesce(so.h, 0) AS north_rise
    FROM {cells} s
    LEFT JOIN surface e ON e.gx = s.gx + 1 AND e.gy = s.gy
    LEFT JOIN surface w ON w.gx = s.gx - 1 AND w.gy = s.gy
    LEFT JOIN surface n ON n.gx = s.gx AND n.gy = s.gy - 1
    LEFT JOIN surface so ON so.gx = s.gx AND so.gy = s.gy + 1)"""


VALID_PUTS = """(
    SELECT *, try_cast(split_part(tile_key, '/', 1) AS INT) AS z,
        try_cast(split_part(tile_key, '/', 2) AS INT) AS x,
        try_cast(split_part(tile_key, '/', 3) AS INT) AS y
    FROM (SELECT DISTINCT * FROM tile_puts)
    WHERE regexp_full_match(tile_key, '[0-8](/(0|[1-9][0-9]?[0-9]?)){2}'))"""

IS_LATEST_PUT = (
    "row_number() OVER (PARTITION BY tile_key ORDER BY put_at DESC, put_id DESC) = 1"
)
STORE = f"(SELECT * FROM {VALID_PUTS} QUALIFY {IS_LATEST_PUT})"
PARENT = """if(z > 0, concat_ws('/', z - 1, x // 2, y // 2), NULL) AS parent_key,
    if(z > 0, x % 2 + 2 * (y % 2), NULL) AS quadrant"""

LATEST_IMAGES = """(
    SELECT * FROM image_tiles
    WHERE z = 8 AND x BETWEEN 0 AND 999 AND y BETWEEN 0 AND 999 AND octet_length(rgb) = 3072
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY rendered_at DESC, render_id DESC) = 1)"""

IMAGE_PIXELS = f"""(
    SELECT {SEA_STYLE}, z, x * 32 + p % 32 AS i, y * 32 + p // 32 AS j,
        ('0x' || word[1:2])::INT AS r, ('0x' || word[3:4])::INT AS g, ('0x' || word[5:6])::INT AS b
    FROM (
        SELECT z, x, y, unnest(range(1024)) AS p,
            unnest(regexp_extract_all(hex(rgb), '.{{6}}')) AS word
        FROM {LATEST_IMAGES}))"""

POINTS = """(
    SELECT *, isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180 AS valid,
        floor(if(valid, (180 + lng) * 121, NULL))::INT AS gx,
        floor(if(valid, (90 - lat) * 121, NULL))::INT AS gy
    FROM (SELECT DISTINCT ON (point_id) * FROM survey_points))"""

MAPPED_POINTS = f"(SELECT p.*, h, band FROM {POINTS} p JOIN {SURFACE} s USING (gx, gy))"
