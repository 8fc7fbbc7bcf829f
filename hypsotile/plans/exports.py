"""Jobs that export stored tiles in formats for web servers and offline viewers."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.folders import Folder
from hypsotile.functions.columns import div
from hypsotile.functions.keys import ADDRESS, tile_key
from hypsotile.grid import Grid
from hypsotile.operators import areas as area_ops
from hypsotile.operators.puts import has_png
from hypsotile.operators.savings import find_canonical_tiles
from hypsotile.operators.skew import salted_join
from hypsotile.operators.tasks import Output, Record, map_partition_groups
from hypsotile.session import materialize
from hypsotile.sources.files import TEMP_DIR_NAME, FileTree, write_files
from hypsotile.sources.landing import read_folder
from hypsotile.sources.parquet import save, materialize_as_table

BUNDLE_SIDE = 16

_BUNDLE_SUFFIX = ".bundle"


def export_files(files: DataFrame, folder: str) -> None:
    """Write each ``content`` to its ``path`` under an empty folder, or resume a partial export.

    Raises `FileExistsError` if an existing file's path or content does not match this export.
    """
    spark = files.sparkSession
    digest = F.sha2("content", 256).alias("digest")
    if not Folder(spark.sparkContext, folder).names():
        return write_files(files, folder)
    existing_files = read_folder(spark, folder).filter(
        ~F.col("path").startswith(TEMP_DIR_NAME)
    )
    existing_digests = materialize_as_table(existing_files.select("path", digest))
    if not existing_digests.subtract(files.select("path", digest)).isEmpty():
        raise FileExistsError(f"{folder} holds files that are no part of this export")
    write_files(
        files.join(existing_digests, "path", "left_anti"), folder, beside_others=True
    )


def export_height_files(granules: DataFrame, folder: str) -> None:
    """Write each packed granule to its ``path`` as a height file in the ingest format."""
    export_files(granules.select("path", F.col("heights").alias("content")), folder)


def export_xyz(tiles: DataFrame, folder: str) -> None:
    """Write the tiles of one layer to ``z/x/y.png`` under an empty folder, bytes unchanged.

    Paths are built from the numeric address rather than the key to prevent path traversal.
    """
    path = F.concat(tile_key(), F.lit(".png")).alias("path")
    export_files(
        tiles.filter(has_png()).select(path, F.col("png").alias("content")), folder
    )


def export_bundles(
    tiles: DataFrame, folder: str, index_path: str, side: int = BUNDLE_SIDE
) -> DataFrame:
    """Concatenate PNGs into one file per ``side`` by ``side`` tiles, and write a byte-range index.

    Returns the index: ``tile_key``, ``bundle``, ``byte_offset`` and ``size_bytes``.
    """
    size = F.octet_length("png").cast("bigint")
    end_offset = F.sum(size).over(Window.partitionBy("bundle").orderBy("y", "x"))
    bundled_tiles = materialize(
        tiles.filter(has_png())
        .withColumn("bundle", tile_key("z", div("x", side), div("y", side)))
        .select("tile_key", "bundle", (end_offset - size).alias("byte_offset"), "png")
    )
    content = F.expr("listagg(png) within group (order by byte_offset)").alias(
        "content"
    )
    bundles = bundled_tiles.groupBy(
        F.concat("bundle", F.lit(_BUNDLE_SUFFIX)).alias("path")
    ).agg(content)
    export_files(bundles, folder)
    return save(bundled_tiles.withColumn("size_bytes", size).drop("png"), index_path)


def read_bundled(index: DataFrame, folder: str) -> DataFrame:
    """Add a ``png`` column to a bundle index by reading each row's byte range."""
    uri = Folder(index.sparkSession.sparkContext, folder).uri

    def read_bundle(rows: Iterator[Record]) -> Output:
        entries = list(rows)
        content = FileTree(uri).read(entries[0].bundle + _BUNDLE_SUFFIX)
        for entry in entries:
            end_offset = entry.byte_offset + entry.size_bytes
            yield dict(entry._asdict(), png=content[entry.byte_offset : end_offset])

    return map_partition_groups(
        index, ["bundle"], read_bundle, f"{index.schema.toDDL()}, png binary"
    )


def export_deduplicated_images(
    tiles: DataFrame, grid: Grid, images_path: str, keys_path: str
) -> DataFrame:
    """Write deduplicated images and a mapping from tile keys to images, and return the mapping."""
    tiles = materialize(tiles.select("tile_key", *ADDRESS, "png"))
    key_mapping = save(find_canonical_tiles(tiles, grid), keys_path)
    canonical_keys = key_mapping.filter("tile_key = owner_key").select(
        "tile_key", "image_id"
    )
    save(tiles.join(canonical_keys, "tile_key").select("image_id", "png"), images_path)
    return key_mapping


def export_packs(
    areas: DataFrame, tiles: DataFrame, grid: Grid, folder: str
) -> DataFrame:
    """Write offline packs: ``tiles`` with each required PNG once per area, and their ``manifest``.

    Returns the manifest, which maps each area's requested tiles to the stored tiles serving them.
    """
    stored = materialize(tiles.filter(has_png()).select("tile_key", *ADDRESS, "png"))
    manifest = save(area_ops.served_tiles(areas, stored, grid), f"{folder}/manifest")
    required = manifest.filter("served_key is not null").selectExpr(
        "area_id", "served_key tile_key"
    )
    packs = salted_join(
        required.distinct(),
        stored,
        ["tile_key"],
        "area_id",
        rows_per_salt=area_ops.AREAS_PER_SALT,
    )
    save(packs.sortWithinPartitions("area_id", *ADDRESS), f"{folder}/tiles")
    return manifest


def export_snapshots(
    areas: DataFrame, tiles: DataFrame, grid: Grid, folder: str
) -> DataFrame:
    """Write a preview ``<area_id>.png`` of each area from map tiles, and return their metadata."""
    snapshots = materialize(area_ops.snapshots(areas, tiles, grid))
    export_files(
        snapshots.selectExpr("concat(area_id, '.png') as path", "png as content"),
        folder,
    )
    return snapshots.drop("png")
