"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hypsotile.grid import FULL_GRID, Grid
from hypsotile.layers import STANDARD_LAYERS, TERRAIN, Layer
from hypsotile.operators import granules
from hypsotile.plans import exports, ingest, maintenance, maps
from hypsotile.queries.catalog import all_queries
from hypsotile.session import build_session
from hypsotile.sources.landing import read_folder_stream, poll_folder
from hypsotile.sources.parquet import save
from hypsotile.sources.staging import Staging, read_staged
from hypsotile.sources.tables import IMAGE_TILES, TILE_PUTS
from hypsotile.sources.tile_store import TileStore
from hypsotile.streaming import deliveries, replica
from hypsotile.streaming.runner import Runner

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hypsotile").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stage all height files below a folder."""
    grid = _build_grid(options)
    ingest.ingest(
        spark, options.landing, options.staging, grid, options.clamp, options.strict
    )


def _render(spark: SparkSession, options: Options) -> None:
    """Draw a staging table into an empty tile store, or finish a build that stopped."""
    grid = _build_grid(options)
    layers = _get_layers(options)
    maps.build_map(
        spark, options.staging, options.store, grid, layers, options.zooms_per_commit
    )


def _rerender(spark: SparkSession, options: Options) -> None:
    """Draw a staging table over a filled tile store. Tiles that are not drawn stay."""
    staged = read_staged(spark, options.staging, _build_grid(options))
    maps.upsert_map(
        granules.filter_valid_names(staged),
        _open_store(spark, options),
        _get_layers(options),
    )


def _files_to_map(spark: SparkSession, options: Options) -> None:
    """Ingest and render in one go."""
    grid = _build_grid(options)
    layers = _get_layers(options)
    maps.files_to_map(
        spark, options.landing, options.staging, options.store, grid, layers
    )


def _update(spark: SparkSession, options: Options) -> None:
    """Stage the new and changed files of a folder and redraw only what they touch."""
    staging = Staging(spark, options.staging, _build_grid(options))
    store = _open_store(spark, options)
    layers = _get_layers(options)
    maps.update_from_folder(
        options.landing, staging, store, layers, options.clamp, options.strict
    )


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Take the paths listed in a text file out of staging and out of the map."""
    staging = Staging(spark, options.staging, _build_grid(options))
    paths = spark.read.text(options.paths).toDF("path")
    maps.withdraw(paths, staging, _open_store(spark, options), _get_layers(options))


def _create_store(spark: SparkSession, options: Options) -> None:
    """Drop a tile store and create it anew, empty or loaded with rendered images."""
    if options.images:
        images = IMAGE_TILES.read_path(spark, options.images)
        store = maintenance.bulk_load(
            spark, images, options.store, _build_grid(options)
        )
    else:
        store = maintenance.create_store(spark, options.store, _build_grid(options))
    if options.parents:
        maps.refresh_parents(store)


def _upsert(spark: SparkSession, options: Options) -> None:
    """Merge a table of rendered images into a tile store. The latest version of a tile wins."""
    store = _open_store(spark, options)
    maintenance.upsert_images(IMAGE_TILES.read_path(spark, options.images), store)
    if options.parents:
        maps.refresh_parents(store)


def _repair(spark: SparkSession, options: Options) -> None:
    """Rebuild the upper zooms of a tile store from its base tiles."""
    for layer in _get_layers(options):
        maintenance.repair_pyramid(_open_store(spark, options), layer)


def _roll_back(spark: SparkSession, options: Options) -> None:
    """Undo the puts at or after an ISO 8601 moment, which is UTC unless it says otherwise."""
    moment = datetime.fromisoformat(options.moment)
    puts = TILE_PUTS.read_path(spark, options.log)
    maintenance.roll_back(
        puts, _open_store(spark, options), moment.replace(tzinfo=moment.tzinfo or UTC)
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a tile store as a new generation and print the folders that it no longer needs."""
    store = _open_store(spark, options)
    store.compact()
    print(*store.superseded_folders(), sep="\n")


def _export(spark: SparkSession, options: Options) -> None:
    """Write each layer to a subfolder, as a z/x/y.png tree or as bundles with an index."""
    for layer in _get_layers(options):
        tiles = _open_store(spark, options).tiles(layer)
        folder = f"{options.folder}/{layer.name}"
        if options.bundles:
            exports.export_bundles(tiles, folder, f"{folder}-index")
        else:
            exports.export_xyz(tiles, folder)


def _follow_files(spark: SparkSession, options: Options) -> None:
    """Stage height files exactly once while they land in a folder."""
    staging = Staging(spark, options.staging, _build_grid(options))
    _run_stream(
        spark,
        options,
        lambda files: deliveries.stage_files(files, staging, _build_runner(options)),
    )


def _follow_map(spark: SparkSession, options: Options) -> None:
    """Keep a map, and a table of its merged squares, current while height files land."""
    squares = Staging(spark, options.squares, _build_grid(options))
    store = _open_store(spark, options)
    targets = squares, store, _build_runner(options), _get_layers(options)
    _run_stream(
        spark, options, lambda files: deliveries.keep_map_current(files, *targets)
    )


def _follow_puts(spark: SparkSession, options: Options) -> None:
    """Keep a copy of a tile store current from a folder of arriving parts of its write log."""
    puts = TILE_PUTS.read_stream(spark, options.feed, options.files_per_batch)
    replica.replicate(
        puts, _open_store(spark, options), _build_runner(options)
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a data folder and write its result to OUT_DIR/result."""
    query = all_queries()[options.name]
    writes = "out_dir" in inspect.signature(query).parameters
    outputs = {"out_dir": options.out_dir} if writes else {}
    save(query(spark, options.data_dir, **outputs), f"{options.out_dir}/result").show()


def _parser() -> argparse.ArgumentParser:
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    sizes, decoding, drawing, loading, streaming, naming = groups
    sizes.add_argument("--granule-side", type=int, default=FULL_GRID.granule_side)
    sizes.add_argument("--image-side", type=int, default=FULL_GRID.image_side)
    sizes.add_argument("--base-zoom", type=int, default=FULL_GRID.base_zoom)
    decoding.add_argument(
        "--clamp", action="store_true", help="bring heights into 0..255"
    )
    decoding.add_argument(
        "--strict", action="store_true", help="turn away wrong-sized files"
    )
    drawing.add_argument(
        "--layers", nargs="+", choices=STANDARD_LAYERS, default=[TERRAIN.name]
    )
    loading.add_argument(
        "--parents", action="store_true", help="redraw the zooms above new tiles"
    )
    streaming.add_argument(
        "--interval", help="keep running, for example '1 minute' apart"
    )
    streaming.add_argument("--files-per-batch", type=int, default=1000)
    naming.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )

    parser = argparse.ArgumentParser(
        "hypsotile", description="Turn height files into map tiles."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, locations: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        about = run.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=parents
        )
        added.set_defaults(run=run)
        for location in locations.split():
            added.add_argument(location)
        return added

    command(_ingest, "landing staging", sizes, decoding)
    render = command(_render, "staging store", sizes, drawing)
    render.add_argument("--zooms-per-commit", type=int, default=1)
    command(_rerender, "staging store", sizes, drawing)
    command(_files_to_map, "landing staging store", sizes, drawing)
    command(_update, "landing staging store", sizes, decoding, drawing)
    command(_withdraw, "paths staging store", sizes, drawing)
    create = command(_create_store, "store", sizes, loading)
    create.add_argument("--images", help="a table of rendered images to load")
    command(_upsert, "images store", sizes, loading)
    command(_repair, "store", sizes, drawing)
    command(_roll_back, "log store moment", sizes)
    command(_compact, "store", sizes)
    command(_export, "store folder", sizes, drawing).add_argument(
        "--bundles", action="store_true"
    )
    command(_follow_files, "landing staging checkpoint", sizes, streaming)
    command(_follow_map, "landing squares store checkpoint", sizes, drawing, streaming)
    command(_follow_puts, "feed store checkpoint", sizes, streaming)
    command(_query, "data_dir out_dir", naming)
    return parser


def _run_stream(
    spark: SparkSession, options: Options, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    feed = (
        spark,
        options.landing,
        f"{options.checkpoint}/arrivals",
        options.files_per_batch,
    )
    stream = start(read_folder_stream(*feed))
    if options.interval:
        poll_folder(*feed, stream, options.interval)
    stream.awaitTermination()


def _build_grid(options: Options) -> Grid:
    return Grid(options.granule_side, options.image_side, options.base_zoom)


def _get_layers(options: Options) -> list[Layer]:
    return [STANDARD_LAYERS[name] for name in options.layers]


def _build_runner(options: Options) -> Runner:
    return Runner(options.checkpoint, options.interval)


def _open_store(spark: SparkSession, options: Options) -> TileStore:
    return TileStore(spark, options.store, _build_grid(options))
