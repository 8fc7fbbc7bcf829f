"""Test that Python workers buffer only a few megabytes of rasters, regardless of input size."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hypsotile.grid import COARSE_GRID as GRID
from hypsotile.operators.pyramid import render_map
from hypsotile.operators.seams import read_graph
from hypsotile.operators.tasks import iter_records
from hypsotile.queries import hydrology, terrain
from hypsotile.queries.workspace import Workspace, read_file_granules
from hypsotile.rasters import flow
from hypsotile.sources.tables import HEIGHT_FILES
from hypsotile.streaming.deliveries import keep_map_current
from hypsotile.streaming.runner import Runner
from tests.support import brute_force, sample_world
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_file_rows

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MEMORY_LIMIT_BYTES = 3 << 20


@pytest.fixture
def plain(spark):
    """Return a session with no Arrow batch size configured."""
    session = spark.newSession()
    session.conf.unset(BATCH_SETTING)
    return session


@pytest.fixture
def roomy(spark):
    """Return a session whose Arrow batch size fits an entire partition."""
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "64m")
    return session


@pytest.fixture(scope="module")
def hills_dir(tmp_path_factory):
    """Write 7 MB of synthetic hills in one row group: four squares with 60 versions each."""
    rows, columns = np.indices((GRID.granule_side,) * 2)
    hill = 10 + 3 * abs(columns - 60) + rows
    squares = [
        (lat, lng, hill + n) for n, lat, lng in product(range(60), (1, 2), (1, 2))
    ]
    data_dir = str(tmp_path_factory.mktemp("hills"))
    files = sample_world.make_table("height_files", make_file_rows(squares))
    pq.write_table(files, HEIGHT_FILES.path(data_dir))
    return data_dir


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Return an accumulator that counts mapInArrow input batches over MEMORY_LIMIT_BYTES."""
    oversized_count = spark.sparkContext.accumulator(0)
    limit = MEMORY_LIMIT_BYTES
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def count_if_oversized(batch):
        oversized_count.add(int(batch.nbytes > limit))
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    return oversized_count


def test_iter_records_does_not_copy_entire_batch():
    batch = pa.record_batch(
        {"id": range(1000), "heights": [bytes(GRID.granule_bytes)] * 1000}
    )
    tracemalloc.start()
    try:
        sizes = [(row.id, len(row.heights)) for row in iter_records(batch)]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [(row_id, GRID.granule_bytes) for row_id in range(1000)]
    assert peak < MEMORY_LIMIT_BYTES


def test_iter_records_preserves_array_elements_across_batch_slices():
    arrays = [
        None,
        [],
        list(range(400_000)),
        *([n, None] * 5000 for n in range(60)),
        None,
        [7],
    ]
    batch = pa.record_batch({"elev": pa.array(arrays, pa.list_(pa.int32()))})
    expected = [[item or 0 for item in array or []] for array in arrays]
    assert [row.elev.tolist() for row in iter_records(batch)] == expected
    assert not list(iter_records(batch[:0]))


def test_reading_rasters_preserves_configured_batch_size(roomy, hills_dir):
    HEIGHT_FILES.read(roomy, hills_dir)
    assert roomy.conf.get(BATCH_SETTING) == "64m"


def test_viewsheds_use_small_input_batches(plain, roomy, hills_dir, large_batches):
    viewsheds = collect_rows(terrain.mast_viewsheds(plain, hills_dir))
    assert viewsheds and large_batches.value == 0
    assert_rows(terrain.mast_viewsheds(roomy, hills_dir), viewsheds)
    assert large_batches.value > 0


def test_map_refresh_uses_small_input_batches(plain, roomy, hills_dir, large_batches):
    workspace = Workspace(plain)
    files_df = HEIGHT_FILES.read_stream(plain, hills_dir, 1)
    store = workspace.store()
    runner = Runner(workspace.path("progress"))
    keep_map_current(files_df, workspace.staging(), store, runner).awaitTermination()
    assert large_batches.value == 0
    expected_df = render_map(read_file_granules(roomy, hills_dir), GRID)
    assert_rows(store.read().select(expected_df.columns), collect_rows(expected_df))
    assert large_batches.value > 0


def test_river_cells_use_small_input_batches(plain, roomy, hills_dir, large_batches):
    rivers = collect_rows(hydrology.river_cells(plain, hills_dir))
    assert rivers and large_batches.value == 0
    assert_rows(hydrology.river_cells(roomy, hills_dir), rivers)
    assert large_batches.value > 0


def test_river_cells_use_small_output_batches(spark, tmp_path, monkeypatch):
    # One synthetic valley, plus 5 MB of open sea that the same task must split into blocks.
    rows, columns = np.indices((GRID.granule_side,) * 2)
    valley = (1, 1, 10 + 3 * abs(columns - 60) + rows)
    sea = [(lat, lng, 0 * rows) for lat, lng in product(range(2, 15), repeat=2)]
    files = sample_world.make_table("height_files", make_file_rows([valley, *sea]))
    pq.write_table(files, HEIGHT_FILES.path(str(tmp_path)))

    oversized_count = spark.sparkContext.accumulator(0)
    limit = MEMORY_LIMIT_BYTES
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def count_if_oversized(batch):
        oversized_count.add(int(batch.nbytes > limit))
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: map(count_if_oversized, func(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    expected = list(
        brute_force.find_river_cells(
            brute_force.filter_land_cells(brute_force.merge([valley])), 100
        )
    )
    assert_rows(hydrology.river_cells(spark, str(tmp_path)), expected)
    assert expected and oversized_count.value == 0


def test_read_graph_does_not_duplicate_graphs_in_memory():
    graphs = np.arange(200 * 2500 * flow.NETWORK_ROW_WIDTH).reshape(
        200, -1, flow.NETWORK_ROW_WIDTH
    )
    batch = pa.record_batch({"graph": [None, *(graph.tobytes() for graph in graphs)]})
    combined, peak = measure_peak_memory(
        lambda: read_graph(iter_records(batch), flow.NETWORK_ROW_WIDTH)
    )
    assert np.array_equal(combined, np.vstack(graphs))
    assert peak < 1.5 * graphs.nbytes


def test_border_flow_accumulation_traverses_only_links_with_inflow():
    # Each link drains three cells across a border. Only the first has external inflow (seven cells).
    count = 50_000
    links = [(node, count + node, 2, 0, 0) for node in range(count)]
    loads = [(count + node, count + node, 0, 3, 2) for node in range(count)]
    network = np.array([*links, *loads, (0, 0, 0, 7, 4)])
    inflows, peak = measure_peak_memory(lambda: flow.inflows(network))
    assert np.array_equal(
        inflows, [(0, 0, 0, 7, 4), (count, count, 0, 10, 6), *loads[1:]]
    )
    assert peak < 2.5 * network.nbytes
    assert flow.inflows(network[:0]).shape == (0, flow.NETWORK_ROW_WIDTH)


def measure_peak_memory(func):
    """Call `func` and return its result and peak memory allocation in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
