"""Tests that texts are passed to Python intact, in size-limited Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from hypsotile.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    make_arrow_udf,
    configure_arrow_batch_size,
)


def test_defaults_to_small_batch_size_when_unset(spark):
    session, text_bytes = spark.newSession(), 100_000
    session.conf.unset(BATCH_BYTES_CONFIG_KEY)
    batch_bytes_udf = make_arrow_udf(
        session,
        lambda texts: pa.array([texts.nbytes] * len(texts)),
        "bigint",
        slice_bytes=1 << 30,
    )
    assert (
        session.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    ), "operators leave the session alone"
    configure_arrow_batch_size(session)
    text = F.lpad(F.col("id").cast("string"), text_bytes, "x")
    rows = session.range(200, numPartitions=1).select(batch_bytes_udf(text)).collect()
    assert (
        len(rows) == 200
        and max(size for (size,) in rows) < BATCH_BYTES + 2 * text_bytes
    )


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
