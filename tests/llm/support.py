"""DataFrame builders and synthetic text generators for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "salt",
    "slot",
    "word",
    "bits",
    "line",
    "removed",
    "count",
    "root",
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs_df = create_df(spark, rows, "doc_id bigint, text string")
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_preserves_extra_columns(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def words(seed: object, num_words: int, consonants: str = "bdfgklmnprst") -> list[str]:
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(
    seed: object, num_words: int, consonants: str = "bdfgklmnprst"
) -> str:
    tokens = words(seed, num_words, consonants)
    sentences = (
        " ".join(tokens[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
