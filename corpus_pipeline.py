"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input columns, whatever their names. Texts are never truncated, ids may be
null, and empty input produces empty output.

Line dedup runs before near dedup and strips the shared lines from near duplicates, so SimHash
mainly catches the duplicates whose line breaks differ.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.llm.batches import configure_arrow_batch_size
from hypsotile.llm.bpe import Tokenizer
from hypsotile.llm.decontamination import drop_contaminated
from hypsotile.llm.line_dedup import dedup_lines
from hypsotile.llm.quality import train_quality_filter
from hypsotile.llm.queries import training_labels
from hypsotile.llm.simhash import drop_near_duplicates
from hypsotile.llm.tables import BENCHMARK, DOCUMENTS
from hypsotile.llm.vocabulary import read_ranks
from hypsotile.session import build_session, new_scratch_path, scratch_scope
from hypsotile.sources.parquet import save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the labels and drop the documents it rejects.

    Null text is scored as an empty string. Rows with identical text are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return train_quality_filter(docs, training_labels(spark, sf_dir)).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left empty.

    Null and blank texts are kept. Duplicate rows count as one document and keep the same lines.
    """
    deduped = dedup_lines(docs, removed_column=None, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Duplicate rows are reduced to one, and null and blank texts form a single cluster.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the ids decode to its text.

    Produces one output row per input row. Null text has no tokens.
    """
    configure_arrow_batch_size(spark)
    round_trip = Tokenizer(spark, read_ranks()).round_trip("text").alias("coded")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "text", round_trip).select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == text_bytes).alias("decodes_exactly"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each stage's output as Parquet under ``out_dir``."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.out_dir)
