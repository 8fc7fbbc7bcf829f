"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.llm.batches import configure_arrow_batch_size
from hypsotile.llm.bottom_k import Similarity
from hypsotile.llm.bpe import Tokenizer
from hypsotile.llm.chat import audit_conversations, format_conversations
from hypsotile.llm.decontamination import flag_contaminated
from hypsotile.llm.divergence import profile_sources
from hypsotile.llm.language_id import train_language_model
from hypsotile.llm.line_dedup import dedup_lines
from hypsotile.llm.minhash import group_similar
from hypsotile.llm.quality import train_quality_filter
from hypsotile.llm.secrets import BASE_RULES, OWNED_RULE, scan_secrets
from hypsotile.llm.simhash import group_near_duplicates
from hypsotile.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from hypsotile.llm.token_alignment import AlignedCorpus
from hypsotile.llm.tokenizer_pair import TokenizerPair
from hypsotile.llm.top_k import quantize, top_k
from hypsotile.llm.vocabulary import read_ranks
from hypsotile.llm.warc import Archive
from hypsotile.session import new_scratch_path
from hypsotile.sources.tables import InputTable


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings for every 50th ID, by quantized inner product."""
    vectors = _read_table(EMBEDDINGS, spark, data_dir).withColumn(
        "vector", quantize("embedding")
    )
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and its counts of live and example secrets.

    Uses ``source`` as the owner and treats each document as a separate repository.
    """
    scanned = scan_secrets(
        _read_table(DOCUMENTS, spark, data_dir), owner="source", repository="doc_id"
    )

    def count_findings(field: str, value: str) -> Column:
        matches = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matches).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != OWNED_RULE.kind
    )
    return scanned.select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = _read_table(DOCUMENTS, spark, data_dir).select("doc_id", "text")
    scored = train_quality_filter(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenized = Tokenizer(spark, read_ranks()).round_trip("text").alias("coded")
    token_ids = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return (
        _read_table(DOCUMENTS, spark, data_dir)
        .select("doc_id", tokenized)
        .select(
            "doc_id",
            F.size("coded.ids").cast("bigint").alias("n_tokens"),
            F.sha2(token_ids, 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are within edit distance 1 of an earlier line."""
    return dedup_lines(_read_table(DOCUMENTS, spark, data_dir).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and locate each one's best match.

    ``copies`` lists all matches by item as ``item_id:start:end:score``. A null ID is left empty.
    """
    flagged = flag_contaminated(
        _read_table(DOCUMENTS, spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    best_match = F.get(
        "copies",
        F.expr("int(array_position(copies.score, array_max(copies.score))) - 1"),
    )

    def format_match(match: Column) -> Column:
        item_id = F.coalesce(match["item_id"].cast("string"), F.lit(""))
        return F.concat_ws(":", item_id, match["start"], match["end"], match["score"])

    all_matches = F.array_join(F.transform("copies", format_match), ",").alias("copies")
    return flagged.withColumn("best", best_match).select(
        "doc_id",
        "contaminated",
        F.size("copies").alias("n_items"),
        "best.*",
        all_matches,
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format every conversation and audit the result by parsing it back."""
    turns = _read_table(CONVERSATIONS, spark, data_dir)
    turns = turns.unionByName(extra_turns) if extra_turns else turns
    return audit_conversations(format_conversations(turns))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = _read_table(DOCUMENTS, spark, data_dir).withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = train_language_model(docs.filter("not held_out"), read_ranks())
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive and read each one back by URL."""
    pages = _read_table(PAGES, spark, data_dir)
    archive = Archive(spark, out_dir or new_scratch_path(spark, "archive"))
    archive.write(pages)
    records = archive.fetch(pages, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    groups = group_near_duplicates(_read_table(DOCUMENTS, spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return group_similar(
        _read_table(DOCUMENTS, spark, data_dir), Similarity(shingle_words=3, percent=85)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances between sources' term distributions and each source's distinctive terms."""
    profiles = profile_sources(
        _read_table(DOCUMENTS, spark, data_dir), min_documents=30, smoothing=5
    )
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair' as part", "peer as item", "distance as value", "rank"
    )
    terms = profiles.distinctive_terms(top=50).selectExpr(
        "lang", "source", "'term' as part", "term as item", "excess as value", "rank"
    )
    return pairs.union(terms)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common the alignments are."""
    aligned = AlignedCorpus(
        _read_table(DOCUMENTS, spark, data_dir), TokenizerPair()
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% held out for evaluation."""
    labels = LABELS.read(spark, data_dir).filter(~_in_fold(0, of=5))
    return labels.select("doc_id", F.col("quality").alias("label"))


def _read_table(table: InputTable, spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return table.read(spark, data_dir)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
