"""Document quality filtering with a Bradley-Terry model trained on pairwise preferences.

A text's strength is a linear function of its features. The probability that one text is preferred
to another is the logistic function of their difference in strength. Strengths are only relative,
so the filter's threshold is a quantile over the whole corpus. Texts are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.llm.batches import to_list_array, make_arrow_udf, sanitize_text
from hypsotile.llm.text_features import WORD_BUCKETS, extract_features

MAX_PAIRS = 10_000
QUALITY_THRESHOLD = 0.3

_DRAWS = 8
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50
# Prevents near-constant features in the training data from being scaled up to unit variance.
_MIN_SPREAD = 0.05
# Histogram resolution for asinh(strength). Fewer than 750,000 bins cover all doubles.
_BINS_PER_UNIT = 512


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model over text features."""

    weights: np.ndarray
    centre: np.ndarray

    def strength(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return the log odds that a text is preferred to the average training example.

        Null text is treated as empty.
        """

        def predict_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                ((extract_features(texts) - self.centre) * self.weights).sum(axis=1)
            )

        return make_arrow_udf(spark, predict_strengths, "double")(
            sanitize_text(text_col)
        )


@dataclass(frozen=True)
class QualityFilter:
    """A ranker with a strength threshold (``cut``) that rejects ``rejected_share`` of its corpus."""

    ranker: Ranker
    cut: float
    rejected_share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted`` (1 if score >= ``QUALITY_THRESHOLD``, else 0).

        The score is the probability of being preferred to a baseline, chosen so that ``cut`` maps
        to ``QUALITY_THRESHOLD``. It depends only on the text, so ties get the same prediction.
        Empty input returns no rows. A very long text is processed in windows and uses about 30
        bytes of memory per word.
        """
        scored = docs.withColumn("score", self._score(docs.sparkSession))
        return scored.withColumn(
            "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at least ``QUALITY_THRESHOLD``, unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= QUALITY_THRESHOLD)

    def _score(self, spark: SparkSession) -> Column:
        baseline = self.cut - math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
        return 1 / (1 + F.exp(baseline - self.ranker.strength(spark)))


def train_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    rejected_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityFilter:
    """Fit a ranker on pairs sampled from ``labels`` and set its threshold at a corpus quantile.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good, 0 for bad). Nulls and documents with
    conflicting labels are ignored, and duplicate rows count once. If ``rejected_share`` is None,
    the quantile is chosen to minimise classification error on the labels. Training requires both
    classes; if either is missing, every document passes.
    """
    by_doc = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id")
    labels = by_doc.agg(F.avg("label").alias("label")).filter("label in (0, 1)")
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    ranker = fit_ranker(docs, sample_preference_pairs(labels, max_pairs), max_pairs)
    return calibrate_threshold(docs, ranker, rejected_share, labels)


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample a good ``winner_id`` and a bad ``loser_id`` per hash bucket, up to ``max_pairs``."""
    is_positive = F.col("label") == 1
    is_negative = F.col("label") == 0
    num_buckets = max(1, min(max_pairs // _DRAWS, labels.count()))
    sample_hash = F.xxhash64("doc_id", "draw")
    replicated = labels.withColumn(
        "draw", F.explode(F.lit(list(range(min(_DRAWS, max_pairs)))))
    )
    pairs = replicated.groupBy("draw", F.pmod(sample_hash, F.lit(num_buckets))).agg(
        F.min_by("doc_id", F.when(is_positive, sample_hash)).alias("winner_id"),
        F.min_by("doc_id", F.when(is_negative, sample_hash)).alias("loser_id"),
    )
    return pairs.select("winner_id", "loser_id").dropna()


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Minimise the logistic loss on the feature differences of ``winner_id`` and ``loser_id``.

    Training uses a deterministic sample of at most ``max_pairs`` preferences, which bounds the data
    broadcast and collected. Pairs with an unknown ID are dropped. If several texts share an ID, the
    one with the smallest hash is used. With no usable pairs, all texts get the same strength.
    """
    spark = docs.sparkSession
    id_cols = ("winner_id", "loser_id")
    sample = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols))
        .limit(max_pairs)
    )
    pairs = sample.toArrow()
    sampled_ids = pa.table(
        {"doc_id": pa.chunked_array(pairs[0].chunks + pairs[1].chunks).unique()}
    )

    def compute_features(texts: pa.Array) -> pa.Array:
        matrix = extract_features(texts).astype(np.float32)
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    doc_features = docs.join(
        F.broadcast(spark.createDataFrame(sampled_ids)), "doc_id", "left_semi"
    ).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        make_arrow_udf(spark, compute_features, "array<float>")(sanitize_text()).alias(
            "features"
        ),
    )
    examples = doc_features.groupBy("doc_id").agg(F.min_by("features", "text_hash"))
    ids, vectors = examples.toArrow().sort_by("doc_id").columns
    row_by_id = {doc_id: row for row, doc_id in enumerate(ids.to_pylist())}
    pair_rows = np.array(
        [[row_by_id.get(doc_id, -1) for doc_id in col.to_pylist()] for col in pairs],
        int,
    )
    winners, losers = pair_rows[:, (pair_rows >= 0).all(axis=0)]
    if not len(winners):
        return Ranker(np.zeros(1), np.zeros(1))

    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
        .astype(float)
    )
    scale = matrix.std(axis=0) + _MIN_SPREAD
    # Leave the many hashed word features unscaled so they are regularised more strongly.
    scale[-WORD_BUCKETS:] = 1
    weights = _fit_logistic((matrix[winners] - matrix[losers]) / scale)
    return Ranker(weights / scale, matrix.mean(axis=0))


def calibrate_threshold(
    docs: DataFrame,
    ranker: Ranker,
    rejected_share: float | None,
    labels: DataFrame | None = None,
) -> QualityFilter:
    """Build a filter that rejects the lowest-ranked documents, up to ``rejected_share``.

    The quantile is estimated from a fine-grained histogram of all documents. If ``rejected_share``
    is None, it is chosen from ``labels`` (one per ID), weighting false positives and false negatives
    according to ``QUALITY_THRESHOLD``. Ties are broken by the widest gap between strengths.
    """
    if rejected_share is None and labels is None or not 0 <= (rejected_share or 0) <= 1:
        raise ValueError(
            "give a rejected_share from 0 to 1, or labels to choose one by"
        )
    bin_col = F.floor(
        F.asinh(ranker.strength(docs.sparkSession)) * _BINS_PER_UNIT
    ).alias("bin")
    binned = docs.select("doc_id", bin_col).groupBy("doc_id", "bin").count()
    if rejected_share is None:
        binned = binned.join(labels.select("doc_id", "label"), "doc_id", "left")
    else:
        binned = binned.withColumn("label", F.lit(None))
    label_counts = (F.count_if(F.col("label") == label) for label in (1, 0))
    histogram = binned.groupBy("bin").agg(F.sum("count"), *label_counts)
    bins, sizes, positives, negatives = (
        np.array(sorted(histogram.collect()), int).reshape(-1, 4).T
    )
    if not len(bins):
        return QualityFilter(ranker, -1.0, 0.0)

    # Threshold i rejects the first i bins and is the midpoint of the gap after them.
    lower = np.sinh(bins / _BINS_PER_UNIT)
    upper = np.sinh((bins + 1) / _BINS_PER_UNIT)
    thresholds = np.concatenate(
        ([lower[0] - 1], (upper[:-1] + lower[1:]) / 2, [upper[-1] + 1])
    )
    shares, positives, negatives = (
        np.append(0, np.cumsum(counts)) for counts in (sizes, positives, negatives)
    )
    shares = shares / shares[-1]
    if rejected_share is None:
        errors = (1 - QUALITY_THRESHOLD) * positives + QUALITY_THRESHOLD * (
            negatives[-1] - negatives
        )
        best = (
            np.flatnonzero(errors == errors.min())
            if positives[-1] and negatives[-1]
            else np.array([0])
        )
        gaps = np.pad(lower[1:] - upper[:-1], 1)
        rejected_share = shares[best[gaps[best].argmax()]]
    index = np.searchsorted(shares, rejected_share, "right") - 1
    return QualityFilter(ranker, float(thresholds[index]), float(shares[index]))


def _fit_logistic(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(feature_diffs @ weights)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ feature_diffs
        hessian = (feature_diffs.T * (error_prob * (1 - error_prob))) @ feature_diffs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
