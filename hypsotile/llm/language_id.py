"""Language identification with unigram models that marginalise over segmentations.

All languages share one published subword vocabulary, and each has its own piece probabilities.
The forward algorithm sums the probabilities of all segmentations of a text. The vocabulary is
fixed; only the probabilities are learned, by expectation maximisation (EM) on Spark.

Text is tokenised into lowercase alphabetic words, each prefixed with a space. Pieces never cross
word boundaries, so the likelihood factorises over words, and a task scores each distinct word in a
slice only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.llm.batches import make_arrow_udf, map_slices, sanitize_text
from hypsotile.llm.lattice import Lattice, PieceTrie
from hypsotile.llm.words import LETTERS, Window, members, iter_windows
from hypsotile.sources.parquet import materialize_as_table

UNDETERMINED = "und"
MAX_EXAMPLES = 2000
# With 50,000 pieces a model takes 200 kB per language. Training rejects more labels than this.
MAX_LANGUAGES = 1000

_PSEUDO_COUNT = 0.05
_SLICE_BYTES = 4 << 20
_WORDS_PER_LATTICE = 8192
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and piece log probabilities for each language, sorted by language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each full text as ``lang_pred``, without a shuffle.

        ``score`` is its posterior probability, and ties go to the first language in sort order.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Empty input yields empty output. Long texts are processed in windows to
        bound memory, but words are never split, so a one-megabyte word takes several seconds.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.predict(texts),
            "struct<lang_pred: string, score: double>",
            _SLICE_BYTES,
        )
        prediction = predict_udf(sanitize_text())
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def log_likelihoods(self, window: Window) -> np.ndarray:
        """Return the log-likelihood of each text's words, with shape (n_texts, n_languages)."""
        n_texts = len(window.words.origins) - 1
        text_scores = np.zeros((n_texts, len(self.languages)))
        for lattice, occurrences, word_ids in _iter_lattices(self.trie, window):
            text_ids = window.words.owners[occurrences]
            for lang_id, log_probs in enumerate(self.log_probs):
                word_scores = lattice.log_likelihoods(log_probs)[word_ids]
                text_scores[:, lang_id] += np.bincount(text_ids, word_scores, n_texts)
        return text_scores

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior for each text in a slice."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self.log_priors
            has_letters = np.zeros(len(texts), bool)
            for window in iter_windows(texts, LETTERS):
                is_letter = members(r"\p{L}").take(window.words.points)
                has_letters |= np.logical_or.reduceat(
                    is_letter, window.words.origins[:-1]
                )
                log_joint = log_joint + self.log_likelihoods(window)
            log_joint = log_joint[has_letters]
            lang_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    examples: DataFrame,
    pieces: Iterable[bytes],
    max_examples: int | None = MAX_EXAMPLES,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for a byte-level vocabulary from the ``text`` and ``lang`` columns.

    A language with more than ``max_examples`` distinct texts is trained on a deterministic sample
    of about that many full texts; None disables sampling. Rows with a null language or no letters
    are ignored. Texts are deduplicated per language for the piece counts; the priors count rows.
    """
    trie = PieceTrie(
        sorted({*filter(None, pieces), *(bytes([value]) for value in range(256))})
    )
    valid_examples = examples.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    valid_examples = valid_examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    lang_counts = valid_examples.groupBy("lang").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    lang_rows = sorted(lang_counts.take(MAX_LANGUAGES + 1))
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, too many for one model"
        )
    languages = tuple(row.lang for row in lang_rows)
    n_rows, n_distinct_texts = (
        np.array([row[1:] for row in lang_rows], float).reshape(-1, 2).T
    )
    log_probs = _counts_to_log_probs(np.zeros((len(languages), trie.size)))
    if not languages:
        return LanguageModel(trie, languages, n_rows, log_probs)

    lang_id = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int")
    sample = valid_examples.select(lang_id.alias("language"), "text")
    if max_examples is not None:
        threshold = F.lit(
            (_SAMPLING_BUCKETS * max_examples / n_distinct_texts).tolist()
        )[F.col("language")]
        sample = sample.filter(
            F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS)) < threshold
        )
    sample = materialize_as_table(sample.distinct().sortWithinPartitions("language"))
    for _ in range(iterations):
        log_probs = _counts_to_log_probs(_expected_counts(sample, trie, log_probs))
    return LanguageModel(trie, languages, np.log(n_rows / n_rows.sum()), log_probs)


def _expected_counts(
    sample: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations (the E-step)."""
    broadcast_params = sample.sparkSession.sparkContext.broadcast((trie, log_probs))

    def count_pieces(batch: pa.RecordBatch) -> dict:
        trie, log_probs = broadcast_params.value
        batch_lang_ids = batch["language"].unique().to_numpy()
        counts = np.zeros((len(batch_lang_ids), trie.size))
        for row, lang_id in enumerate(batch_lang_ids):
            texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
            for window in iter_windows(texts, LETTERS):
                for lattice, _, word_ids in _iter_lattices(trie, window):
                    counts[row] += lattice.expected_counts(
                        log_probs[lang_id], np.bincount(word_ids)
                    )
        row, piece_ids = np.nonzero(counts)
        return {
            "language": batch_lang_ids[row],
            "piece": piece_ids,
            "uses": counts[row, piece_ids],
        }

    schema = "language int, piece bigint, uses double"
    partial_counts = map_slices(sample, count_pieces, schema, _SLICE_BYTES)
    totals = partial_counts.groupBy("language", "piece").sum("uses").toArrow()
    lang_ids, piece_ids, piece_counts = (column.to_numpy() for column in totals.columns)
    broadcast_params.unpersist()
    counts = np.zeros(log_probs.shape)
    counts[lang_ids, piece_ids] = piece_counts
    return counts


def _counts_to_log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)


def _iter_lattices(
    trie: PieceTrie, window: Window
) -> Iterator[tuple[Lattice, np.ndarray, np.ndarray]]:
    """Yield ``(lattice, occurrences, word_ids)`` for each batch of distinct words.

    ``occurrences`` indexes the window's words, and ``word_ids`` maps each one to its lattice word.
    """
    words = window.words
    order = np.argsort(words.hashes[: window.n_words])
    _, first_indices, counts = np.unique(
        words.hashes[order], return_index=True, return_counts=True
    )
    for start in range(0, len(first_indices), _WORDS_PER_LATTICE):
        batch = slice(start, start + _WORDS_PER_LATTICE)
        word_ids = np.repeat(np.arange(len(counts[batch])), counts[batch])
        occurrences = order[first_indices[start] : first_indices[start] + len(word_ids)]
        yield Lattice(
            trie, words.spell(order[first_indices[batch]])
        ), occurrences, word_ids
