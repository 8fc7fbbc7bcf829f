"""Test token alignment against both libraries' whole-text encodings and a bytewise reference."""

import hashlib
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hypsotile.llm import queries, token_alignment, tokenizer_pair
from hypsotile.llm.token_alignment import AlignedCorpus
from hypsotile.llm.tokenizer_pair import (
    BYTE_LEVEL,
    SENTENCE_PIECE,
    SIDES,
    TokenizerPair,
)
from hypsotile.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import documents, read_input_rows, generate_prose
from tests.support.compare import assert_rows

# Synthetic fragments covering every kind of word boundary, plus text tokenizer B cannot round-trip.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0᠎  　\0aZ9.,;:!?)'é…日😀▁�",
    *["  ", "'s", "the", "<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>"],
]
DOCS = [
    *[(1, None), (2, ""), (3, " "), (4, "a▁b"), (None, "No id.")],
    *[(5, "The same row, twice.")] * 2,
    (6, "".join(FRAGMENTS).replace("▁", "")),
    (7, "日本語の文章には空白がありません\n" * 3),
    (8, generate_prose("long", 200_000)),
    (9, f"{generate_prose('spoilt', 70_000)}▁"),
]


@cache
def pair() -> TokenizerPair:
    return TokenizerPair()


@cache
def libraries() -> tuple:
    a_tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(None, BYTE_LEVEL)))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, SENTENCE_PIECE))
    )


@cache
def spellings(side: str) -> list[bytes]:
    return pair().spellings[side].to_pylist()


def reference_encode(text: str | None) -> tuple[list[int], list[int]]:
    if not text:
        return [], []
    a_tokenizer, b_tokenizer = libraries()
    encodings = a_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, b_tokenizer.encode(text)
    decoded = {
        b"".join(spellings(side)[n] for n in ids) for side, ids in zip(SIDES, encodings)
    }
    return encodings if decoded == {f" {text}".encode()} else ([], [])


def reference_align(
    a_ids: list[int], b_ids: list[int]
) -> tuple[list[str], list[tuple]]:
    token_sizes = [
        [len(spellings(side)[n]) for n in ids]
        for side, ids in zip(SIDES, (a_ids, b_ids))
    ]
    byte_to_token = (
        [index for index, size in enumerate(side) for _ in range(size)]
        for side in token_sizes
    )
    links = [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token))]
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(side), 1)} for side in token_sizes
    )
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    groups = [
        "|".join(",".join(map(str, ids)) for ids in (a_ids[i:next_i], b_ids[j:next_j]))
        for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
    ]
    return groups, links


def brute_force(docs: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    encoded_docs = [reference_encode(text) for _, text in docs]
    alignments = [reference_align(*encodings) for encodings in encoded_docs]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    rows = [
        (
            doc_id,
            *map(len, (*encodings, groups, links)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(groups),
        )
        for (doc_id, _), encodings, (groups, links) in zip(
            docs, encoded_docs, alignments
        )
    ]
    return rows, [
        (*link, count, count == max_counts[link[1]]) for link, count in counts.items()
    ]


def test_spellings_match_token_bytes():
    a_tokenizer, b_tokenizer = libraries()
    assert [spellings("a")[a_tokenizer.token_to_id(t)] for t in ("Ġthe", "Ã©")] == [
        b" the",
        "é".encode(),
    ]
    assert [spellings("b")[b_tokenizer.piece_to_id(t)] for t in ("▁the", "<0xF0>")] == [
        b" the",
        b"\xf0",
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    for text, parts in zip(texts, pair().encode(pa.array(texts)).to_pylist()):
        token_ids = tuple([n for part in parts for n in part[side]] for side in SIDES)
        assert token_ids == reference_encode(text)


def test_word_cache_eviction_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_BYTES", 5000)
    for text in (generate_prose(seed % 4, 100) for seed in range(8)):
        [[part]] = pair().encode(pa.array([text])).to_pylist()
        assert (part["a"], part["b"]) == reference_encode(text)


@pytest.mark.parametrize("window", [1, 7])
def test_window_and_part_sizes_do_not_affect_token_ids(monkeypatch, window):
    tokenizers = pair()
    texts = [text or "" for _, text in DOCS[:-2]] + [generate_prose(1, 300)]
    monkeypatch.setattr(tokenizer_pair, "WINDOW_BYTES", window)
    monkeypatch.setattr(tokenizer_pair, "WORDS_PER_PART", 5)
    monkeypatch.setattr(tokenizer_pair, "_LOOKUP_BYTES", 200)
    for text, parts in zip(texts, tokenizers.encode(pa.array(texts)).to_pylist()):
        token_ids = tuple([n for part in parts for n in part[side]] for side in SIDES)
        assert token_ids == reference_encode(text)


def test_long_text_encoding_peak_memory_is_under_two_bytes_per_character(monkeypatch):
    tokenizers = pair()
    text = " ".join([generate_prose(1, 2000)] * 300)
    monkeypatch.setattr(tokenizer_pair, "WINDOW_BYTES", 20_000)
    monkeypatch.setattr(tokenizer_pair, "_LOOKUP_BYTES", 20_000)
    tracemalloc.start()
    try:
        tokenizers.encode(pa.array([text]))
        assert tracemalloc.get_traced_memory()[1] < 2 * len(text)
    finally:
        tracemalloc.stop()


def test_aligns_edge_case_documents_with_and_without_broadcast(spark, monkeypatch):
    corpus = AlignedCorpus(documents(spark, DOCS), pair())
    expected_rows, expected_counts = brute_force(DOCS)
    assert_rows(corpus.link_counts, expected_counts)
    assert_rows(corpus.documents(), expected_rows)
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", 0)
    assert_rows(corpus.documents(), expected_rows)


@pytest.mark.parametrize("docs", [[], DOCS[:2]])
def test_tables_without_tokens_produce_zero_counts(spark, docs):
    aligned_df = AlignedCorpus(documents(spark, docs), pair()).documents()
    assert_rows(aligned_df, [(doc_id, *[0] * 6, "") for doc_id, _ in docs])


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="keep texts as they are"):
        TokenizerPair(str(resolve_vocabulary_path(None, "word_bpe_49k.json")))


def test_query_matches_brute_force(spark, given_dir):
    rows, _ = brute_force(
        [(r["doc_id"], r["text"]) for r in read_input_rows(given_dir, "documents")]
    )
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in rows
    ]
    assert_rows(queries.aligned_tokens(spark, given_dir), expected)
