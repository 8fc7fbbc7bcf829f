"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import hashlib
import sys
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hypsotile.llm import queries
from hypsotile.llm.bpe import SPLIT_PATTERN, Codec, Tokenizer
from hypsotile.llm.vocabulary import read_ranks
from tests.llm.support import documents, read_input_rows, words

RANKS = read_ranks()
CODEC = Codec(RANKS)


def make_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


encode = make_reference_encoder(RANKS).encode_ordinary


@settings(deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(texts):
    results = CODEC.round_trip(pa.array(texts)).to_pylist()
    assert results == [
        {"ids": encode(text), "decoded": text.encode()} for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40), min_size=1),
)
def test_merges_match_tiktoken_for_ties_and_arbitrary_ranks(tokens, texts):
    vocabulary = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    expected = make_reference_encoder(ranks).encode_ordinary_batch(texts, num_threads=1)
    assert Codec(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_merges_match_tiktoken_for_many_pieces_and_long_run():
    texts = [" ".join("".join(words(n, 3 + n % 9)) for n in range(200)), "a" * 100_001]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [*map(encode, texts)]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    code_points = (cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000)
    # A contraction becomes a separate piece after a letter or digit, but not after a symbol.
    texts = [
        "".join(f"{chr(cp)}'s " for cp in batch) for batch in batched(code_points, 256)
    ]
    encoded = CODEC.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0])) for text, ids in zip(texts, encoded) if ids != encode(text)
    ] == []


def test_tokenizer_encodes_and_decodes_columns(spark):
    long_piece = "".join(words(1, 3000))
    texts = [
        None,
        "",
        " \n\n  x\t",
        "it's <|endoftext|> 😀 日本語",
        "a" * 20_001,
        long_piece,
    ]
    texts += ["ab " * 400_000, "same", "same"]
    tokenizer = Tokenizer(spark, RANKS)
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert [row.ids for row in rows] == [encode(text or "") for text in texts]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []

    # Synthetic input with deliberately invalid UTF-8.
    invalid_df = spark.sql("select cast(x'61ff' as string) as text").select(
        tokenizer.encode("text")
    )
    assert invalid_df.first()[0] == encode("a�")


def test_unknown_ids_decode_to_null():
    ids = pa.array(
        [None, [], [None], [-1], [len(RANKS)], encode("ok")], pa.list_(pa.int32())
    )
    assert CODEC.decode(ids).to_pylist() == [None, b"", None, None, None, b"ok"]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "ranks"))


def test_query_token_digests_match_tiktoken(spark, given_dir):
    expected = []
    for doc in read_input_rows(given_dir, "documents"):
        ids = encode(text := doc["text"] or "")
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_digests(spark, given_dir).collect())
    ) == sorted(expected)
