"""Test byte-level BPE against tiktoken and a linear-search reference implementation."""

from __future__ import annotations

import hashlib
import struct
import unicodedata
from collections import Counter
from itertools import pairwise, product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starloom.llm import bpe
from starloom.llm.bpe import (
    SPLIT_PATTERN,
    BatchMerger,
    Tokenizer,
    merge_piece,
    split_text,
)
from starloom.llm.queries import load_tokenizer
from tests.llm.support import (
    to_multiset,
    make_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_merge_piece_merges_leftmost_lowest_rank_pair_first(piece, merges):
    ranks = {token.encode(): rank for rank, token in enumerate([*"abc", *merges])}
    assert merge_piece(piece.encode(), ranks) == reference_bpe_encode(
        piece.encode(), ranks
    )


@settings(database=None, deadline=None, max_examples=100)
@given(
    st.integers(2, 33),
    st.lists(st.text("abc", min_size=33, max_size=33), max_size=8),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_batch_merge_matches_per_piece_reference(size, texts, merges):
    tokens = [*map(str.encode, merges), *(bytes([byte]) for byte in range(256))]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [
        text[:size].encode()
        for text in [*texts, "z" * size]
        if text[:size] not in merges
    ]
    merged = [
        list(memoryview(packed).cast("I"))
        for packed in BatchMerger(ranks).merge(pieces)
    ]
    assert merged == [reference_bpe_encode(piece, ranks) for piece in pieces]


def test_many_unseen_words_are_merged_in_batches(monkeypatch):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": 256,
        b" ab": 257,
        b"cc": 258,
    }
    words = [" " + "".join(letters) for letters in product("abc", repeat=5)]
    monkeypatch.setattr(
        bpe, "merge_piece", lambda *_: pytest.fail("a word was merged alone")
    )
    [packed] = bpe._Codec(ranks).encode(["".join(words)], regex.compile(SPLIT_PATTERN))
    expected = [
        token for word in words for token in reference_bpe_encode(word.encode(), ranks)
    ]
    assert packed == struct.pack(f"<{len(expected)}I", *expected)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = "".join(split_text(all_chars, regex.compile(pattern)))
    assert not set(matched) ^ set(
        reference.decode(reference.encode_ordinary(all_chars))
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer):
    assigned_chars = [
        c for c in map(chr, range(0x3100)) if unicodedata.category(c) != "Cn"
    ]
    unicode_text = "".join(f"a{character}{character} " for character in assigned_chars)
    texts = ["a  b   \n\n c ", "<|endoftext|>", "I'll've 12 3.5%", unicode_text]
    rows = make_edge_case_documents() + make_document_rows(
        [*texts, "a\u088f's \U000323b0'll 1\U00011de0'd"]
    )
    reference = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks.value,
        special_tokens={},
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        ]
        expected[doc_id, len(ids), *digests, packed] += 1
    assert (
        to_multiset(tokenizer.round_trip(make_df(spark, rows), keep_ids=True))
        == expected
    )


def test_encode_and_decode_columns_round_trip(spark, tokenizer):
    decoded = tokenizer.decode(tokenizer.encode(col("text")))
    for text, data in (
        make_df(spark, make_edge_case_documents()).select("text", decoded).collect()
    ):
        assert data == (text or "").encode()


def test_unknown_and_truncated_ids_decode_to_null(spark, tokenizer):
    ids_df = spark.sql(
        "SELECT explode(array(x'ffffff00', x'0100', NULL, x'40000000')) AS ids"
    )
    decoded = [row[0] for row in ids_df.select(tokenizer.decode(col("ids"))).collect()]
    assert decoded == [None, None, b"", b"a"]


def test_round_trip_handles_empty_input_and_avoids_shuffle(spark, tokenizer):
    assert tokenizer.round_trip(make_df(spark, [])).collect() == []
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in get_physical_plan(tokenizer.round_trip(docs_df))


def test_rejects_vocabulary_missing_single_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        Tokenizer.from_file(spark, str(tmp_path / "ranks"))
