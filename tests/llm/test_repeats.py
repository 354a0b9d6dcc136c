"""Test BWT merging against sorted suffixes, and repeat removal against a sliding-window scan."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starloom.llm import bwt, repeats
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    make_df,
    make_document_rows,
    make_edge_case_documents,
    generate_prose,
)

SHARD_TEXTS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=70).map(bytes)


@settings(database=None, deadline=None)
@given(SHARD_TEXTS)
def test_bwt_last_column_matches_naive_suffix_sort(text):
    transform = bwt.ShardBWT.of(text)
    padded = text.ljust(len(transform.last) - 1, b"\0")
    suffix_array = sorted(range(len(padded) + 1), key=lambda start: padded[start:])
    assert transform.last == bytes(
        padded[start - 1] if start else 0 for start in suffix_array
    )


@settings(database=None, deadline=None)
@given(st.lists(SHARD_TEXTS, min_size=1, max_size=4))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(texts):
    transforms = [bwt.ShardBWT.of(text) for text in texts]
    padded = [
        text.ljust(len(shard.last) - 1, b"\0") for text, shard in zip(texts, transforms)
    ]
    all_suffixes = [text[start:] for text in padded for start in range(len(text) + 1)]
    merged = bwt.merge(transforms, 100)
    suffixes = [all_suffixes[position] for position in merged.positions]
    assert suffixes == sorted(all_suffixes)
    for previous, current, lcp in zip(suffixes, suffixes[1:], merged.common[1:]):
        prefix_length = len(os.path.commonprefix([previous, current]))
        assert lcp > prefix_length if previous == current else lcp == prefix_length


def find_repeated_spans(rows: list[tuple], window: int) -> dict[tuple, tuple]:
    seen, spans = set(), {}
    documents = {row[:2] for row in rows}
    for doc_id, text in sorted(
        documents, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans[doc_id, text] = tuple(
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        )
    return spans


def varied_corpus() -> list[tuple]:
    """Build near-duplicates, boilerplate, periodic and two-letter texts, and 99-101 byte repeats."""
    rng = random.Random(1)
    passage = generate_prose("passage", 60)
    near_duplicates = [
        replace_random_words(generate_prose(n % 2, 900), n, 6) for n in range(10)
    ]
    boilerplate = [
        f"{generate_prose(n, 20)} {passage[:70]} {generate_prose(n % 40 - 50, 12)}"
        for n in range(10, 130)
    ]
    boundary_texts = [f"{n}{passage[200 : 200 + 99 + n % 3]}{n}" for n in range(6)]
    halves = [passage[:60], passage[60:120], passage[:120]]
    periodic = ["a" * 100, "a" * 101, "xy" * 5000, "é" * 99, passage * 3]
    low_entropy = ["".join(rng.choices("ab", [30, 1], k=600)) for _ in range(8)]
    multibyte = [
        f"{a}{generate_prose('torn', 30)}{b}" for a, b in zip("🙂😂é", "🙂🙃🌍")
    ]
    texts = [
        *near_duplicates,
        *multibyte,
        *boilerplate,
        *boundary_texts,
        *halves,
        *periodic,
        *low_entropy,
        *near_duplicates[:1] * 70,
    ]
    return make_document_rows(texts) + make_edge_case_documents()


@pytest.mark.parametrize(
    "window, crowded_bytes", [(100, 1 << 20), (100, 500), (17, 9000)]
)
def test_repeated_spans_match_brute_force(spark, window, crowded_bytes):
    rows = varied_corpus()
    expected = find_repeated_spans(rows, window)
    cleaned_columns = [
        repeats.remove_spans(col("row.text"), col("spans"), whole_chars)
        for whole_chars in (False, True)
    ]
    marked_df = repeats.mark_repeats(
        make_df(spark, rows), window, crowded_bytes
    ).select("*", *cleaned_columns)
    actual = Counter()
    for row, spans, raw_bytes, valid_utf8 in marked_df.collect():
        actual[row.doc_id, tuple(map(tuple, spans))] += 1
        offsets = [0, *chain(*spans), None]
        parts = [
            (row.text or "").encode()[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        ]
        assert raw_bytes == b"".join(parts)
        assert valid_utf8.decode() == "".join(
            part.decode(errors="ignore") for part in parts
        )
    assert actual == Counter((row[0], expected[row[:2]]) for row in rows)


def test_skewed_keys_are_salted_above_broadcast_threshold(spark, salted_keys):
    rows = varied_corpus()
    expected = find_repeated_spans(rows, 100)
    marked_rows = repeats.mark_repeats(
        make_df(spark, rows), crowded_bytes=500
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, spans))) for row, spans in marked_rows
    )
    assert actual == Counter((row[0], expected[row[:2]]) for row in rows)
    assert salted_keys == {"home"}


def test_removal_preserves_valid_utf8_and_drops_fully_repeated_documents(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = generate_prose("passage", 40)
    # ä and ö share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = make_document_rows(
        [f"{passage}ä first", f"new {passage}ö second", passage, "short"]
    )
    rows.append((4, None, None, None, None))
    docs_df = make_df(spark, rows)
    cleaned_df = repeats.remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [rows[0], (1, "new  second", "en", "web", 11), *rows[3:]]
    expected_with_extra = Counter((*row, "extra spans") for row in expected)
    assert to_multiset(cleaned_df, *docs_df.columns[:5], "spans") == expected_with_extra


@pytest.mark.parametrize("texts", [[], ["too short"], [generate_prose(1, 100)]])
def test_input_without_repeats_has_no_spans(spark, texts):
    marked_rows = repeats.mark_repeats(
        make_df(spark, make_document_rows(texts))
    ).collect()
    assert [row.spans for row in marked_rows] == [[]] * len(texts)
