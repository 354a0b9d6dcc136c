"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from starloom.llm import jaccard
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    make_df,
    make_document_rows,
    make_edge_case_documents,
    generate_prose,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(sets: list[frozenset], threshold_pct: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def groups(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[list[tuple]]:
    labels = list(range(len(rows)))
    for a, b in links([shingles(row[1], width) for row in rows], threshold_pct):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == group]
        for group in set(labels)
    ]


def min_doc_id(group: list[tuple]) -> int | None:
    return min((row[0] for row in group if row[0] is not None), default=None)


def varied_corpus() -> list[tuple]:
    """Build near-threshold clusters, a transitive chain, boilerplate and at-threshold pairs."""
    clusters = [
        replace_random_words(generate_prose(n % 3, 150), n, 1 + n % 5)
        for n in range(60)
    ]
    words = generate_prose("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    boilerplate = [
        f"{generate_prose(n, 5 + n)} {generate_prose('footer', 90)}"
        for n in range(100, 125)
    ]
    tokens = [f"w{n}" for n in range(16)]
    boundary_texts = [
        " ".join(tokens),
        " ".join(tokens[:13]).upper(),
        " ".join(tokens[4:]),
    ]
    texts = [
        *reversed(chain),
        *clusters,
        *boilerplate,
        *boundary_texts,
        *boundary_texts[:1] * 30,
    ]
    return make_document_rows(texts) + make_edge_case_documents()


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 40)])
def test_groups_match_brute_force(spark, width, percent):
    rows = varied_corpus()
    expected = Counter(
        (row[0], len(shingles(row[1], width)), min_doc_id(group))
        for group in groups(rows, width, percent)
        for row in group
    )
    groups_df = jaccard.find_similarity_groups(make_df(spark, rows), width, percent)
    assert to_multiset(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_groups_are_unchanged_by_salted_joins(spark, salted_keys):
    rows = varied_corpus()
    expected = Counter(
        (row[0], min_doc_id(group)) for group in groups(rows) for row in group
    )
    assert (
        to_multiset(
            jaccard.find_similarity_groups(make_df(spark, rows)),
            "doc_id",
            "component_id",
        )
        == expected
    )
    assert salted_keys == {"token", "its_group", "left", "right", "group", "set_key"}


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [row for row in varied_corpus() if row[0] is not None and row[0] != 9007]
    min_ids = {}
    for doc_id, text, *_ in sorted(rows):
        min_ids.setdefault(shingles(text) or doc_id, doc_id)
    sets = [key for key in min_ids if isinstance(key, frozenset)]
    expected = Counter(
        (
            min_ids[sets[a]],
            min_ids[sets[b]],
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in links(sets, 75)
    )
    pairs_df, members_df = jaccard.find_similar_pairs(make_df(spark, rows))
    assert to_multiset(pairs_df) == expected
    assert to_multiset(members_df) == Counter(
        (row[0], min_ids[shingles(row[1]) or row[0]]) for row in rows
    )


def test_deduplication_keeps_one_full_row_per_group_with_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = varied_corpus() + [(9002, "", "en", "web", 0)]
    docs_df = make_df(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df) <= to_multiset(docs_df)
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (min_doc_id(group),) for group in groups(rows)
    )


@pytest.mark.parametrize("drift, per_text", [(0, 2), (150, 20)])
def test_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, drift, per_text
):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    words = generate_prose("original", 400).split()
    starts = (n * drift // 1500 for n in range(1500))
    texts = (" ".join(words[start : start + 200]) for start in starts)
    rows = make_document_rows(
        replace_random_words(text, n, 1 + n % 2) for n, text in enumerate(texts)
    )
    assert to_multiset(
        jaccard.find_similarity_groups(make_df(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(pair_counts) < per_text * len(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None), (2, " ", None, None, None)]]
)
def test_handles_empty_input_and_blank_documents(spark, rows):
    groups_df = jaccard.find_similarity_groups(make_df(spark, rows))
    assert to_multiset(groups_df, "doc_id", "n_shingles", "component_id") == {
        (r[0], 0, r[0]): 1 for r in rows
    }
