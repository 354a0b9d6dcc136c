"""Test quality rules against reference counts and the classifier on held-out synthetic data."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, nvl

from starloom.llm import additive_model, quality_classifier, quality_rules
from starloom.llm.corpus import WORD_PATTERN
from tests.llm.support import (
    to_multiset,
    make_df,
    make_document_rows,
    make_edge_case_documents,
    generate_prose,
)

LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})


def junk(seed: int) -> str:
    words = generate_prose(seed, 150 + seed % 50).split()
    variants = [
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:4] * 40),
    ]
    return variants[seed % len(variants)]


def base_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 50 or 2 * len(covered) > len(words),
    )


def test_base_counts_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A B C",
        "ab c d a bc d",
        "x\n \n \nx\nx\r\n x\n",
        "<#>🙂 the The of",
        generate_prose(1, 49),
        generate_prose(1, 50),
        f"{generate_prose(2, 15)} {generate_prose(3, 30)} {generate_prose(2, 15)}",
    ]
    rows = (
        make_document_rows([*texts, *map(junk, range(4))]) + make_edge_case_documents()
    )
    result_df = quality_rules.apply_rules(make_df(spark, rows))
    assert to_multiset(result_df, *result_df.columns[:7]) == Counter(
        base_row(*row[:2]) for row in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_keeps_prose_regardless_of_language_tag_and_rejects_junk(spark):
    clean = [generate_prose(n, 50 + 7 * n) for n in range(60)] + [
        f"{generate_prose(0, 60)} 4111222233334444"
    ]
    keywords = " ".join(
        word for word in generate_prose(1, 900).split() if len(word) > 4
    )
    rows = make_document_rows([*clean, keywords, *map(junk, range(12))])
    rows[0], rows[1] = (0, clean[0], None, None, None), (1, clean[1], "xx", None, None)
    result_df = quality_rules.apply_rules(make_df(spark, rows))
    assert sorted(row.doc_id for row in result_df.collect() if row.kept) == list(
        range(len(clean))
    )


def test_rare_language_junk_is_not_a_reference_for_other_languages(spark):
    rows = make_document_rows(
        [junk(0), *(generate_prose(n, 200) for n in range(30))]
    ) + [(99, junk(0), "xx")]
    result_df = quality_rules.apply_rules(make_df(spark, rows))
    assert to_multiset(result_df.filter("NOT kept"), "doc_id") == {(0,): 1}
    untagged_df = quality_rules.apply_rules(make_df(spark, rows).drop("lang"))
    assert to_multiset(untagged_df.filter("NOT kept"), "doc_id") == {(0,): 1, (99,): 1}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_high_cardinality_language_tags_each_get_a_profile(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    tags = {
        1000 + n: tag for n, tag in enumerate([None, *(f"x{n}" for n in range(300))])
    }
    non_english_rows = [
        (doc_id, generate_prose(tag, 90).upper(), tag) for doc_id, tag in tags.items()
    ]
    rows = (
        make_document_rows(
            [
                generate_prose("loud", 90).upper(),
                *(generate_prose(n, 200) for n in range(30)),
            ]
        )
        + non_english_rows
    )
    results = to_multiset(
        quality_rules.apply_rules(make_df(spark, rows)),
        "doc_id",
        "kept",
        "nearest_lang",
    )
    assert [doc_id for doc_id, kept, _ in results.elements() if not kept] == [0]
    assert {doc_id: lang for doc_id, _, lang in results if doc_id in tags} == tags
    assert results.total() == len(rows)


def test_reference_profiles_from_one_corpus_apply_to_another(spark):
    metrics_df = quality_rules.compute_text_metrics(
        make_df(spark, make_document_rows(generate_prose(n, 200) for n in range(30)))
    )
    references = quality_rules.select_main_references(
        quality_rules.build_language_profiles(metrics_df)
    )
    docs_df = make_df(spark, make_document_rows([junk(0), generate_prose("new", 150)]))
    result_df = quality_rules.apply_rules(docs_df, references)
    assert to_multiset(result_df, "doc_id", "kept") == {(0, False): 1, (1, True): 1}


def test_jensen_shannon_distance(spark):
    cases = [
        ([2, 2], [0.5, 0.5]),
        ([4, 0], [0, 1]),
        ([4, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances = [quality_rules.jensen_shannon(lit(a), lit(sum(a)), b) for a, b in cases]
    *values, empty_distance = spark.range(1).select(*distances).first()
    assert values == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert empty_distance is None


def test_falls_back_to_base_rules_without_references(spark):
    assert quality_rules.apply_rules(make_df(spark, [])).collect() == []
    result_df = quality_rules.apply_rules(
        make_df(spark, make_document_rows([junk(0), "short"])), references=[]
    )
    expected = {(0, True, None): 1, (1, False, None): 1}
    assert to_multiset(result_df, "doc_id", "kept", "word_distance") == expected


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(pairs: int) -> float:
        config = additive_model.BoostingConfig(pairs=pairs)
        model = additive_model.fit(features[:3000], labels[:3000], config)
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.9


def test_classifier_separates_held_out_rows_and_scores_edge_cases(spark):
    rows = make_document_rows(
        generate_prose(n, 20 + n) if n % 3 else junk(n) for n in range(400)
    )
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (77_777, 0),
    ]
    docs_df = make_df(spark, rows + make_edge_case_documents())
    model = quality_classifier.train(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), max_training_rows=200
    )
    filtered_df = quality_classifier.filter_by_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    held_out = to_multiset(filtered_df.filter("doc_id BETWEEN 300 AND 399"), "doc_id")
    assert held_out == {(n,): 1 for n in range(300, 400) if n % 3}

    scores = to_multiset(
        docs_df.select(nvl("text", lit("")), quality_classifier.score(model))
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert len(scores) == len({text for text, _ in scores})


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.7, 1)]
)
def test_training_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs_df = make_df(spark, make_document_rows(["a", "", generate_prose(1, 30)]))
    model = quality_classifier.train(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    scores = to_multiset(docs_df.select(quality_classifier.score(model)))
    assert all(low <= score <= high for (score,) in scores)
    assert quality_classifier.filter_by_score(make_df(spark, []), model).collect() == []
