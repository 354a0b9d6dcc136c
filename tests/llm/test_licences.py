"""Test licence scanning against a brute-force phrase search. The notices here are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starloom.llm.licence_templates import MARKS, NOTICES, LicenceTemplate
from starloom.llm.licences import scan_licences
from tests.llm.support import (
    to_multiset,
    make_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_prose,
)


def base_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(marker.notice.lower().split(), marker.label) for marker in MARKS]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first, last, labels


def test_finds_every_licence_marker_occurrence(spark):
    texts = [
        "CC-BY",
        "cc cc by by cc_by",
        "by cc",
        "all rights",
        "rights reserved all",
        "ccby cc éby",
        "General\nPublic\tLICENSE; ALL RIGHTS RESERVED!",
        "general public licenses",
        "cc by",
        "all rİghts reserved",
        "ALL RIGHTſ RESERVED",
        f"{generate_prose(1, 30_000)} all rights reserved",
        "cc by " * 3000,
    ]
    rows = make_document_rows(texts) + make_edge_case_documents()
    result_df = scan_licences(make_df(spark, rows))
    assert to_multiset(result_df, *result_df.columns[:6]) == Counter(
        base_row(*row[:2]) for row in rows
    )


def test_detects_each_notice_embedded_in_text(spark):
    texts = [
        f"{generate_prose(n, 40)}\n{template.notice}.\n{generate_prose(-n, 9)}"
        for n, template in enumerate(NOTICES)
    ]
    for row in scan_licences(make_df(spark, make_document_rows(texts))).collect():
        expected = {
            NOTICES[row.doc_id].label,
            *filter(None, row.base_labels.split(",")),
        }
        assert expected <= set(row.labels.split(","))
        assert row.score == 1


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    texts = [
        "Used under an Apache License (that is, its version 2.0)",
        "The Apache License is a text of which there are several versions",
        f"Apache License {generate_prose(1, 60)} 2.0",
        "Er kam mit einer License",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ]
    results = sorted(scan_licences(make_df(spark, make_document_rows(texts))).collect())
    assert [row.labels for row in results] == ["apache-2.0", "", "", "", "gpl,gpl-3.0"]
    assert 0 < results[0].score < 1 and results[1].score == 0


def test_rejects_template_missing_its_first_key_phrase(spark):
    with pytest.raises(ValueError, match="first key phrase"):
        scan_licences(
            make_df(spark, []),
            notices=[LicenceTemplate("own", "some words", ("other words",))],
        )


def test_scan_handles_empty_input_and_avoids_shuffle_and_python_udfs(spark):
    assert scan_licences(make_df(spark, [])).collect() == []
    plan = get_physical_plan(
        scan_licences(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
