"""Licence detection using a positional inverted index of rare words.

For each template, the index stores the words of its first key phrase that have the highest IDF in
the corpus, with their offsets. Each occurrence of an indexed word in a document votes for the start
position it implies. Positions that get a vote from all of a template's postings are then checked
for the key phrases. A true match has all those words at the expected offsets, so the index
introduces no false negatives.

The index size depends only on the templates, and it is embedded in the query plan as a literal.
Document text is never shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_intersect,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import text_or_empty
from starloom.llm.licence_templates import MARKS, NOTICES, LicenceTemplate
from starloom.operators.columns import add_codegen_barrier

# A word is a run of digits, letters and non-ASCII characters. Separators are listed individually
# because Java compiles them into a lookup table, whereas it tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
LICENCE_WORD = f"[^{_SEPARATORS}]+"
POSTINGS_PER_TEMPLATE = 3
# Additional key phrases may appear up to this many words outside the notice's expected span.
SLACK_WORDS = 12

_INDEX_TYPE = "map<string, array<struct<template:int, offset:int>>>"
_TEMPLATES_TYPE = """array<struct<label:string, is_mark:boolean, postings:int, lead_offset:int,
    lead:array<string>, phrases:array<string>, words:array<string>, weights:array<double>>>"""


def scan_licences(
    docs: DataFrame,
    markers: Sequence[LicenceTemplate] = MARKS,
    notices: Sequence[LicenceTemplate] = NOTICES,
) -> DataFrame:
    """Summarise the matches from `find_notices`, returning one row per input row.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the matches of `markers`.
    `labels` also includes matches of `notices`, and `score` is the best match score. A text with
    no matches, such as a null or empty one, has null positions, empty labels and score 0. Null ids
    and duplicate rows are scanned like any other row, other columns are ignored, and empty input
    returns no rows.
    """
    doc_matches = add_codegen_barrier(find_notices(docs, markers, notices))
    return doc_matches.withColumn(
        "base", F.filter("matches", lambda match: match.is_mark)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def find_notices(
    docs: DataFrame,
    markers: Sequence[LicenceTemplate] = MARKS,
    notices: Sequence[LicenceTemplate] = NOTICES,
) -> DataFrame:
    """Scan each document's full text and return `doc_id`, `n_words` and all `matches`.

    Each match has a `label`, `is_mark`, `start` (the word position of its first key phrase) and
    `score` (the IDF-weighted fraction of the notice's words found at their expected positions).
    """
    templates = [*markers, *notices]
    vocabulary = {
        word for template in templates for word in _split_words(template.notice)
    }
    index, metadata = _build_index(
        templates, len(markers), compute_idf(docs, vocabulary)
    )

    # The barriers stop Spark from inlining an array expression into the lambdas that index it.
    rows = add_codegen_barrier(docs.select("doc_id", _extract_words().alias("words")))
    rows = add_codegen_barrier(rows.withColumn("votes", _sorted_votes(index)))
    template_lookup = _json_literal(metadata, _TEMPLATES_TYPE)
    votes = col("votes")
    candidates = F.filter(
        votes,
        lambda vote, i: vote
        == get(votes, i + template_lookup[vote.template].postings - 1),
    )
    verified = F.filter(
        candidates,
        lambda vote: _has_phrases(template_lookup[vote.template], vote.start),
    )
    matches = transform(
        verified, lambda vote: _match(template_lookup[vote.template], vote.start)
    )
    return rows.select(
        "doc_id", size("words").cast("long").alias("n_words"), matches.alias("matches")
    )


def compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    doc_terms = array_intersect(_extract_words(), lit(sorted(vocabulary)))
    # Append an empty-string sentinel to every document so its count is the document total.
    words = docs.select(explode(array_append(doc_terms, "")).alias("word"))
    counts = defaultdict(int, words.groupBy("word").count().collect())
    return {
        word: math.log((counts[""] + 2) / (counts[word] + 1)) for word in vocabulary
    }


def _build_index(
    templates: Sequence[LicenceTemplate], n_markers: int, idf: Mapping[str, float]
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Build the inverted index and the per-template metadata used to verify matches."""
    index, metadata = defaultdict(list), []
    for template_id, template in enumerate(templates):
        words = _split_words(template.notice)
        anchor, *phrases = map(_split_words, template.key_phrases)
        anchor_offsets = [
            i for i in range(len(words)) if words[i : i + len(anchor)] == anchor
        ]
        if not anchor or not anchor_offsets:
            raise ValueError(
                f"The notice of {template.label} lacks its first key phrase"
            )
        rarest_offsets = sorted(range(len(anchor)), key=lambda i: -idf[anchor[i]])[
            :POSTINGS_PER_TEMPLATE
        ]
        for offset in rarest_offsets:
            index[anchor[offset]].append({"template": template_id, "offset": offset})
        total_weight = sum(idf[word] for word in words)
        metadata.append(
            {
                "label": template.label,
                "is_mark": template_id < n_markers,
                "postings": len(rarest_offsets),
                "lead_offset": anchor_offsets[0],
                "lead": anchor,
                "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
                "words": words,
                "weights": [idf[word] / total_weight for word in words],
            }
        )
    return index, metadata


def _sorted_votes(index: Mapping[str, list[dict]]) -> Column:
    """Return sorted (start, template) votes, one per posting of each indexed word in the text."""
    words = col("words")
    postings = _json_literal(index, _INDEX_TYPE)
    hit_positions = array_compact(
        transform(words, lambda word, i: when(word.isin(*index), i))
    )

    def build_votes(position: Column) -> Column:
        return transform(
            postings[words[position]],
            lambda posting: struct(
                (position - posting.offset).alias("start"),
                posting.template.alias("template"),
            ),
        )

    return sort_array(flatten(transform(hit_positions, build_votes)))


def _has_phrases(template: Column, start: Column) -> Column:
    span_start = greatest(start - template.lead_offset - SLACK_WORDS, lit(0))
    span_end = start - template.lead_offset + size(template.words) + SLACK_WORDS
    span_text = concat_ws(
        " ", lit(""), F.slice("words", span_start + 1, span_end - span_start), lit("")
    )
    has_anchor = when(
        start >= 0, F.slice("words", start + 1, size(template.lead)) == template.lead
    )
    return when(
        has_anchor, forall(template.phrases, lambda phrase: span_text.contains(phrase))
    )


def _match(template: Column, start: Column) -> Column:
    def score_word(weight: Column, offset: Column) -> Column:
        is_match = (
            get("words", start - template.lead_offset + offset)
            == template.words[offset]
        )
        return when(is_match, weight).otherwise(0.0)

    score = aggregate(
        transform(template.weights, score_word), lit(0.0), lambda acc, x: acc + x
    )
    return struct(
        template.label.alias("label"),
        template.is_mark.alias("is_mark"),
        start.alias("start"),
        F.round(score, 6).alias("score"),
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(LICENCE_WORD), 0)


def _split_words(text: str) -> list[str]:
    return re.findall(LICENCE_WORD, text.lower())


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
