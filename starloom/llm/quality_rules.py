"""Rule-based quality filters: repetition limits and distance from reference language profiles.

Each document gets two histograms, of character classes and of common words. They are compared
with one reference per language by Jensen-Shannon distance. The histograms are row-level Spark SQL
expressions, so texts are read once and never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    desc,
    exists,
    expr,
    flatten,
    from_json,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm.corpus import WORD_PATTERN, text_or_empty
from starloom.operators.columns import add_codegen_barrier
from starloom.operators.joins import join_lookups
from starloom.storage.scratch import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A character counts towards its first matching class. Whitespace and unmatched ones add two bins.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "punctuation": r"[.,;:'\"()\-]",
    "symbol": r"[#*$%&|<>]",
    "emphasis": r"[!?]",
    "digit": r"\p{N}",
    "caseless": r"[\p{L}\p{M}]",
}
# The most frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}
COMMON_WORDS = tuple(dict.fromkeys(" ".join(FUNCTION_WORDS.values()).split()))

_REFERENCE_TYPE = "struct<lang:string, characters:array<double>, words:array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    """The expected character-class and common-word distributions for one language."""

    lang: str | None
    characters: Sequence[float]
    words: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed distances, and the text lengths below which each histogram check is skipped.

    Short texts get extra tolerance for `stray_characters` of any class, such as one long number.
    """

    character_distance: float = 0.15
    word_distance: float = 0.3
    min_characters: int = 200
    min_words: int = 80
    stray_characters: int = 40


def apply_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
    common_words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Return each row's `compute_text_metrics` counts, nearest reference and `kept` flag.

    A document is kept if it passes the base rules and is within `thresholds` of any reference, so
    an incorrect, null or missing `lang` is not penalised. If `references` is omitted, they are
    fitted to `docs`: each document is then compared with those from `select_main_references` and
    the one for its own language tag, regardless of tag cardinality. If no reference applies,
    distances are null and only the base rules are used.

    Null text is treated as empty and fails the length check. Null ids and duplicate rows are
    evaluated like any other row, other columns are ignored, and empty input returns no rows.
    """
    metrics = compute_text_metrics(docs, common_words)
    if references is None:
        metrics = checkpoint(metrics)
        profiles = checkpoint(build_language_profiles(metrics))
        references = select_main_references(profiles)
        metrics = _with_own_reference(metrics, profiles, references)
    else:
        metrics = metrics.withColumn("own", lit(None).cast(_REFERENCE_TYPE))
    candidates = array_compact(
        array_append(_references_literal(references), col("own"))
    )
    comparisons = transform(
        candidates, lambda reference: _compare_to_reference(reference, thresholds)
    )
    df = add_codegen_barrier(
        metrics.withColumn("length", _array_sum(col("character_counts")))
    )
    return add_codegen_barrier(
        df.withColumn("nearest", array_min(comparisons))
    ).selectExpr(
        "* EXCEPT (lang, character_counts, word_counts, own, length, nearest)",
        "NOT base_failed AND coalesce(nearest.excess <= 0, true) AS kept",
        "nearest.lang AS nearest_lang",
        "nearest.characters AS character_distance",
        "nearest.words AS word_distance",
    )


def compute_text_metrics(
    docs: DataFrame, common_words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Compute counts, both histograms and the `base_failed` flag over each document's full text.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by any trigram that occurs more than once in the text.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    df = docs.select(
        "doc_id",
        "lang" if "lang" in docs.columns else expr("string(NULL) AS lang"),
        F.length(text_or_empty()).alias("length"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    # The barrier stops Spark from inlining an array expression into the lambdas that index it.
    df = add_codegen_barrier(df).select(
        "doc_id",
        "lang",
        size("words").cast("long").alias("n_words"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _remaining_char_counts().alias("left"),
        _sorted_trigrams().alias("windows"),
        _sorted_common_words(common_words).alias("common"),
    )
    df = add_codegen_barrier(df).select(
        "doc_id",
        "lang",
        "n_words",
        col("left")[1].cast("long").alias("word_chars"),
        "n_dup_lines",
        _count_repeated_words().cast("long").alias("n_repeat_words"),
        expr("transform(left, (n, i) -> n - coalesce(get(left, i + 1), 0))").alias(
            "classes"
        ),
        _run_lengths().alias("occurrences"),
        (col("n_words") - size("common")).cast("int").alias("uncommon"),
    )
    word_counts = transform(
        lit(list(common_words)), lambda word: coalesce(col("occurrences")[word], lit(0))
    )
    n_symbols = col("classes")[list(CHARACTER_CLASSES).index("symbol") + 1]
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return add_codegen_barrier(df).select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        n_symbols.cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        ((col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
        col("classes").alias("character_counts"),
        array_append(word_counts, col("uncommon")).alias("word_counts"),
    )


def build_language_profiles(metrics: DataFrame) -> DataFrame:
    """Return reference histograms and a document count per `lang`, over rows passing the base rules.

    Character classes use the median relative frequency, so low-quality outliers don't distort the
    reference. Words use the mean, because any given word is absent from many good texts.
    """
    histogram_map = "map('characters', character_counts, 'words', word_counts)"
    bins = (
        metrics.filter("NOT base_failed")
        .selectExpr("lang", f"explode({histogram_map}) AS (kind, counts)")
        .select("lang", "kind", "counts", _array_sum(col("counts")).alias("total"))
        .select("lang", "kind", "total", posexplode("counts"))
    )
    # Integer basis points keep cardinality low for the median and make sums exact in any order.
    frequency_bps = "col * 10000L DIV total"
    bin_stats = bins.groupBy("lang", "kind", "pos").agg(
        expr(
            f"IF(kind = 'words', sum({frequency_bps}), median({frequency_bps})) AS share"
        ),
        F.count("*").alias("documents"),
    )
    histograms = [
        expr(
            f"sort_array(collect_list(struct(pos, share)) FILTER (WHERE kind = '{kind}')).share"
        )
        for kind in ("characters", "words")
    ]
    profiles = bin_stats.groupBy("lang").agg(
        *map(_normalise_weights, histograms), F.max("documents")
    )
    return profiles.toDF("lang", "characters", "words", "documents")


def select_main_references(
    profiles: DataFrame, min_documents: int = 20, max_languages: int = 200
) -> list[LanguageReference]:
    """Select the language profiles that every document is compared with, regardless of its tag.

    Returns the top `max_languages` by document count, among those with at least `min_documents`.
    """
    eligible = profiles.filter(col("documents") >= min_documents)
    top_profiles = eligible.orderBy(desc("documents"), "lang").take(max_languages)
    return [
        LanguageReference(row.lang, row.characters, row.words) for row in top_profiles
    ]


def jensen_shannon(
    counts: Column, total: Column, reference: Column | Sequence[float]
) -> Column:
    """Return a histogram's Jensen-Shannon distance (0 to 1) from `reference`; null if it's empty."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / total
        mean = (observed + expected) / 2
        kl_sum = observed * log2(observed / mean) + expected * log2(expected / mean)
        return (
            when(count == 0, expected).when(expected == 0, observed).otherwise(kl_sum)
        )

    terms = zip_with(counts, lit(reference).cast("array<double>"), divergence_term)
    divergence = aggregate(terms, lit(0.0), lambda acc, value: acc + value) / 2
    return when(total > 0, sqrt(greatest(divergence, lit(0.0))))


def _with_own_reference(
    metrics: DataFrame,
    profiles: DataFrame,
    main_references: Sequence[LanguageReference],
) -> DataFrame:
    """Add `own`, the reference for the document's language tag, unless it is in `main_references`."""
    # Wrapping the key in a struct makes the join null-safe.
    join_key = struct("lang").alias("tag")
    is_main = exists(
        _references_literal(main_references),
        lambda reference: reference.lang.eqNullSafe(col("lang")),
    )
    lookup = profiles.filter(~is_main).select(
        join_key, struct("lang", "characters", "words").alias("own")
    )
    return join_lookups(
        metrics.select("*", join_key), {"tag": lookup}, ["doc_id"]
    ).drop("tag")


def _references_literal(references: Sequence[LanguageReference]) -> Column:
    references_json = json.dumps([asdict(reference) for reference in references])
    return from_json(lit(references_json), f"array<{_REFERENCE_TYPE}>")


def _compare_to_reference(reference: Column, thresholds: QualityThresholds) -> Column:
    """Return both distances from a reference and the largest excess over their thresholds."""
    length = col("length")
    n_words = col("n_words")
    distances = struct(
        jensen_shannon(col("character_counts"), length, reference.characters).alias(
            "characters"
        ),
        jensen_shannon(col("word_counts"), n_words, reference.words).alias("words"),
    )
    # Sampling noise alone gives n draws from k bins a divergence of about k / (8 n ln 2).
    # Allow twice that on top of the threshold.
    n_bins = size(F.filter(reference.words, lambda frequency: frequency > 0.001))
    word_limit = sqrt(
        thresholds.word_distance**2 + n_bins / (4 * math.log(2)) / n_words
    )
    # A relative frequency s in a bin that is empty in the reference adds about s / 2 of divergence.
    character_limit = sqrt(
        thresholds.character_distance**2 + thresholds.stray_characters / 2 / length
    )

    def build_comparison(distance: Column) -> Column:
        excess = greatest(
            lit(-1.0),
            when(
                length >= max(thresholds.min_characters, 1),
                distance.characters - character_limit,
            ),
            when(n_words >= max(thresholds.min_words, 1), distance.words - word_limit),
        )
        return struct(
            excess.alias("excess"),
            reference.lang.alias("lang"),
            distance.characters.alias("characters"),
            distance.words.alias("words"),
        )

    return transform(array(distances), build_comparison)[0]


def _remaining_char_counts() -> Column:
    """Return the text length, then the lengths after removing whitespace and each class in turn."""
    remainders = [concat_ws("", "words")]
    for pattern in CHARACTER_CLASSES.values():
        remainders.append(regexp_replace(remainders[-1], f"{pattern}+", ""))
    return array("length", *map(F.length, remainders))


def _sorted_trigrams() -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size("words") - 2
    words = [
        F.slice("words", index + 1, n_trigrams).alias(f"word{index}")
        for index in range(3)
    ]
    positions = sequence(lit(1), n_trigrams).alias("start")
    return when(n_trigrams > 1, sort_array(arrays_zip(*words, positions)))


def _count_repeated_words() -> Column:
    trigrams = col("windows")

    def equals_previous(index: Column) -> Column:
        curr, prev = trigrams[index], trigrams[index - 1]
        return (
            (curr.word2 == prev.word2)
            & (curr.word1 == prev.word1)
            & (curr.word0 == prev.word0)
        )

    duplicate_idx = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    starts = transform(
        duplicate_idx, lambda i: array(trigrams[i - 1].start, trigrams[i].start)
    )
    covered = transform(
        array_distinct(flatten(starts)), lambda pos: sequence(pos, pos + 2)
    )
    return when(trigrams.isNull(), 0).otherwise(size(array_distinct(flatten(covered))))


def _sorted_common_words(common_words: Sequence[str]) -> Column:
    max_bytes = max(len(word.encode()) for word in common_words)
    candidates = F.filter("words", lambda word: octet_length(word) <= max_bytes)
    lowercased = transform(candidates, lambda word: lower(word))
    return sort_array(F.filter(lowercased, lambda word: word.isin(*common_words)))


def _run_lengths() -> Column:
    """Return a map from each word in the sorted array `common` to its count."""
    return expr("""transform(
            array(array_compact(transform(common, (word, i) ->
                IF(word <=> get(common, i + 1), NULL, i)))),
            ends -> map_from_entries(transform(ends, (last, i) ->
                struct(common[last], last - coalesce(get(ends, i - 1), -1))))
        )[0]""")


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0), lambda acc, count: acc + count)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(
            weights, lambda weight: when(total > 0, weight / total).otherwise(0.0)
        )

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )
