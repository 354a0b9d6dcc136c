"""Test the pipeline end to end, and each query's schema and output on the sample tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, udf

import corpus_pipeline
from starloom.llm import definitions, queries
from starloom.llm.corpus import read_table
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    make_df,
    make_document_rows,
    make_edge_case_documents,
    generate_prose,
)
from tests.llm.test_quality import LABEL_SCHEMA, junk
from tests.support import assert_same_rows, get_sample_tables_dir, run_duckdb_query

REFERENCE_SQL = {
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_bytes: definitions.REPEATED_BYTES_SQL,
}
LEADING_COLUMNS = {
    queries.similar_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, "
    "shard int, slot bigint, grown_shard int",
    queries.licence_labels: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
    "last_word bigint, base_labels string, labels string, score double",
    queries.token_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, "
    "decoded_sha256 string",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
    queries.repeated_bytes: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
}


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_query_has_expected_schema_and_covers_all_inputs(spark, query):
    data_dir = get_sample_tables_dir("sf0.001")
    result_df = query(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    if "doc_id" in result_df.columns:
        assert to_multiset(result_df, "doc_id") == to_multiset(
            read_table(spark, data_dir, "documents"), "doc_id"
        )
    else:
        query_ids = to_multiset(
            read_table(spark, data_dir, "embeddings").filter("vec_id % 50 = 0"),
            "vec_id",
        )
        assert to_multiset(result_df, "query_id") == dict.fromkeys(query_ids, 5)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_tables_dir("sf0.01")
    assert_same_rows(
        query(spark, data_dir), run_duckdb_query(REFERENCE_SQL[query], data_dir)
    )


def test_quality_predictions_match_held_out_labels(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def write_corpus(spark, data_dir, rows, labels) -> str:
    make_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_prose(n, 100 + n) for n in range(60)]
    footer = generate_prose("footer", 30)
    duplicates = [clean[0], replace_random_words(clean[1], 0, 1)]
    with_footer = [
        f"{generate_prose('first', 120)} {footer}",
        f"{generate_prose('second', 120)}~ {footer}",
    ]
    rows = make_document_rows(
        [*clean, *duplicates, *with_footer, *map(junk, range(100, 140))]
    )
    labels = [(row[0], int(row[0] < 64)) for row in rows]
    data_dir = write_corpus(spark, tmp_path, rows + make_edge_case_documents(), labels)

    tokens_df = corpus_pipeline.run_pipeline(spark, data_dir)
    decoded_text = queries.load_tokenizer(spark).decode(col("ids")).cast("string")
    actual = to_multiset(
        tokens_df.filter("doc_id BETWEEN 0 AND 999").select("doc_id", decoded_text)
    )
    expected = {
        *enumerate(clean),
        (62, with_footer[0]),
        (63, f"{generate_prose('second', 120)}~"),
    }
    assert actual.keys() == expected
    assert Counter(actual.values()).keys() <= {1, 2} and actual.total() > len(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_stage_output_is_unchanged_by_task_retries(spark, name, stage):
    @udf("boolean")
    def fail_on_first_attempt(doc_id):
        if TaskContext.get().attemptNumber() == 0 and doc_id % 7 == 6:
            raise OSError("the executor is lost")
        return True

    docs_df = make_df(
        spark,
        make_document_rows(
            replace_random_words(generate_prose(n % 20, 150), n, n % 3)
            for n in range(60)
        ),
    )
    flaky_df = docs_df.filter(fail_on_first_attempt.asNondeterministic()("doc_id"))
    assert (
        to_multiset(stage(spark, flaky_df, ""))
        == to_multiset(stage(spark, docs_df, ""))
        != to_multiset(docs_df)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path, [], [])
        ).collect()
        == []
    )
