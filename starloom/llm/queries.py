"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from starloom.llm import (
    jaccard,
    licences,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
)
from starloom.llm.additive_model import AdditiveModel
from starloom.llm.bpe import Tokenizer
from starloom.llm.corpus import read_table

QUERY_SAMPLE_INTERVAL = 50
SHARDS = 16
# Selects the 20% of documents that are held out from training.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 <=> 0"
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the production tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(spark, os.path.join(tokenizer_dir, VOCABULARY_FILE))


def train_quality_model(spark: SparkSession, sf_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    return quality_classifier.train(read_table(spark, sf_dir, "documents"), labels)


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    result = neighbours.find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0")
    )
    return result.rows.orderBy("query_id", "rank")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.find_similarity_groups(read_table(spark, sf_dir, "documents")).drop(
        "text_key"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    manifest = sharding.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licence markers and notices in each document."""
    return licences.scan_licences(read_table(spark, sf_dir, "documents"))


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return load_tokenizer(spark, tokenizer_dir).round_trip(
        read_table(spark, sf_dir, "documents")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and its predicted label."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality_classifier.score(train_quality_model(spark, sf_dir))
    scored = docs.select(
        "doc_id", expr(HOLDOUT_PREDICATE).alias("held_out"), score.alias("score")
    )
    return scored.selectExpr(
        "*", f"int(score >= {quality_classifier.MIN_SCORE}D) AS predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the length, repetition and language-profile rules."""
    return quality_rules.apply_rules(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document word usage for a mix of 150% of the corpus, capped at two epochs."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), MIX_CONFIG).usage()


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of 100+ bytes, and hash the deduplicated text."""
    marked = repeats.mark_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return marked.select(
        "row.doc_id",
        expr("coalesce(octet_length(row.text), 0L) AS n_bytes"),
        expr(
            "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(spans)) AS n_spans"),
        sha2(repeats.remove_spans(col("row.text"), col("spans")), 256).alias(
            "kept_sha256"
        ),
    )
