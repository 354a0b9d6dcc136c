"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input directory.
The first and last stages run Python lazily, when their output is written, so they leave the small
Arrow batch size set on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import jaccard, mixing, quality_classifier, repeats
from starloom.llm.corpus import ARROW_BATCH_SETTING, read_table
from starloom.llm.queries import MIX_CONFIG, load_tokenizer, train_quality_model
from starloom.storage.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`."""
    spark.conf.set(*ARROW_BATCH_SETTING)
    return quality_classifier.filter_by_score(docs, train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix."""
    return mixing.plan_mix(docs, MIX_CONFIG).whole_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token `ids`, with hashes of the ids and the decoded text."""
    spark.conf.set(*ARROW_BATCH_SETTING)
    return load_tokenizer(spark).round_trip(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", remove_repeats),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    does not recompute earlier stages. A checkpoint is deleted once the next one is complete, and
    the final one is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_scratch = Scratch(spark)
    for _, stage in STAGES:
        output_scratch = Scratch(spark)
        with input_scratch:
            docs = output_scratch.table(stage(spark, docs, sf_dir))
        input_scratch = output_scratch
    return docs
