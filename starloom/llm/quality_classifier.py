"""Score text quality with an additive model over a few document-level features.

The model is trained on a bounded sample of labelled documents. Scoring takes a single pass with no
shuffle and uses only the document text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from starloom.llm.additive_model import AdditiveModel, BoostingConfig, fit
from starloom.llm.corpus import text_bytes
from starloom.llm.fingerprints import Words, iter_chunks
from starloom.llm.quality_rules import COMMON_WORDS

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3

BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@/",
}
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "log_line_words",
    "function_words",
    "distinct_words",
    "distinct_trigrams",
    "distinct_lines",
)

_CLASS_OF_BYTE = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)]
)
_FUNCTION_WORDS = pa.array(Words.of([" ".join(COMMON_WORDS).encode()]).hashes)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on at most `max_training_rows` documents to predict the binary `labels.quality`.

    Labels are joined on `doc_id`, and the documents with the lowest id hashes are sampled so that
    training is deterministic. Null ids, null labels and labels with no matching document are
    skipped; multiple labels for one id are averaged. With no labels, every text scores 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg((col("quality") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            sample_key.alias("lot"),
            "label",
            _features_column(col("text")).alias("features"),
        )
        # Deduplicate, then reapply the limit in case many texts share an id.
        .distinct()
        .orderBy("lot", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist())).reshape(
        -1, len(FEATURES)
    )
    return fit(features, examples["label"].to_numpy(), boosting_config)


def score(model: AdditiveModel) -> Column:
    """Return the predicted probability that the `text` column is of good quality.

    Texts are never truncated, and null text is treated as empty. Rows are scored independently,
    so identical texts get the same score regardless of other columns.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return score_texts(text_bytes())


def filter_by_score(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. Empty input returns no rows."""
    return docs.filter(score(model) >= min_score)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per UTF-8 text."""
    batch = pa.record_batch({"text": texts})
    matrices = [
        _compute_features(chunk["text"].to_pylist()) for chunk in iter_chunks([batch])
    ]
    return np.concatenate([np.empty((0, len(FEATURES))), *matrices])


def _features_column(text: Column) -> Column:
    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in extract_features(texts)], pa.binary())

    return encode_features(text)


def _compute_features(texts: Sequence[bytes]) -> np.ndarray:
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(byte_counts.sum(1, keepdims=True), 1)
    words = Words.of(texts)
    n_words = np.maximum(words.counts, 1)
    lines_per_text = [list(filter(None, text.split(b"\n"))) for text in texts]
    n_lines = np.maximum([len(lines) for lines in lines_per_text], 1)
    is_function_word = pc.is_in(words.hashes, _FUNCTION_WORDS).to_numpy(
        zero_copy_only=False
    )
    return np.column_stack(
        [
            byte_counts @ _CLASS_OF_BYTE / n_bytes,
            (byte_counts / n_bytes * np.log2(n_bytes / np.maximum(byte_counts, 1))).sum(
                1
            ),
            np.log1p(words.counts),
            np.log1p(words.totals(words.lengths) / n_words),
            np.log1p(words.counts / n_lines),
            words.totals(is_function_word) / n_words,
            words.distinct_ngrams(1)[1] / n_words,
            words.distinct_ngrams(3)[1] / np.maximum(words.counts - 2, 1),
            [len(set(lines)) for lines in lines_per_text] / n_lines,
        ]
    )
