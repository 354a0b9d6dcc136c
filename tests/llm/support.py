"""Synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "row",
    "id",
    "start",
    "score",
    "shard",
    "slot",
    "words",
    "serial",
    "spans",
    "count",
    "lot",
    "label",
    "left",
    "text_key",
    "row_key",
    "kept",
    "index",
    "rank",
    "length",
    "wanted",
)
_FUNCTION_WORDS = "the the the of of and to a in is that it for was on with".split()
_SYLLABLES = "ba ken dor mi sul ter ven ga lo pri nes tu".split()


def generate_prose(seed: object, num_words: int) -> str:
    """Generate deterministic sentences that mix pseudo-words with English function words."""
    rng = random.Random(str(seed))

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word
        separator = {11: ". ", 23: ".\n"}.get(position % 24, " ")
        return (word if position % 12 else word.capitalize()) + separator

    return "".join(map(generate_word, range(num_words))).rstrip()


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, duplicate rows and IDs, and blank, non-ASCII and very long texts."""
    return [
        (9001, None, None, None, None),
        (9002, "", "en", "web", 0),
        (9003, " \t\r\n\x0b\x0c", "en", None, 6),
        (9004, "one", None, "web", 3),
        (9005, "ONE", "en", "web", 3),
        (
            9006,
            "Élan élan K İ no break line 日本語 🙂\x00nul \\ it's",
            "fr",
            "wiki",
            None,
        ),
        *[(9007, generate_prose("twice", 70), "en", "web", 1)] * 2,
        (9007, generate_prose("same id", 70), "en", "web", 1),
        (None, generate_prose("no id", 60), "en", "books", 2),
        (None, generate_prose("twice", 70), "en", "books", 2),
        (-5, generate_prose("negative", 55), "en", "books", -1),
        (9008, generate_prose("long", 40_000), "en", "books", 2**40),
        (9009, "x" * 70_000, "en", "web", 70_000),
        (9010, "ab ü " * 9_000, "de", "web", 45_000),
    ]


def make_document_rows(texts: Iterable[str], source: str = "web") -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [
        (doc_id, text, "en", source, len(text)) for doc_id, text in enumerate(texts)
    ]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
