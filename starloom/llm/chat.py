"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.chat_template import ChatTemplate
from starloom.llm.corpus import text_or_empty
from starloom.operators.joins import broadcast_if_small, join_with_nulls
from starloom.operators.running import with_running_totals
from starloom.storage.scratch import checkpoint

# Larger conversations are split into parts of about this size and formatted by multiple tasks.
PART_BYTES = 4 << 20

_TURN_OVERHEAD = 64
_ROWS_PER_BATCH = 256
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings to escape in message content.

    `turn_patterns` is only needed to parse formatted output. Each pattern, keyed by role, matches
    one turn and captures its text. The pattern keyed by None captures the role first.
    """

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)
    turn_patterns: Mapping[str | None, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        self.compile()

    def compile(self) -> ChatTemplate:
        """Compile the template to closures, raising TemplateError if it is invalid."""
        return ChatTemplate(self.template, self.constants)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string.

        A trailing partial control string is also escaped, since subsequent text could complete it.
        """
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse the escaping applied by `escape`."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def read_turns(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into (role, text) turns."""
        for match in self._any_turn.finditer(formatted_text):
            role = list(self.turn_patterns)[int(match.lastgroup.removeprefix("turn"))]
            captures = [
                self.unescape(group) for group in match.groups() if group is not None
            ]
            yield captures[-2] if role is None else role, captures[-1]

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = [r"\\"]
        for first, rest in (
            (control[0], control[1:]) for control in self.control_strings
        ):
            prefixes = "|".join(re.escape(rest[:length]) for length in range(len(rest)))
            patterns.append(
                rf"{re.escape(first)}(?={re.escape(rest)}|(?:{prefixes})\Z)"
            )
        return re.compile("|".join(patterns))

    @cached_property
    def _any_turn(self) -> re.Pattern:
        if not self.turn_patterns:
            raise ValueError("This format has no turn_patterns to read its output with")
        patterns = (
            f"(?P<turn{n}>{pattern})"
            for n, pattern in enumerate(self.turn_patterns.values())
        )
        return re.compile("|".join(patterns), re.DOTALL)


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos }}
        {%- for message in messages %}
            {%- if message.role == 'user' %}
                {{- '[INST] ' + message.text + ' [/INST]' }}
            {%- elif message.role == 'assistant' %}
                {{- '[REPLY] ' }}{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
            {%- else %}
                {{- '[ROLE]' + message.role + '[/ROLE] ' + message.text + eos }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY] {% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
    turn_patterns={
        "user": r"\[INST\] (.*?) \[/INST\]",
        "assistant": r"\[REPLY\] (.*?)</s>",
        None: r"\[ROLE\](.*?)\[/ROLE\] (.*?)</s>",
    },
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training `text` with `loss_spans`.

    Spans are code point offsets. Each conversation yields one row with `is_whole` set, unless it
    exceeds `part_bytes`: then it is split at turn boundaries into rows to read in `first_turn` order.

    A null text or role is treated as empty, null turns sort last, and rows with a null ID form one
    conversation. Ties on turn number are broken by role and text, and duplicate rows are kept.
    Other columns are ignored, and empty input produces no rows.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(F.sum(_turn_bytes()).alias("size"))
    oversized_df = broadcast_if_small(
        sizes_df.where(col("size") > part_bytes).select("conv_id")
    )
    unsplit_df = join_with_nulls(
        normalized_df, oversized_df, ["conv_id"], "anti"
    ).selectExpr("*", "0L AS part", "0L AS index", "bigint(NULL) AS length")
    formatted_df = _render_turns(unsplit_df, chat_format).withColumn(
        "is_whole", lit(True)
    )
    if oversized_df.isEmpty():
        return formatted_df
    split_df = _assign_parts(
        join_with_nulls(normalized_df, oversized_df, ["conv_id"], "semi"), part_bytes
    )
    return formatted_df.union(
        _render_turns(split_df, chat_format).withColumn("is_whole", lit(False))
    )


def compute_conversation_digests(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> DataFrame:
    """Parse the formatted text and compute per-conversation digests, to audit a format.

    `turns_sha256` covers role, newline, text, newline for every turn. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. Unsplit conversations need no shuffle. Hashing is
    sequential, so all parts of a split conversation stream through a single task in order.
    """
    parts_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    ordered_df = formatted_df.where("is_whole").union(
        parts_df.sortWithinPartitions("conv_id", "first_turn")
    )
    return ordered_df.mapInArrow(
        partial(_digest_batches, chat_format), from_arrow_schema(_DIGESTS_SCHEMA)
    )


def _turn_bytes() -> Column:
    return octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's `part`, its `index` in the conversation, and the conversation `length`."""
    # The unique ID breaks ties, so even a long run of identical turns can be split.
    with_ids_df = checkpoint(
        turns_df.withColumn("serial", monotonically_increasing_id())
    )
    increments = {"bytes": _turn_bytes(), "number": lit(1)}
    return with_running_totals(
        with_ids_df, ["conv_id"], [*_TURN_ORDER, "serial"], increments
    ).selectExpr(
        *turns_df.columns,
        f"bytes DIV {part_bytes:d} AS part",
        "number - 1 AS index",
        "number_overall AS length",
    )


def _render_turns(turns_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        F.min("index").alias("first_turn"),
        F.max("length").alias("length"),
        sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"),
    )
    parts_df = parts_df.select(
        "conv_id", "first_turn", "length", "turns.role", "turns.text"
    )
    return parts_df.mapInArrow(
        partial(_render_batches, chat_format), from_arrow_schema(_PARTS_SCHEMA)
    )


def _render_batches(
    chat_format: ChatFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    template = chat_format.compile()
    escape = chat_format.escape

    def render_part(part: dict) -> tuple:
        turns = [
            (escape(role), escape(text))
            for role, text in zip(part["role"], part["text"])
        ]
        text, spans = template.render(turns, part["first_turn"], part["length"])
        return part["conv_id"], part["first_turn"], text, spans

    for batch in batches:
        yield from _rows_to_batches(
            map(render_part, _batches_to_rows([batch])), _PARTS_SCHEMA
        )


def _digest_batches(
    chat_format: ChatFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in chat_format.read_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = chat_format.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(_batches_to_rows(batches), itemgetter("conv_id"))
    return _rows_to_batches(
        (compute_digest(*conversation) for conversation in conversations),
        _DIGESTS_SCHEMA,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))
