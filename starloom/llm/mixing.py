"""Mix data sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal
word count. The van der Corput sequence, mapped through the sources' cumulative shares, assigns a
source to each slot of the mix, and a source's n-th slot holds its n-th block. As a result, both the
full mix and every contiguous range of it match the target weights to within a few blocks.

Sources are processed as DataFrame rows: there may be millions, and one may hold most documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from starloom.operators.joins import broadcast_if_small, join_with_nulls, join_lookups
from starloom.operators.running import with_running_totals
from starloom.storage.scratch import checkpoint

# Bin size used to turn the range join between points and sources into an equi-join.
_CELL = 1 << 14
_ROW_ID_COLUMNS = ("doc_id", "row_key", "serial")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping by source name, where unlisted sources get 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    `budget` times the corpus word count. No source is read more than `max_epochs` times; any
    shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget < 0:
            raise ValueError(
                "A recipe needs weights, and they and its budget can't be negative"
            )
        if self.max_epochs < 1 or self.block_words < 1:
            raise ValueError("max_epochs and block_words must be at least 1")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sizes` has one row per input row, and `targets` one per source. `pieces` is the mix itself and
    should be read in `slot`, `offset` order. Each of its rows is a segment of one document in one
    `epoch`, starting at `first_word` and spanning `words` words.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        sampled_words = self.pieces.groupBy("serial").agg(F.sum("words").alias("taken"))
        rows = _with_targets(self.sizes, self.targets).join(
            sampled_words, "serial", "left"
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs` unchanged, once per epoch in which they are sampled.

        A document truncated by its source's target is included if at least half of it is sampled.
        """
        doc_epochs = (
            self.pieces.groupBy(*_ROW_ID_COLUMNS, "epoch", "size")
            .agg(F.sum("words").alias("words"))
            .filter("2 * words >= size")
        )
        join_keys = ["doc_id", "row_key"]
        counts = (
            doc_epochs.selectExpr(*join_keys, "1 AS wanted", "0 AS held")
            .union(self.sizes.selectExpr(*join_keys, "0", "1"))
            .groupBy(*join_keys)
            .agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held"))
        )
        counts = checkpoint(counts.filter("wanted > 0"))
        rows = docs.select(
            "doc_id", row_key(docs).alias("row_key"), struct("*").alias("row")
        )
        sampled = join_with_nulls(
            rows, broadcast_if_small(counts.filter("held = 1")), join_keys
        )
        # Exact duplicate rows share one count, so deduplicate them to apply it only once.
        if not (duplicates := counts.filter("held > 1")).isEmpty():
            sampled = sampled.union(
                join_with_nulls(
                    rows, broadcast_if_small(duplicates), join_keys
                ).dropDuplicates(join_keys)
            )
        return sampled.select("row", explode(sequence(lit(1), "wanted"))).select(
            "row.*"
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix in which each source contributes its target, rounded to whole words.

    The plan depends on the rows and the seed, not on row order or partitioning. A null source is
    treated as a separate source. Null and empty texts have size 0 and are never sampled. Rows with
    a null or duplicate id, and duplicate rows, each count as a document. Other columns only break
    ties, and empty input returns an empty mix.
    """
    sizes = checkpoint(
        docs.select(
            "doc_id",
            row_key(docs).alias("row_key"),
            monotonically_increasing_id().alias("serial"),
            "source",
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    targets = checkpoint(compute_source_targets(sizes, config))
    blocks = _build_blocks(
        _with_targets(sizes, targets.select("source", "quota")), config
    )
    slots = schedule_blocks(
        targets.selectExpr("source", f"ceil(quota / {config.block_words}) AS blocks")
    )
    return MixPlan(sizes, targets, join_with_nulls(blocks, slots, ["source", "block"]))


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, `target` and `quota` (the target in whole words).

    Uses water-filling: each target is min(cap, level * weight), at the level that exhausts the
    budget. Sources reach their caps in order of cap / weight. Assuming that all sources before a
    given one are capped yields a lower bound on the level, and the largest bound is exact.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _with_weights(sources, config.weights)
    with_caps = checkpoint(
        weighted.withColumn("cap", col("source_size") * config.max_epochs)
    )
    budget = config.budget * (with_caps.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_totals(
        with_caps.filter("weight > 0"),
        [],
        [col("cap") / col("weight"), "source"],
        {"caps": col("cap"), "weights": col("weight")},
    )
    lower_bound = (budget - expr("caps - cap")) / expr(
        "weights_overall - weights + weight"
    )
    level = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(col("cap").cast("double"), col("weight") * level)
    return with_caps.select(
        "source",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def schedule_blocks(block_counts: DataFrame) -> DataFrame:
    """Assign a slot to each of a source's `blocks`, returning `slot`, `source` and `block`.

    The first 2^m van der Corput points are all the multiples of 2^-m. A source whose range of the
    unit interval is `blocks` such steps long therefore gets exactly that many slots. Points beyond
    the last range are unassigned, so slot numbers have gaps.
    """
    source_ranges = checkpoint(
        with_running_totals(
            block_counts.filter("blocks > 0"), [], ["source"], {"high": col("blocks")}
        )
    )
    total_blocks = source_ranges.agg(F.max("high")).first()[0] or 0
    binned_ranges = source_ranges.selectExpr(
        "source",
        "high - blocks AS low",
        "high",
        f"explode(sequence((high - blocks) DIV {_CELL}, (high - 1) DIV {_CELL})) AS cell",
    )
    bits = max(total_blocks - 1, 1).bit_length()
    points = block_counts.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), _reverse_bits(col("id"), bits).alias("point")
    )
    slots = (
        points.withColumn("cell", expr(f"point DIV {_CELL}"))
        .join(broadcast_if_small(binned_ranges), "cell")
        .filter("low <= point AND point < high")
        .select("slot", "source")
    )
    ranked = with_running_totals(slots, ["source"], ["slot"], {"place": lit(1)})
    return ranked.selectExpr("slot", "source", "place - 1 AS block")


def _reverse_bits(number: Column, bits: int) -> Column:
    """Reverse the bits of `number`, giving its van der Corput point scaled by 2^bits."""
    return conv(reverse(lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_totals(
        sources, [], [col("source").asc_nulls_last()], {"place": lit(1)}
    )
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def _with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    lookups = {"key": targets.select("*", join_key).drop("source")}
    return join_lookups(
        sizes.select("*", join_key), lookups, spread_by=["serial"]
    ).drop("key")


def _build_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents into the segments that fill each source's blocks, up to its quota."""
    block_size = config.block_words
    doc_epochs = (
        sizes.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .withColumn("lot", xxhash64(lit(config.seed), "epoch", "doc_id", "size"))
    )
    with_offsets = with_running_totals(
        doc_epochs, ["source"], ["epoch", "lot", *_ROW_ID_COLUMNS], {"end": col("size")}
    )
    spans = with_offsets.filter("end - size < quota").selectExpr(
        *_ROW_ID_COLUMNS,
        "source",
        "size",
        "epoch",
        "end - size AS low",
        "least(end, quota) AS high",
    )
    segments = spans.selectExpr(
        "*",
        f"explode(sequence(low DIV {block_size}, (high - 1) DIV {block_size})) AS block",
    ).withColumn("start", greatest("low", col("block") * block_size))
    return segments.selectExpr(
        "* EXCEPT (low, high, start)",
        f"start % {block_size} AS offset",
        "start - low AS first_word",
        f"least(high, (block + 1) * {block_size}) - start AS words",
    )
