"""An exact Jaccard self-join on word shingles, filtered under several global token orders.

Two sets that are similar enough share a token of their prefixes under any one order of all tokens,
and so under each of several (Rong et al., "Efficient and Scalable Processing of String Similarity
Join", 2013). Prefixes in the order of rising frequency are joined to get candidates. Those must
also meet in their prefixes by rising and by falling fingerprint before their overlap is counted.

Shingles are compared by 64-bit fingerprints. Three things keep the work near linear:

- A text with too many shingles that no other text has cannot link, and is never indexed.
- Equal sets are one node, however many copies there are.
- To find groups, each node is first tried against one central neighbour, which settles a crowd
  of near copies in one comparison each. The pairs that are still apart follow in growing slices,
  and a node that has joined a group meets no more of its members.

One token, set, hub or group may have most of the rows, so every join on those is salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from starloom.llm.corpus import row_key, workspace
from starloom.llm.shingles import build_shingle_sets, text_key
from starloom.operators.components import find_connected_components
from starloom.operators.joins import broadcast_if_small, join_with_nulls
from starloom.operators.rows import first_per_key
from starloom.operators.skew import HotKeys
from starloom.storage.scratch import Scratch, checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# A pair that carries its sets costs as much as this many narrow rows.
_PAIR_WEIGHT = 64
# Ranks the rows of a group; the first one stands for it.
_CANONICAL_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, text_key, serial)"


@dataclass(frozen=True)
class _PrefixIndex:
    """`rows` are the documents, `classes` their distinct sets, and `nodes` those that may link.

    `postings` has the tokens of each node's prefix by rising frequency. `rest` counts the tokens
    from there on, which bounds the overlap of two sets that have no earlier token in common.
    """

    rows: DataFrame
    classes: DataFrame
    nodes: DataFrame
    postings: DataFrame
    hot_tokens: HotKeys
    percent: int


def find_similarity_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """For each row `doc_id`, `n_shingles`, `component_id`, `is_first` and `text_key`.

    Documents link if their shingle sets have a Jaccard similarity of at least `percent`. A group
    is what links connect, `component_id` is its smallest id, and one row of it `is_first`.

    A text with fewer than `words` words is one shingle. A null or blank text has none and is a
    group of its own. Every row is a document: repeated rows link, rows that only share an id don't,
    and a null id comes last in its group. Other columns are ignored; an empty table gives no rows.
    """
    with workspace(docs.sparkSession) as scratch:
        index = _build_index(docs, words, percent, scratch)
        classes = _cluster_classes(index, scratch)
        heads = scratch.table(
            classes.groupBy("group").agg(F.min("senior").alias("head"), _count())
        )
        headed = _join_summary(classes, heads, "group", spread_by="node")
        labels = scratch.table(headed.select("set_key", "head", "count"))
        return checkpoint(
            _join_summary(index.rows, labels, "set_key", spread_by="serial").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "head.doc_id AS component_id",
                "serial = head.serial AS is_first",
                "text_key",
            )
        )


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Every link between different sets, and which document stands for each set.

    Links are (`left_id`, `right_id`, `similarity`) and members (`doc_id`, `class_id`). Odd rows
    count as in `similarity_groups`. A crowd of n near copies has about n * n / 2 links, so ask for
    groups where the links themselves are not needed.
    """
    with workspace(docs.sparkSession) as scratch:
        index = _build_index(docs, words, percent, scratch)
        postings = index.postings.withColumn("group", col("node"))
        partners = _filter_short_prefixes(postings, percent)
        links = _verified(
            index, _find_cross_group_pairs(index, postings, partners, scratch)
        )
        for side in ("left", "right"):
            names = index.classes.selectExpr(
                f"node AS {side}", f"senior.doc_id AS {side}_name"
            )
            links = links.join(names, side)
        ids = "array_sort(array(left_name, right_name))"
        links = links.selectExpr(
            f"{ids}[0] AS left_id", f"{ids}[1] AS right_id", "similarity"
        )
        names = index.classes.selectExpr(
            "set_key", "senior.doc_id AS class_id", "count"
        )
        members = _join_summary(index.rows, names, "set_key", spread_by="serial")
        return checkpoint(links), checkpoint(members.select("doc_id", "class_id"))


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """The first row of each group of `similarity_groups`, with all its columns."""
    key = ["doc_id", "text_key"]
    verdicts = (
        find_similarity_groups(docs, words, percent)
        .groupBy(*key)
        .agg(
            bool_or("is_first").alias("one_stays"),
            bool_and("is_first").alias("all_stay"),
        )
    )
    thinned = checkpoint(verdicts.filter("NOT all_stay"))
    rows = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        row_key(docs).alias("lot"),
        struct("*").alias("row"),
    )
    kept = join_with_nulls(rows, broadcast_if_small(thinned.select(*key)), key, "anti")
    if not (repeated := thinned.filter("one_stays").select(*key)).isEmpty():
        alike = join_with_nulls(rows, broadcast_if_small(repeated), key, "semi")
        kept = kept.union(first_per_key(alike, key, ["lot"]))
    return kept.select("row.*")


def _build_index(
    docs: DataFrame, words: int, percent: int, scratch: Scratch
) -> _PrefixIndex:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("A shingle needs a word, and percent must be from 1 to 100")
    rows = scratch.table(
        build_shingle_sets(docs, words, percent).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    rows = rows.withColumn(
        "set_key", expr("IF(size > 0, set_key, binary(string(serial)))")
    )
    classes = scratch.table(
        rows.groupBy("set_key")
        .agg(F.min(expr(_CANONICAL_ORDER)), bool_or("may_link"), _count())
        .toDF("set_key", "senior", "may_link", "count")
        .withColumn("node", col("senior.serial"))
    )
    nodes = (
        rows.filter("may_link")
        .selectExpr("serial AS node", "size", "shingles")
        .join(
            broadcast_if_small(classes.filter("may_link").select("node")),
            "node",
            "semi",
        )
    )

    # A token of one node alone is first in the order and meets nothing, so it needs no posting.
    tokens = nodes.selectExpr("node", "size", "explode(shingles) AS token")
    frequencies = scratch.table(tokens.groupBy("token").count().filter("count > 1"))
    node = Window.partitionBy("node").orderBy(desc("count"), desc("token"))
    whole_node = node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        HotKeys.from_counts(frequencies, ["token"])
        .join(tokens, frequencies, ["node"])
        .select(
            "token",
            "node",
            "size",
            row_number().over(node).cast("long").alias("rest"),
            F.sum("count").over(whole_node).alias("popularity"),
        )
    )
    postings = scratch.table(ranked.filter(f"100 * rest >= {percent} * size"))
    return _PrefixIndex(
        rows, classes, nodes, postings, HotKeys.of(postings, ["token"]), percent
    )


def _count() -> Column:
    return count("*").alias("count")


def _join_summary(
    rows: DataFrame, summary: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join rows with a stored table that has one row for each `key`, with their `count`."""
    return HotKeys.from_counts(summary, [key]).join(
        rows, summary.drop("count"), [spread_by]
    )


def _cluster_classes(index: _PrefixIndex, scratch: Scratch) -> DataFrame:
    """The classes with their `group`.

    The slices divide all nodes among them, so every candidate pair is either verified or already
    connected when its turn comes. Unless many pairs are open, there is just one slice.
    """
    moved = _find_roots(_verified(index, _find_hub_pairs(index, scratch))).toDF(
        "node", "group"
    )
    done = 0.0
    lot = pmod(xxhash64("its_node"), 2**40) / 2**40
    while done < 1:
        postings = _with_groups(index.postings, moved)
        partners = _filter_short_prefixes(postings, index.percent)
        low = done
        done = max(8 * done, done + _estimate_sample_fraction(partners))
        in_slice = partners.filter((lot >= low) & (lot < done))
        links = _verified(
            index, _find_cross_group_pairs(index, postings, in_slice, scratch)
        )
        moved = _merge_groups(moved, _find_roots(links))
    return _with_groups(index.classes, moved)


def _find_hub_pairs(index: _PrefixIndex, scratch: Scratch) -> DataFrame:
    """Pair each node with the most central one that shares a prefix token with it.

    A node is central if its tokens are frequent, as those of the original of many copies are.
    """
    centrality = expr("popularity / size + xxhash64(node) / 1e24")
    hubs = index.postings.groupBy("token").agg(
        max_by("node", centrality), F.max(centrality)
    )
    hubs = scratch.table(hubs.toDF("token", "hub", "centrality"))
    offered = index.hot_tokens.join(index.postings, hubs, ["node"])
    best = offered.groupBy("node").agg(max_by("hub", "centrality"))
    pairs = best.toDF("left", "right").filter("left <> right")
    return pairs.selectExpr("*", "left AS left_group", "right AS right_group")


def _can_meet_threshold(rest: str, other_size: str, percent: int) -> str:
    """Whether an overlap of `rest` would link a set of `size` with one of `other_size`."""
    return f"{100 + percent} * {rest} >= {percent} * (size + {other_size})"


def _filter_short_prefixes(postings: DataFrame, percent: int) -> DataFrame:
    """The postings at which a node can first meet a linked one that is at least as large."""
    return postings.filter(_can_meet_threshold("rest", "size", percent)).selectExpr(
        "token",
        "group AS its_group",
        "node AS its_node",
        "size AS its_size",
        "rest AS its_rest",
    )


def _estimate_sample_fraction(partners: DataFrame) -> float:
    """The share of the partners that yields about as many open pairs as they have postings."""
    tokens = (
        partners.groupBy("token", "its_group")
        .count()
        .groupBy("token")
        .agg(
            expr("power(sum(count), 2) - sum(power(count, 2)) AS pairs"),
            F.sum("count").alias("postings"),
        )
    )
    return tokens.selectExpr("nvl(try_divide(sum(postings), sum(pairs)), 1)").first()[0]


def _find_cross_group_pairs(
    index: _PrefixIndex, postings: DataFrame, partners: DataFrame, scratch: Scratch
) -> DataFrame:
    """All pairs of a node and a partner of another group that meet early enough for a link.

    A posting is first held against one summary per other group at its token, so the members of a
    group never meet each other, and meet an outsider only if some of them could link with it.
    """
    summaries = scratch.table(
        partners.groupBy("token", "its_group").agg(
            F.min("its_size").alias("its_size"),
            F.max("its_rest").alias("its_rest"),
            _count(),
        )
    )
    in_reach = _can_meet_threshold("least(rest, its_rest)", "its_size", index.percent)
    may_link = f"its_size <= size AND {in_reach}"
    probes = scratch.table(
        index.hot_tokens.join(postings, summaries, ["node"])
        .filter(f"group <> its_group AND {may_link}")
        .select("token", "its_group", "group", "node", "size", "rest")
    )
    crowds = HotKeys.from_counts(summaries, ["token", "its_group"])
    met = crowds.join(partners, probes, ["its_node"]).filter(may_link)
    return met.selectExpr(
        "least(node, its_node) AS left",
        "greatest(node, its_node) AS right",
        "least(group, its_group) AS left_group",
        "greatest(group, its_group) AS right_group",
    ).distinct()


def _verified(index: _PrefixIndex, pairs: DataFrame) -> DataFrame:
    """The pairs that pass the prefix filters of the other orders, and then the exact count."""
    pairs = with_sets = checkpoint(pairs)
    for side in ("left", "right"):
        sets = index.nodes.selectExpr(f"node AS {side}", f"shingles AS {side}_set")
        needed = sets.join(
            broadcast_if_small(pairs.select(side).distinct()), side, "semi"
        )
        hubs = HotKeys.of(pairs, [side], _PAIR_WEIGHT)
        with_sets = hubs.join(with_sets, needed.hint("merge"), ["left", "right"])

    def prefix(side: str, falling: bool) -> str:
        length = f"int(size({side}_set) * {100 - index.percent}L DIV 100) + 1"
        return f"slice({side}_set, {f'-({length})' if falling else 1}, {length})"

    filters = " AND ".join(
        f"arrays_overlap({prefix('left', falling)}, {prefix('right', falling)})"
        for falling in (False, True)
    )
    # As a generated column, the overlap is counted once however often it is mentioned.
    counted = with_sets.selectExpr(
        *pairs.columns,
        "bigint(size(left_set)) + size(right_set) AS sizes",
        f"explode(array(IF({filters}, size(array_intersect(left_set, right_set)), 0L))) AS overlap",
    )
    links = counted.filter(f"100 * overlap >= {index.percent} * (sizes - overlap)")
    return checkpoint(
        links.selectExpr(*pairs.columns, "overlap / (sizes - overlap) AS similarity")
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """The `root` of every `group` that links connect with a lesser one."""
    ends = links.selectExpr(
        "explode(array(left_group, right_group)) AS group", "right_group"
    )
    return find_connected_components(ends, "group", "right_group")


def _merge_groups(moved: DataFrame, roots: DataFrame) -> DataFrame:
    """Each `node` that is in the `group` of another, once groups have joined their `roots`."""
    followers = HotKeys.of(moved, ["group"]).join(moved, roots, ["node"], "left")
    return checkpoint(
        followers.selectExpr("node", "coalesce(root, group) AS group").union(roots)
    )


def _with_groups(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """Add the `group` of each row's node, which is the node itself unless it has `moved`."""
    joined = rows.join(broadcast_if_small(moved), "node", "left")
    return joined.withColumn("group", coalesce("group", "node"))
