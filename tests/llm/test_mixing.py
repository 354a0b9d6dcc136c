"""Test source mixing targets against iterative redistribution, and check schedule balance."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from starloom.llm.mixing import MixConfig, plan_mix
from tests.llm.support import (
    to_multiset,
    make_df,
    make_document_rows,
    make_edge_case_documents,
)

RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2, block_words=16)


def corpus() -> list[tuple]:
    sources = ["hot", "hot", "hot", "Zeta", "alpha", "émigré", None, "hot", "beta"]
    rows = [(n, "w " * (n % 23), "en", sources[n % 9], 0) for n in range(700)]
    return rows + make_edge_case_documents()[:-3] + [(800, "", "en", "empty", 0)]


def expected_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle(RECIPE.weights)))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped := [
                name for name in weights if scale * weights[name] > 2 * sizes[name]
            ]
        ):
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(make_df(spark, corpus()), RECIPE)


def test_sources_meet_targets_without_exceeding_max_epochs(mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in corpus():
        sizes[source] += len((text or "").encode().split())
    targets = expected_redistributed_targets(sizes)
    usage = mix.usage().collect()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in corpus())
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        assert row.taken >= row.size or row.target < row.source_size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


def test_blocks_are_full_and_every_prefix_tracks_target_proportions(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.words for previous in slots[piece.slot])
        assert piece.first_word + piece.words <= piece.size
        slots[piece.slot].append(piece)
    block_counts = Counter(pieces[0].source for pieces in slots.values())
    seen = Counter()
    for count, pieces in enumerate(slots.values(), start=1):
        (source,) = {piece.source for piece in pieces}
        seen[source] += 1
        assert (
            sum(piece.words for piece in pieces) == 16
            or seen[source] == block_counts[source]
        )
        assert all(
            abs(seen[name] - count * block_counts[name] / len(slots)) < 4
            for name in block_counts
        )


def test_skewed_source_is_salted_above_broadcast_threshold(spark, mix, salted_keys):
    assert to_multiset(
        plan_mix(make_df(spark, corpus()), RECIPE).usage()
    ) == to_multiset(mix.usage())
    assert salted_keys


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    repartitioned_mix = plan_mix(make_df(spark, corpus()[::-1]).repartition(5), RECIPE)
    assert to_multiset(repartitioned_mix.usage()) == to_multiset(mix.usage())


def test_whole_documents_appear_once_per_sampled_epoch(spark, mix):
    docs_df = make_df(spark, corpus())
    expected = Counter()
    for row in mix.usage().filter("size > 0").collect():
        expected[(row.doc_id,)] += (2 * row.taken + row.size) // (2 * row.size)
    mixed_df = mix.whole_documents(docs_df)
    assert to_multiset(mixed_df, "doc_id") == expected
    assert to_multiset(mixed_df).keys() <= to_multiset(docs_df).keys()


def test_named_weights_exclude_unlisted_sources_despite_unused_budget(spark):
    docs_df = make_df(
        spark,
        make_document_rows(["a b c"], "good") + make_document_rows(["d e f g"], "bad"),
    )
    usage_df = plan_mix(
        docs_df, MixConfig({"good": 1, "absent": 9}, budget=3, max_epochs=2)
    ).usage()
    assert to_multiset(usage_df, "source", "target", "taken") == {
        ("good", 6.0, 6): 1,
        ("bad", 0.0, 0): 1,
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_handles_empty_and_all_null_input(spark, rows):
    usage_df = plan_mix(make_df(spark, rows), RECIPE).usage()
    assert usage_df.collect() == [(None, 0, 0, 0.0, 0, None)] * len(rows)
