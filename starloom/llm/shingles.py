"""Build shingle sets for a corpus and flag near-duplicate candidates by shingle overlap."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from starloom.llm.corpus import get_shuffle_partitions, text_bytes
from starloom.llm.fingerprints import (
    Words,
    iter_chunks,
    sizes_to_offsets,
    mark_run_starts,
)
from starloom.operators.joins import broadcast_if_small

# Approximate bytes of text whose shingles a task holds in memory, on both sides of the shuffle.
BUCKET_TEXT_BYTES = 8 << 20

_PACKED_SCHEMA = "bucket int, owners binary, values binary"
_SETS_SCHEMA = """doc_id long, text_key long, size long, set_key binary,
    may_link boolean, shingles array<long>"""


def text_key() -> Column:
    """Return a hash of the full text."""
    return xxhash64(text_bytes())


def build_shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each document's shingle set `size`, set digest (`set_key`) and `may_link` flag.

    A document can match a different text only if at least `percent` percent of its shingles occur
    in other texts. `shingles` is populated only for these candidates, as ascending fingerprints.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        text_bytes().alias("text"),
    )
    # Sampling twice the unshared fraction needed to rule out a text prunes nearly all originals.
    unshared_counts = count_unshared_shingles(
        texts, words, share=min(1, 2 * (101 - percent) / 100)
    )
    texts_with_counts = texts.join(
        broadcast_if_small(unshared_counts), "text_key", "left"
    )
    return texts_with_counts.fillna(0, "lone").mapInArrow(
        partial(_build_set_batches, words, percent), _SETS_SCHEMA
    )


def count_unshared_shingles(texts: DataFrame, words: int, share: float) -> DataFrame:
    """Return a lower bound (`lone`) on the number of shingles unique to each `text_key`.

    Only shingles in a fraction `share` of the fingerprint range are counted, across all texts. They
    are packed for the shuffle and truncated to 32 bits within their bucket. Hash collisions and
    out-of-range shingles only lower the bound, so they can add work but never cause a missed match.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = partitions * (
        int(total_bytes * share) // (partitions * BUCKET_TEXT_BYTES) + 1
    )
    partition_fn = partial(_partition_shingles, words, share, buckets)
    packed = texts.select("text_key", "text").mapInArrow(partition_fn, _PACKED_SCHEMA)
    by_shingle = packed.repartitionById(partitions, "bucket").groupBy("bucket")
    counts = by_shingle.applyInArrow(
        lambda table: _count_unshared_in_bucket(table, buckets), _PACKED_SCHEMA
    )
    by_text = counts.repartitionById(partitions, "bucket").groupBy("bucket")
    return by_text.applyInArrow(
        lambda table: _sum_unshared_counts(table), "text_key long, lone long"
    )


def _hash_shingles(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    chunk_ngrams = [
        Words.of(chunk["text"].to_pylist()).distinct_ngrams(words)
        for chunk in iter_chunks([batch])
    ]
    shingles, sizes = zip(*chunk_ngrams)
    return np.concatenate(shingles), np.concatenate(sizes)


def _partition_shingles(
    words: int, share: float, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, BUCKET_TEXT_BYTES):
        shingles, sizes = _hash_shingles(batch, words)
        in_range = np.flatnonzero(shingles >> 56 < 256 * share - 128)
        shingles = shingles[in_range]
        owners = np.repeat(batch["text_key"], sizes)[in_range]
        keep_mask = _limit_owners_per_shingle(shingles, owners)
        yield _pack(
            (shingles[keep_mask] >> 32) % buckets,
            owners[keep_mask],
            shingles[keep_mask],
        )


def _limit_owners_per_shingle(shingles: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return a mask keeping up to two owners per shingle to limit skew; two prove it is shared."""
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    owners = owners[order]
    owner_changes = np.flatnonzero(mark_run_starts(owners) & ~is_run_start)
    keep_mask = np.zeros(len(shingles), bool)
    keep_mask[order[is_run_start]] = True
    keep_mask[order[owner_changes[mark_run_starts(shingles[order[owner_changes]])]]] = (
        True
    )
    return keep_mask


def _count_unshared_in_bucket(table: pa.Table, buckets: int) -> pa.Table:
    owners, keys = _unpack(table)
    entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    is_run_start = mark_run_starts(entries >> 32)
    owners = owners[entries & 0xFFFFFFFF]
    is_unshared = np.ones(is_run_start.sum(), bool)
    is_unshared[
        np.cumsum(is_run_start)[mark_run_starts(owners) & ~is_run_start] - 1
    ] = False
    text_keys, counts = np.unique(owners[is_run_start][is_unshared], return_counts=True)
    return pa.table(_pack(text_keys % buckets, text_keys, counts))


def _sum_unshared_counts(table: pa.Table) -> pa.Table:
    counts = pa.table(_unpack(table), ["text_key", "lone"]).group_by(
        "text_key", use_threads=False
    )
    return counts.aggregate([("lone", "sum")]).rename_columns({"lone_sum": "lone"})


def _pack(
    bucket_ids: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack the owners and the low 32 bits of the values into one row per bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))

    def to_binary_array(column: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(column)) * column.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    columns = {
        "owners": to_binary_array(owners),
        "values": to_binary_array(values.astype(np.int32)),
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32)} | columns
    )


def _unpack(table: pa.Table) -> list[np.ndarray]:
    dtypes = {"owners": np.int64, "values": np.int32}
    return [
        np.frombuffer(b"".join(table[name].to_pylist()), dtypes[name])
        for name in dtypes
    ]


def _build_set_batches(
    words: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        shingles, sizes = _hash_shingles(batch, words)
        may_link = (sizes > 0) & (
            100 * (sizes - batch["lone"].to_numpy()) >= percent * sizes
        )
        shingle_sets = (
            shingles[start:end]
            for start, end in pairwise(sizes_to_offsets(sizes).tolist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "size": sizes,
                "set_key": [
                    hashlib.sha256(shingle_set).digest()[:16]
                    for shingle_set in shingle_sets
                ],
                "may_link": may_link,
                "shingles": pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes * may_link).astype(np.int32),
                    shingles[np.repeat(may_link, sizes)],
                ),
            }
        )
