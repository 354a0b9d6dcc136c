"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

A piece of n bytes takes O(n log n) steps, so even a megabyte without whitespace is safe to encode.
Encoding and decoding run in a single pass over the rows, without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.corpus import text_or_empty
from starloom.llm.fingerprints import iter_chunks

# Pre-tokenization pattern: splits text into pieces that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16, the version tiktoken uses for split patterns.
NEWER_UNICODE_CHARS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    r"\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
MAX_VOCABULARY = 1 << 20
# Each task caches the ids of up to this many short pieces, using about 70 MB.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32
# Minimum number of uncached, equal-length pieces for which vectorized merging is faster.
MIN_MERGE_BATCH_SIZE = 24
# Approximate size of a text chunk whose uncached pieces are merged together.
MERGE_BATCH_BYTES = 1 << 20

# A single range check excludes Latin and Cyrillic before the long character class is tried.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{NEWER_UNICODE_CHARS}])")
_NONCHARACTER = "\uffff"
_POSITION_BITS = 32
_NO_PAIR = MAX_VOCABULARY << _POSITION_BITS
_ROUND_TRIP_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "n_tokens": "int64",
        "ids_sha256": "string",
        "decoded_sha256": "string",
    }
)


def split_text(text: str, splitter: regex.Pattern) -> list[str]:
    """Split text into pieces, treating `NEWER_UNICODE_CHARS` as neither letters nor digits."""
    masked, num_masked = (
        _NEWER_UNICODE_PATTERN.subn(_NONCHARACTER, text)
        if not text.isascii()
        else (text, 0)
    )
    if not num_masked:
        return splitter.findall(text, concurrent=False)
    return [text[match.start() : match.end()] for match in splitter.finditer(masked)]


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    Leaf i of the tree holds (rank, i), packed into one integer, for the pair whose left token
    starts at byte i. Inner nodes hold the minimum of their children, so the root is the next merge.
    A merge updates three leaves: those of its left token, its right token and the previous token.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        right_start = next_pos[start]
        rank = (
            ranks.get(piece[start : next_pos[right_start]])
            if right_start < size
            else None
        )
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | start

    def update(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    tree = [_NO_PAIR] * size + [get_pair_key(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while size and tree[1] != _NO_PAIR:
        start = tree[1] & ((1 << _POSITION_BITS) - 1)
        right_start = next_pos[start]
        next_pos[start] = next_pos[right_start]
        prev_pos[next_pos[start]] = start
        update(right_start, _NO_PAIR)
        update(start, get_pair_key(start))
        if start:
            update(prev_pos[start], get_pair_key(prev_pos[start]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class BatchMerger:
    """Vectorized `merge_piece` that stores each piece's segment tree as a row of one array."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (
                ranks[token[:split_pos]] << _POSITION_BITS | ranks[token[split_pos:]],
                rank,
            )
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        sentinel = (np.iinfo(np.int64).max, MAX_VOCABULARY)
        self._pairs, self._ranks = np.array([*sorted(merges), sentinel]).T.copy()

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _POSITION_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], MAX_VOCABULARY
        )

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode equal-length pieces as packed ids. No piece may be empty or already a token."""
        count, size = len(pieces), len(pieces[0])
        # MAX_VOCABULARY is never a valid id, so it marks merged positions and the end of a piece.
        ids = np.full((count, size + 1), MAX_VOCABULARY)
        ids[:, :size] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, size)
        ]
        next_pos = np.tile(np.arange(1, size + 2), (count, 1))
        prev_pos = next_pos - 2
        tree = np.zeros((count, 2 * size), np.int64)
        tree[:, size:] = self._rank_of(
            ids[:, :-1], ids[:, 1:]
        ) << _POSITION_BITS | np.arange(size)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def update(rows: np.ndarray, starts: np.ndarray) -> None:
            nodes = size + starts
            ranks = self._rank_of(ids[rows, starts], ids[rows, next_pos[rows, starts]])
            tree[rows, nodes] = ranks << _POSITION_BITS | starts
            for _ in range(size.bit_length()):
                nodes = np.maximum(nodes >> 1, 1)
                tree[rows, nodes] = np.minimum(
                    tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1]
                )

        while len(rows := np.flatnonzero(tree[:, 1] < _NO_PAIR)):
            merged_ids, starts = np.divmod(tree[rows, 1], 1 << _POSITION_BITS)
            right_starts = next_pos[rows, starts]
            next_pos[rows, starts] = next_pos[rows, right_starts]
            prev_pos[rows, next_pos[rows, starts]] = starts
            ids[rows, starts], ids[rows, right_starts] = merged_ids, MAX_VOCABULARY
            update(rows, right_starts)
            update(rows, starts)
            update(rows[starts > 0], prev_pos[rows, starts][starts > 0])

        token_mask = ids != MAX_VOCABULARY
        packed = ids[token_mask].astype("<u4").tobytes()
        ends = 4 * np.cumsum(token_mask.sum(axis=1))
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]


class _Codec(dict):
    """Per-task encoder and decoder that lazily caches the packed ids of text pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self._ranks = ranks
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self._ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    @cached_property
    def _merger(self) -> BatchMerger:
        return BatchMerger(self._ranks)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Warm the cache by batch-merging short uncached pieces. The rest are merged on demand."""
        uncached = (
            candidate
            for candidate in set(pieces)
            if candidate not in self and len(candidate) <= MAX_CACHED_PIECE_LENGTH
        )
        pieces_by_size = defaultdict(dict)
        for piece in islice(uncached, MAX_CACHED_PIECES // 2):
            if (data := piece.encode()) and data not in self._ranks:
                pieces_by_size[len(data)][piece] = data
        if len(self) + sum(map(len, pieces_by_size.values())) > MAX_CACHED_PIECES:
            self.clear()
        for bucket in pieces_by_size.values():
            if len(bucket) >= MIN_MERGE_BATCH_SIZE:
                self.update(zip(bucket, self._merger.merge(list(bucket.values()))))

    def encode(self, texts: Iterable[str], splitter: regex.Pattern) -> list[bytes]:
        pieces_per_text = [split_text(text, splitter) for text in texts]
        self._learn(chain.from_iterable(pieces_per_text))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in pieces_per_text]

    def decode(self, packed: bytes | None) -> bytes | None:
        if not packed:
            return b""
        if len(packed) % 4 or (ids := np.frombuffer(packed, "<u4")).max() >= len(
            self._tokens
        ):
            return None
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            return None
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


@dataclass(frozen=True)
class Tokenizer:
    """Column functions that encode and decode text with a BPE vocabulary.

    Ids are packed as little-endian unsigned 32-bit integers, matching the training file format.
    Rows are processed independently, so duplicate rows, null ids and other columns have no effect,
    and empty input gives empty output. Special token strings are treated as ordinary text.
    """

    ranks: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a vocabulary from a driver-local file with a base64 token and its rank per line."""
        with open(path, "rb") as file:
            content = file.read()
        lines = (line.split() for line in content.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        if max(len(ranks) - 1, *ranks.values()) >= MAX_VOCABULARY:
            raise ValueError(f"{path} has more than {MAX_VOCABULARY} ids")
        return cls(spark.sparkContext.broadcast(ranks), pattern)

    def encode(self, text: Column) -> Column:
        """Encode text of any length as packed ids. Null or empty text produces no ids."""

        @arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            codec = _Codec(self.ranks.value)
            splitter = regex.compile(self.pattern)
            chunks = iter_chunks(
                [pa.record_batch({"text": texts.fill_null("")})], MERGE_BATCH_BYTES
            )
            encoded = (
                codec.encode(chunk["text"].to_pylist(), splitter) for chunk in chunks
            )
            return pa.array(list(chain.from_iterable(encoded)), pa.binary())

        return encode_texts(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode packed ids to bytes. Null input yields empty bytes; an unknown id yields null."""

        @arrow_udf("binary")
        def decode_ids(rows: pa.Array) -> pa.Array:
            codec = _Codec(self.ranks.value)
            return pa.array(
                [codec.decode(packed.as_py()) for packed in rows], pa.binary()
            )

        return decode_ids(ids)

    def round_trip(self, docs_df: DataFrame, keep_ids: bool = False) -> DataFrame:
        """Encode each document and decode the resulting ids in a single pass.

        Returns `doc_id`, `n_tokens`, `ids_sha256` and `decoded_sha256` for each row, plus the
        packed `ids` if `keep_ids` is set.
        """
        schema = (
            _ROUND_TRIP_SCHEMA.append(pa.field("ids", pa.binary()))
            if keep_ids
            else _ROUND_TRIP_SCHEMA
        )

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _Codec(self.ranks.value)
            splitter = regex.compile(self.pattern)
            for batch in iter_chunks(batches, MERGE_BATCH_BYTES):
                rows = []
                encoded = codec.encode(batch["text"].to_pylist(), splitter)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                    hashes = [
                        hashlib.sha256(data).hexdigest()
                        for data in (ids, codec.decode(ids))
                    ]
                    rows.append((doc_id, len(ids) // 4, *hashes, ids)[: len(schema)])
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )

        texts_df = docs_df.select(
            "doc_id", make_valid_utf8(text_or_empty()).alias("text")
        )
        return texts_df.mapInArrow(compute_digests, from_arrow_schema(schema))
