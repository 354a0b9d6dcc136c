"""64-bit fingerprints of words and n-grams, vectorized over batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk's working arrays fit in one core's CPU cache.
CHUNK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes of `text`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        chunk_starts = np.flatnonzero(mark_run_starts(end_offsets // chunk_bytes))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Fingerprint each non-empty byte span, given the data's `sliding_uint64` windows."""
    hashes = _mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    if len(long_spans := np.flatnonzero(lengths > 8)):
        block_counts = (lengths[long_spans] - 1) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        span_ids = np.repeat(long_spans, block_counts)
        byte_offsets = 8 * (
            np.arange(block_offsets[-1])
            - np.repeat(block_offsets[:-1], block_counts)
            + 1
        )
        blocks = (
            windows[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        block_hashes = _mix64(blocks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(block_hashes, block_offsets[:-1])
    return hashes + lengths.view(np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, split on ASCII whitespace with A-Z lowercased."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        data = b" ".join([b"", *texts, b""]).lower()
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        counts = np.diff(
            np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
        )
        return cls(hash_spans(sliding_uint64(data), starts, lengths), lengths, counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(self.counts)])

    def distinct_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-grams as sorted signed fingerprints, and per-text counts.

        A text with fewer than `n` words yields a single n-gram; a text with no words yields none.
        """
        text_ids = np.arange(len(self.counts))
        # Zero-pad after each text so that short texts still form a full n-gram.
        padded = np.zeros(len(self.hashes) + (n - 1) * (len(text_ids) + 1), np.uint64)
        positions = np.arange(len(self.hashes)) + (n - 1) * np.repeat(
            text_ids, self.counts
        )
        padded[positions] = self.hashes
        window_hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for shift in range(n):
            window_hashes = _mix64(
                window_hashes + padded[shift : shift + len(window_hashes)]
            )

        ngram_counts = np.where(self.counts > 0, np.maximum(self.counts - n + 1, 1), 0)
        offsets = sizes_to_offsets(ngram_counts)
        offset_deltas = sizes_to_offsets(self.counts + n - 1)[:-1] - offsets[:-1]
        ngrams = window_hashes[
            np.arange(offsets[-1]) + np.repeat(offset_deltas, ngram_counts)
        ].view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            ngrams[start:end].sort()
        is_first = mark_run_starts(ngrams)
        is_first[offsets[:-1][ngram_counts > 0]] = True
        return ngrams[is_first], np.diff(sizes_to_offsets(is_first)[offsets])


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
