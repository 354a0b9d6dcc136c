"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

An interleave maps each row of the merged BWT to its source shard and row (Holt and McMillan,
"Merging of multi-string BWTs with applications", 2014). It is initially correct for the first
symbol of every suffix and is refined iteratively; here each pass doubles the depth instead of
adding one symbol. Row order within a shard is preserved, so suffixes are never re-sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starloom.llm.fingerprints import sizes_to_offsets, mark_run_starts

# Sampling interval of the inverse suffix array, in text positions.
SAMPLE_STEP = 32
# Symbols are byte values plus 1, with 0 as the sentinel; seven 9-bit symbols fit in an int64.
_PACKED_SYMBOLS = 7


@dataclass(frozen=True)
class ShardBWT:
    """The BWT (last column) of a padded text and its sampled inverse suffix array.

    The first sample is the row of the full text, whose preceding symbol is the sentinel.
    """

    last: bytes
    samples: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> ShardBWT:
        """Build the BWT of `text`, padded with zeros and a sentinel to a `SAMPLE_STEP` multiple."""
        codes = np.frombuffer(
            text + bytes(SAMPLE_STEP - len(text) % SAMPLE_STEP), np.uint8
        )
        suffix_array, ranks = _build_suffix_array(codes)
        return cls(
            codes[suffix_array - 1].tobytes(), ranks[::SAMPLE_STEP].astype(np.int32)
        )

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first symbol and the row of its next suffix (inverse LF mapping)."""
        symbols = np.frombuffer(self.last, np.uint8).astype(np.uint16) + 1
        symbols[self.samples[0]] = 0
        next_rows = np.argsort(symbols, kind="stable")
        return symbols[next_rows], next_rows


@dataclass(frozen=True)
class MergedBWT:
    """The merged row order of several BWTs, indexed as if the shards were concatenated.

    `positions` holds the start offset of each row's suffix. `common` is the LCP array: the length
    of each suffix's longest common prefix with the previous one, capped at the merge depth.
    """

    interleave: np.ndarray
    positions: np.ndarray
    common: np.ndarray

    def repeated_intervals(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of repeated substrings of `length` and their group IDs."""
        matches_previous = self.common >= length
        is_repeated = matches_previous | np.append(matches_previous[1:], False)
        return self.positions[is_repeated], np.cumsum(~matches_previous[is_repeated])


def merge(shards: Sequence[ShardBWT], depth: int) -> MergedBWT:
    """Merge shard BWTs, ordering rows by at least the first `depth` symbols of each suffix."""
    offsets = sizes_to_offsets([len(shard.last) for shard in shards])
    first_symbols, shard_next_rows = zip(*(shard.steps() for shard in shards))
    next_rows = np.concatenate(
        [rows + offset for rows, offset in zip(shard_next_rows, offsets)]
    )

    # Rows share a block if their suffixes match to the current depth; `jump` advances that far.
    blocks = np.concatenate(first_symbols).astype(np.int32)
    jump = next_rows
    levels = []
    for _ in range(depth.bit_length()):
        levels.append((blocks, jump.astype(np.int32)))
        keys = blocks.astype(np.int64) << 32 | blocks[jump]
        # Keys are already sorted within each shard, so the stable sort only merges these runs.
        interleave = np.argsort(keys, kind="stable")
        blocks = np.empty_like(blocks)
        blocks[interleave] = np.cumsum(
            mark_run_starts(keys[interleave]), dtype=np.int32
        )
        jump = jump[jump]

    samples = np.concatenate(
        [shard.samples + offset for shard, offset in zip(shards, offsets)]
    )
    lcp = np.minimum(_compute_lcp_array(interleave, levels), depth)
    return MergedBWT(
        interleave, _recover_positions(next_rows, samples)[interleave], lcp
    )


def _compute_lcp_array(
    interleave: np.ndarray, levels: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP lengths of adjacent rows from each pass's blocks, one bit per pass."""
    previous = interleave[:-1].copy()
    current = interleave[1:].copy()
    lcp = np.zeros(len(interleave), np.int32)
    for level, (blocks, jump) in reversed(list(enumerate(levels))):
        matches = np.flatnonzero(blocks[previous] == blocks[current])
        lcp[matches + 1] += 1 << level
        previous[matches], current[matches] = (
            jump[previous[matches]],
            jump[current[matches]],
        )
    return lcp


def _recover_positions(next_rows: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Recover every row's text position by stepping forward from all samples at once."""
    positions = np.empty(len(next_rows), np.int64)
    sample_positions = np.arange(0, len(next_rows), SAMPLE_STEP)
    for step in range(SAMPLE_STEP):
        positions[samples] = sample_positions + step
        samples = next_rows[samples]
    return positions


def _build_suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array and its inverse by prefix doubling. The last byte is the sentinel."""
    size = len(codes)
    symbols = np.append(
        codes[:-1].astype(np.int64) + 1, np.zeros(_PACKED_SYMBOLS, np.int64)
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_PACKED_SYMBOLS):
        keys = keys << 9 | symbols[shift : shift + size]

    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    depth = _PACKED_SYMBOLS
    while len(tied_rows):
        order = np.argsort(keys)
        suffix_array[tied_rows] = tied_suffixes = suffix_array[tied_rows][order]
        is_run_start = mark_run_starts(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied_rows = tied_rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + depth]
        depth *= 2
    return suffix_array, ranks
