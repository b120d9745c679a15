"""Per-task steps of passage deduplication: anchor selection and bucket-pointer suffix sorting.

A *window* is ``length`` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash
of its q-grams, so identical windows have the same anchor regardless of position.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from epitally.llm.arrays import (
    chain_hashes,
    concat_ranges,
    row_slices,
    run_start_mask,
    run_offsets,
)

GRAM_BYTES = 8

_MAX_RUN_WINDOWS = 128
_HASH_BATCH_SIZE = 1 << 15
_REFINE_BATCH_SIZE = 1 << 14
_ANCHOR_CACHE_SIZE = 1 << 21


class Runs(NamedTuple):
    """Runs of consecutive windows with the same row and anchor. ``starts`` are row-relative."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


class AnchorCounter:
    """Counts anchors in a fixed-size hash table. An evicted anchor's count resets to zero."""

    def __init__(self) -> None:
        self._table = np.zeros(
            _ANCHOR_CACHE_SIZE, [("anchor", np.int64), ("count", np.uint8)]
        )

    def count_earlier(self, anchors: np.ndarray) -> np.ndarray:
        """Return a lower bound on each anchor's prior occurrences in this and earlier calls."""
        order = np.argsort(anchors)
        slots = anchors % _ANCHOR_CACHE_SIZE
        entries = self._table[slots]
        prior_counts = np.where(
            entries["anchor"] == anchors, entries["count"], 0
        ).astype(np.int64)
        prior_counts[order] += concat_ranges(0, np.diff(run_offsets(anchors[order])))
        entries["anchor"], entries["count"] = anchors, np.minimum(prior_counts + 1, 255)
        self._table[slots[order]] = entries[order]
        return prior_counts


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int, q: int) -> Runs:
    """Group each row's windows into runs by anchor, assigning every window to exactly one run.

    Periodic text can produce duplicate windows within a run. Such runs are split, so an anchor with
    a single run is guaranteed to have only unique windows.
    """
    run_batches = [np.empty((4, 0), np.int64)]
    for begin in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        grams = _grams(data[begin : begin + _HASH_BATCH_SIZE + length - 1])
        hashes = _sliding_reduce(
            chain_hashes(grams, grams), GRAM_BYTES, q, chain_hashes
        ).view(np.int64)
        anchors = _sliding_reduce(hashes, 1, length - q + 1, np.minimum)
        is_start = run_start_mask(anchors)
        start_row, end_row = np.searchsorted(offsets, [begin, begin + len(anchors)])
        is_start[offsets[start_row:end_row] - begin] = True
        repeated_idx = (
            np.flatnonzero((hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start[1:])
            + 1
        )
        is_start[
            repeated_idx[
                run_start_mask(np.searchsorted(np.flatnonzero(is_start), repeated_idx))
            ]
        ] = True
        starts = begin + np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.append(starts[1:], begin + len(anchors))
        ends = np.minimum(ends, offsets[rows + 1] - length + 1)
        runs = np.stack(
            [rows, starts - offsets[rows], ends - starts, anchors[is_start]]
        )
        run_batches.append(runs[:, ends > starts])
    return _split_long_runs(Runs(*np.hstack(run_batches)))


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the bucket-pointer refinement of Schürmann and Stoye, "An Incomplex Algorithm for Fast
    Suffix Array Construction" (2007). Suffixes are bucketed by their first q-gram, and each has a
    pointer to its bucket. A bucket with a common prefix of ``offset`` bytes is sorted by the
    pointers ``offset`` bytes ahead. Pointers are updated in place, a few buckets at a time, so that
    later sorts benefit from the updates. Singleton buckets need no further refinement.
    """
    grams = _grams(np.append(data, np.zeros(GRAM_BYTES - 1, np.uint8)))
    suffix_array = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the given suffix array slots by key and return those that are still tied."""
        order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffix_array[slots[order]]
        is_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(slots * is_start) + 1
        return slots[~(is_start & np.append(is_start[1:], True))]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if offset >= depth or len(slots) == 0:
            return
        bucket_offsets = run_offsets(pointers[suffix_array[slots]])
        tied = []
        for batch in row_slices(bucket_offsets, _REFINE_BATCH_SIZE):
            batch_slots = slots[
                bucket_offsets[batch.start] : bucket_offsets[batch.stop]
            ]
            suffixes = suffix_array[batch_slots]
            tied.append(
                split_buckets(
                    batch_slots, pointers[suffixes] << 32 | pointers[suffixes + offset]
                )
            )
        refine_buckets(np.concatenate(tied), 2 * offset)

    refine_buckets(split_buckets(np.arange(len(data)), grams), GRAM_BYTES)
    return suffix_array


def first_occurrence_mask(
    data: np.ndarray, starts: np.ndarray, corpus_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` with no duplicate at an earlier corpus position.

    Identical windows are adjacent in the suffix array, so only neighbours are compared bytewise.
    """
    window_idx = np.full(len(data), -1)
    window_idx[starts] = np.arange(len(starts))
    window_idx = window_idx[build_suffix_array(data, length)]
    window_idx = window_idx[window_idx >= 0]
    windows = sliding_window_view(data, length)[starts[window_idx]]
    is_start = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    min_positions = np.minimum.reduceat(
        corpus_positions[window_idx], np.flatnonzero(is_start)
    )
    is_first = np.empty(len(starts), bool)
    is_first[window_idx] = (
        corpus_positions[window_idx] == min_positions[np.cumsum(is_start) - 1]
    )
    return is_first


def _grams(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves sort order."""
    return np.ndarray(len(data) - GRAM_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _split_long_runs(runs: Runs) -> Runs:
    """Split runs longer than ``_MAX_RUN_WINDOWS``, which periodic text can produce."""
    n_parts = -(-runs.n_windows // _MAX_RUN_WINDOWS)
    rows, starts, n_windows, anchors = (np.repeat(column, n_parts) for column in runs)
    offsets = concat_ranges(0, n_parts) * _MAX_RUN_WINDOWS
    return Runs(
        rows,
        starts + offsets,
        np.minimum(n_windows - offsets, _MAX_RUN_WINDOWS),
        anchors,
    )
