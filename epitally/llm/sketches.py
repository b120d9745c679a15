"""Shingle sets, bottom-k sketches, and near-duplicate detection within a single task.

A set is a sorted array of 64-bit shingle hashes, so its sketch is simply its first k values.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import run_start_mask, run_offsets
from epitally.llm.words import hash_ngrams, hash_words


@dataclass(frozen=True)
class Similarity:
    """Detects near duplicates: texts whose word shingles reach ``percent`` Jaccard similarity.

    The sketch filter rejects a pair only if its estimate is more than ``margin`` standard
    deviations below the threshold. With the defaults, the false negative rate is under one in a
    million for pairs exactly at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    margin: float = 5.5

    @property
    def least_overlap(self) -> int:
        """The minimum number of hashes a full sketch shares with the sketch of a near duplicate."""
        return max(1, math.ceil(self._least_shared(self.sketch_size, unsampled=1.0)))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of the ASCII-lowercased text.

        A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = hash_words(text.lower())
        hashes = hash_ngrams(words, min(self.shingle_words, len(words)))
        hashes = np.sort(hashes.view(np.int64))
        return hashes[run_start_mask(hashes)]

    def merge_groups(
        self, shingle_sets: Sequence[np.ndarray], group_ids: np.ndarray
    ) -> np.ndarray:
        """Merge groups connected by near duplicates and return each set's smallest reachable id.

        Only candidate pairs that are not already connected are compared exactly.
        """
        group_ids = group_ids.copy()
        is_candidate = np.triu(self.likely_pairs(shingle_sets), 1)
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (group_ids != group_ids[i])):
                min_id, max_id = sorted((group_ids[i], group_ids[j]))
                if min_id != max_id and self.are_near_copies(
                    shingle_sets[i], shingle_sets[j]
                ):
                    group_ids[group_ids == max_id] = min_id
        return group_ids

    def likely_pairs(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a pairwise mask of near-duplicate candidates, based on set sizes and sketches.

        Two sketches contain every hash of their sets up to the smaller of their last values. Those
        hashes form a sketch of the union, and the fraction in both estimates Jaccard similarity.
        """
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        sketches = [hashes[: self.sketch_size] for hashes in shingle_sets]
        cutoffs = np.array([sketch[-1] for sketch in sketches])
        cutoffs[sizes <= self.sketch_size] = np.iinfo(np.int64).max
        n_within_cutoff = np.array(
            [np.searchsorted(sketch, cutoffs, "right") for sketch in sketches]
        )
        shared = _overlaps(sketches)
        sampled = n_within_cutoff + n_within_cutoff.T - shared
        max_union_size = (sizes + sizes[:, None]) / (1 + self.percent / 100)
        # Count one extra hash as unsampled: the normal approximation is poor when almost none are.
        unsampled = np.clip(1 - (sampled - 1) / max_union_size, 0, 1)
        size_ok = 100 * sizes >= self.percent * sizes[:, None]
        return (
            size_ok
            & size_ok.T
            & (shared > 0)
            & (shared >= self._least_shared(sampled, unsampled))
        )

    def are_near_copies(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full sets meets the threshold."""
        shared = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * shared >= self.percent * (len(left) + len(right) - shared)

    def _least_shared(
        self, sampled: np.ndarray | int, unsampled: np.ndarray | float
    ) -> np.ndarray:
        threshold = self.percent / 100
        return threshold * sampled - self.margin * np.sqrt(
            sampled * threshold * (1 - threshold) * unsampled
        )


def _overlaps(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """Count the hashes shared by each pair of sketches, using an inverted index."""
    hashes = np.concatenate(sketches)
    sketch_ids = np.repeat(
        np.arange(len(sketches)), [len(sketch) for sketch in sketches]
    )
    order = np.argsort(hashes)
    lengths = np.diff(run_offsets(hashes[order]))
    postings = sketch_ids[order][np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    incidence = np.zeros((len(lengths), len(sketches)), np.float32)
    incidence[np.repeat(np.arange(len(lengths)), lengths), postings] = 1
    return incidence.T @ incidence
