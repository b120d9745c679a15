"""Multinomial naive Bayes over hashed character n-grams, counted in Spark and scored in NumPy."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.llm.arrays import iter_texts, run_start_mask, run_offsets

# Limit on labels times buckets. Caps the broadcast matrix at 128 MB regardless of corpus size.
MAX_MODEL_CELLS = 1 << 25

_BATCH_CHARS = 1 << 16
_SPACE = ord(" ")
# Whether each code point in the Basic Multilingual Plane is a letter or a mark. The last entry
# covers all supplementary planes.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(n))[0] in "LM" for n in range(0xFFFF)] + [True]
)


class SparseCounts(NamedTuple):
    """A passage-by-bucket count matrix in COO format, with each passage's input row and length."""

    passages: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class NgramHashing:
    """Hashes the n-grams of every passage of a text, lowercased with one space between words."""

    orders: tuple[int, ...] = (1, 2, 3)
    bits: int = 17
    passage_chars: int = 8192

    def count(self, texts: pa.Array) -> Iterator[SparseCounts]:
        """Yield the n-gram counts of all passages in batches of bounded size."""
        row_indices, passages, n_chars = [], [], 0
        for row_index, text in enumerate(iter_texts(texts)):
            for start in range(0, len(text), self.passage_chars):
                row_indices.append(row_index)
                passages.append(f" {text[start : start + self.passage_chars].lower()} ")
                n_chars += len(passages[-1])
                if n_chars >= _BATCH_CHARS or len(row_indices) == 1 << (32 - self.bits):
                    yield self._count_batch(row_indices, passages)
                    row_indices, passages, n_chars = [], [], 0
        if row_indices:
            yield self._count_batch(row_indices, passages)

    def _count_batch(self, row_indices: list[int], passages: list[str]) -> SparseCounts:
        sizes = np.array([len(passage) for passage in passages])
        passage_keys = np.repeat(
            np.arange(len(sizes), dtype=np.uint32) << self.bits, sizes
        )
        code_points = np.frombuffer("".join(passages).encode("utf-32-le"), np.uint32)
        in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
        keep_mask = in_word | run_start_mask(in_word) | run_start_mask(passage_keys)
        code_points = np.where(in_word, code_points, _SPACE)[keep_mask]
        passage_keys = passage_keys[keep_mask]

        cells = []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(max(self.orders)):
            hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
            if offset + 1 in self.orders:
                same_passage = passage_keys[: len(hashes)] == passage_keys[offset:]
                cells.append(
                    (passage_keys[offset:] | hashes >> (32 - self.bits))[same_passage]
                )
        cells = np.sort(np.concatenate(cells))
        runs = run_offsets(cells)
        cells = cells[runs[:-1]].astype(np.int64)
        buckets = cells & ((1 << self.bits) - 1)
        return SparseCounts(
            cells >> self.bits, buckets, np.diff(runs), np.array(row_indices), sizes
        )


@dataclass(frozen=True)
class NaiveBayes:
    """A trained model. ``log_probabilities`` is the broadcast label-by-bucket matrix."""

    labels: tuple[str, ...]
    hashing: NgramHashing
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def log_likelihoods(self, batch: SparseCounts) -> np.ndarray:
        """Multiply the sparse counts by the log probabilities to get a passage-by-label matrix."""
        scores = np.empty((len(batch.rows), len(self.labels)))
        for label_index, weights in enumerate(self.log_probabilities.value):
            terms = weights[batch.buckets] * batch.counts
            scores[:, label_index] = np.bincount(batch.passages, terms, len(batch.rows))
        return scores

    def posteriors(self, log_likelihoods: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each label for each row."""
        log_joint = log_likelihoods + self.log_priors
        unnormalized = np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True, initial=-np.inf)
        )
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def train_naive_bayes(
    training_df: DataFrame, label_col: str, hashing: NgramHashing
) -> NaiveBayes:
    """Train on the n-gram counts of all rows where ``text`` and ``label_col`` are non-null.

    Counts are pre-aggregated per partition, so frequent labels do not cause skew. If no rows
    qualify, the model has no labels. Raises ``ValueError`` if there are more labels than
    ``MAX_MODEL_CELLS`` allows.
    """
    examples = training_df.select(
        col(label_col).cast("string").alias("label"), "text"
    ).dropna()
    max_labels = MAX_MODEL_CELLS >> hashing.bits
    label_counts = dict(
        examples.groupBy("label").count().orderBy("label").take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"Over {max_labels} values of {label_col} need fewer than {hashing.bits} bits"
        )
    labels = tuple(label_counts)
    shape = (len(labels), 1 << hashing.bits)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_offsets = {
            label: index << hashing.bits for index, label in enumerate(labels)
        }
        totals = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            row_offsets = np.array(
                [label_offsets[label] for label in batch["label"].to_pylist()]
            )
            for sparse in hashing.count(batch["text"]):
                cells = row_offsets[sparse.rows][sparse.passages] + sparse.buckets
                np.add.at(totals, cells, sparse.counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    partial_counts = examples.mapInArrow(count_ngrams, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    priors = np.array(list(label_counts.values()), float)
    broadcast_matrix = training_df.sparkSession.sparkContext.broadcast(
        _log_probabilities(counts)
    )
    return NaiveBayes(labels, hashing, np.log(priors / priors.sum()), broadcast_matrix)


def _log_probabilities(counts: np.ndarray, smoothing: float = 0.1) -> np.ndarray:
    """Compute log probabilities with additive smoothing.

    Buckets not observed for any label stay at 0, as smoothing them would favour the rarest label.
    """
    observed = counts.any(axis=0)
    smoothed = counts[:, observed] + smoothing
    matrix = np.zeros(counts.shape, np.float32)
    matrix[:, observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return matrix
