"""Quality scoring with boosted trees trained on document-level text statistics."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from epitally.llm.arrays import iter_bytes, run_offsets
from epitally.llm.boosting import BoostingParams, Forest, fit_forest
from epitally.llm.frames import bounded_sample, scratch_tables, with_struct_fields
from epitally.llm.words import count_repeated_words, hash_ngrams, hash_words

# Byte classes whose frequencies are used as features, in ``TextStatistics`` field order.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"#*$%&|<>",
    b"()[]{}=+/\\_@^~`",
    bytes(range(0x80, 0x100)),
)
_KIND_OF_BYTE = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_KINDS], float
)


class TextStatistics(NamedTuple):
    """Model features for one text. None depend on specific words, so they are language-agnostic."""

    lower_case_share: float
    upper_case_share: float
    digit_share: float
    white_space_share: float
    full_stop_share: float
    comma_share: float
    exclamation_share: float
    symbol_share: float
    code_share: float
    non_ascii_share: float
    byte_entropy: float
    log_words: float
    bytes_per_word: float
    distinct_word_share: float
    vocabulary_growth: float
    top_word_share: float
    top_pair_share: float
    repeated_triple_share: float
    repeated_passage_share: float
    log_words_per_line: float
    distinct_line_share: float
    sentence_line_share: float


def text_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 text. All values are 0 for an empty text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = hash_words(text)
    word_counts = np.diff(run_offsets(np.sort(words)))
    bigram_counts = np.diff(run_offsets(np.sort(hash_ngrams(words, 2))))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return TextStatistics(
        *_KIND_OF_BYTE @ byte_freqs,
        byte_entropy=-nonzero_freqs @ np.log2(nonzero_freqs),
        log_words=np.log1p(len(words)),
        bytes_per_word=len(text) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        vocabulary_growth=np.log1p(len(word_counts)) / np.log1p(n_words),
        top_word_share=word_counts.max(initial=0) / n_words,
        top_pair_share=bigram_counts.max(initial=0) / n_words,
        repeated_triple_share=count_repeated_words(words, 3) / n_words,
        repeated_passage_share=count_repeated_words(words, 8) / n_words,
        log_words_per_line=np.log1p(len(words) / n_lines),
        distinct_line_share=len(set(lines)) / n_lines,
        sentence_line_share=sum(line[-1] in b'.?"' for line in lines) / n_lines,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on a sample of at most ``max_rows`` documents whose ``label_col`` is 0 or 1.

    The tables are joined on ``doc_id``. Null ids and other label values are ignored. Duplicate rows
    count once, and a document with both labels counts for both classes. Sampling and feature
    extraction run in Spark, so at most ``max_rows`` feature vectors are collected to the driver.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics_matrix(texts)), pa.list_(pa.float64()))

    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).alias("label")
    )
    with scratch_tables(docs.sparkSession, "quality-sample") as store:
        valid_labels = store(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(bounded_sample(valid_labels, max_rows))
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        training_data = store(
            texts.select("label", extract_features("text").alias("statistics"))
        )
        sample = bounded_sample(training_data, max_rows).toArrow()
    features = sample["statistics"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(sample), len(TextStatistics._fields))
    return fit_forest(features, sample["label"].to_numpy().astype(float), boosting)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a quality ``score`` for the full ``text``, and ``predicted`` (1 if ``score`` >= 0.5).

    Null text is scored as empty. A model trained on no rows always returns 0.5. All rows are kept,
    including duplicates, and existing columns with these names are replaced. No shuffle is needed.
    """

    @arrow_udf("score double, predicted int")
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.probabilities(_statistics_matrix(texts))
        predicted = (scores >= 0.5).astype(np.int32)
        return pa.StructArray.from_arrays([scores, predicted], ["score", "predicted"])

    return with_struct_fields(docs, predict("text"))


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    row_dtype = np.dtype((float, len(TextStatistics._fields)))
    return np.fromiter(map(text_statistics, iter_bytes(texts)), row_dtype, len(texts))
