"""Extract a web page's article text with a conditional random field (CRF) over its leaf blocks."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from epitally.llm.arrays import (
    iter_texts,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    row_slices,
)
from epitally.llm.crf import LinearChainCRF, Sequences, fit_crf
from epitally.llm.frames import bounded_sample, scratch_tables, with_struct_fields
from epitally.llm.page_blocks import Block, block_features, leaf_blocks

N_FEATURES = 1 << 14

_PARSE_BATCH_SIZE = 1 << 20


def train_extractor(training_df: DataFrame, max_pages: int = 2000) -> LinearChainCRF:
    """Fit the CRF on a sample of at most ``max_pages`` rows of ``html`` and ``main_text``.

    The lines of ``main_text`` identify the article's blocks. Rows with a null in either column are
    dropped, and duplicate pages count once. Parsing and sampling run in Spark; only the sample's
    feature indices and labels are collected to the driver for fitting.
    """

    @arrow_udf("features array<array<int>>, labels array<int>")
    def featurize(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        hash_cache = _FeatureHashCache()
        features = []
        labels = []
        for page, main_text in zip(iter_texts(pages), iter_texts(main_texts)):
            blocks = leaf_blocks(page)
            features.append(
                pa.array(hash_cache.of_blocks(blocks), pa.list_(pa.int32()))
            )
            labels.append(_block_labels(blocks, main_text))
        offsets = lengths_to_offsets([len(page_labels) for page_labels in labels])
        columns = [
            pa.ListArray.from_arrays(offsets, pa.concat_arrays(features)),
            pa.array(labels, pa.list_(pa.int32())),
        ]
        return pa.StructArray.from_arrays(columns, ["features", "labels"])

    examples = training_df.select("html", "main_text").dropna()
    with scratch_tables(training_df.sparkSession, "labelled-pages") as store:
        features_df = store(
            examples.select(featurize("html", "main_text").alias("page"))
        )
        sample = bounded_sample(features_df.select("page.*"), max_pages).toArrow()
    page_features, labels = (column.combine_chunks() for column in sample.columns)
    sequences = _build_sequences(page_features.flatten(), list_offsets(page_features))
    return fit_crf(sequences, labels.flatten().to_numpy(), N_FEATURES)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add the article ``text`` from each full ``html`` page, one block per line, and ``n_chars``.

    The text is empty for pages that are null, empty or have no article, and for all pages if the
    model had no training data. All rows are preserved, including duplicates, and the two columns
    overwrite any with the same names. No shuffle is required.
    """

    def iter_articles(html: pa.Array) -> Iterator[str]:
        for rows in row_slices(flatten_bytes(html)[1], _PARSE_BATCH_SIZE):
            parsed_pages = list(map(leaf_blocks, iter_texts(html[rows])))
            hash_cache = _FeatureHashCache()
            features = [
                indices
                for blocks in parsed_pages
                for indices in hash_cache.of_blocks(blocks)
            ]
            offsets = lengths_to_offsets([len(blocks) for blocks in parsed_pages])
            labels = model.viterbi(
                _build_sequences(pa.array(features, pa.list_(pa.int32())), offsets)
            )
            for blocks, article_mask in zip(
                parsed_pages, np.split(labels, offsets[1:-1])
            ):
                yield "\n".join(block.text for block in compress(blocks, article_mask))

    @arrow_udf("text string, n_chars long")
    def extract(html: pa.Array) -> pa.Array:
        rows = [(text, len(text)) for text in iter_articles(html)]
        return pa.array(rows, pa.struct({"text": pa.string(), "n_chars": pa.int64()}))

    return with_struct_fields(pages, extract("html"))


class _FeatureHashCache(dict):
    """Cache of hashed feature indices for each combination of feature names."""

    def __missing__(self, names: Iterable[str]) -> list[int]:
        self[names] = sorted(zlib.crc32(name.encode()) % N_FEATURES for name in names)
        return self[names]

    def of_blocks(self, blocks: list[Block]) -> list[list[int]]:
        return [
            self[context] + self[tuple(local)]
            for context, local in block_features(blocks)
        ]


def _build_sequences(features: pa.Array, offsets: np.ndarray) -> Sequences:
    block_indices = np.repeat(np.arange(len(features)), np.diff(list_offsets(features)))
    return Sequences(features.flatten().to_numpy(), block_indices, offsets)


def _block_labels(blocks: list[Block], main_text: str) -> list[int]:
    """Label blocks that match the lines of the main text as 1, and all others as 0.

    Matching runs in reverse because the title is often repeated in the menus above the article.
    """
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    block_texts = {block.text for block in blocks}
    lines, labels = [line for line in lines if line in block_texts], []
    for block in reversed(blocks):
        labels.append(int(lines[-1:] == [block.text]))
        if labels[-1]:
            lines.pop()
    return labels[::-1]
