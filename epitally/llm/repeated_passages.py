"""Remove passages that exactly duplicate earlier text in the corpus, using suffix arrays.

A single suffix array over the whole corpus would shuffle many times the corpus size in every
refinement round. Suffixes are therefore sharded by content, and each shard is sorted by
bucket-pointer refinement:

1. Identical windows have the same anchor (see ``suffixes``). The first pass shuffles only anchors.
   Windows whose anchor occurs once are unique; the rest are duplicate *candidates*.
2. Each run of candidates is extracted as a *fragment*. Fragments are deduplicated to their first
   occurrence, so a passage with a million copies is sorted once.
3. A skewed anchor with too many distinct fragments, such as a common line in many contexts, is
   split using longer anchors, up to the full window length if necessary.
4. All fragments of an anchor go into one suffix array, which identifies the first occurrence of
   each window. Every other candidate is a duplicate.

Hashes only determine where bytes are compared, so collisions affect run time but not results.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    struct,
    xxhash64,
)

from epitally.llm.arrays import (
    binary_array,
    iter_bytes,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    run_start_mask,
    run_offsets,
)
from epitally.llm.frames import (
    Materializer,
    scratch_tables,
    unique_column_name,
    use_small_batches,
    with_struct_fields,
    with_match,
)
from epitally.llm.suffixes import (
    GRAM_BYTES,
    Runs,
    AnchorCounter,
    anchor_runs,
    first_occurrence_mask,
)
from epitally.operators.lookups import join_lookup
from epitally.workspace import materialize

Batches = Iterator[pa.RecordBatch]

# A document is keyed by its id and text hash. The key order also defines which occurrence is first.
_DOC_KEY = ["doc", "text_hash"]
_RUN_SCHEMA = "doc long, text_hash long, start long, n_windows long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ANCHOR_BATCH_SIZE = 1 << 23
_SPLIT_BATCH_SIZE = 1 << 20
_SORT_BATCH_SIZE = 1 << 17


def with_repeated_spans(
    docs: DataFrame, length: int = 100, max_fragments: int = 1024
) -> DataFrame:
    """Add the ``spans`` of ``text`` that repeat earlier bytes, and the remaining ``kept_bytes``.

    A byte of the UTF-8 text is repeated if a window of ``length`` bytes covering it also starts
    earlier: in a document with a smaller ``doc_id``, or at a smaller offset in the same document.
    Matches may overlap but never cross documents. Spans are the maximal runs of repeated bytes,
    given as ``start`` and ``end`` offsets.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows do not count as repeats of each other and get identical results.
    All rows are preserved, and existing columns with the output names are overwritten.
    ``max_fragments`` caps the fragments per anchor in a suffix array without affecting the result.
    """
    match_col = unique_column_name(docs, "found")
    spans = coalesce(col(match_col)["spans"], array().cast(_SPANS_TYPE))

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (b"".join(parts) for parts in _kept_parts(texts, spans)), pa.binary()
        )

    matched = with_match(
        docs, match_col, _find_spans(docs, length, max_fragments), _doc_key_columns()
    )
    result = struct(
        spans.alias("spans"), remove_spans("text", spans).alias("kept_bytes")
    )
    return with_struct_fields(matched, result).drop(match_col)


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``, preserving all rows.

    A partially removed multi-byte character is dropped entirely. Null text stays null.
    """
    match_col = unique_column_name(docs, "found")

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _kept_parts(texts, spans)
        )
        return pc.if_else(texts.is_valid(), pa.array(cleaned_texts, pa.string()), None)

    matched = with_match(docs, match_col, _find_spans(docs, length), _doc_key_columns())
    return matched.withColumn(
        "text", remove_spans("text", col(match_col)["spans"])
    ).drop(match_col)


def _doc_key_columns() -> dict[str, Column]:
    max_id = lit(np.iinfo(np.int64).max)
    return {
        "doc": coalesce(col("doc_id").cast("long"), max_id),
        "text_hash": xxhash64("text"),
    }


def _find_spans(docs: DataFrame, length: int, max_fragments: int = 1024) -> DataFrame:
    """Return the repeated ``spans`` of each document, omitting documents with none."""
    if length < GRAM_BYTES:
        raise ValueError(f"A passage must have at least {GRAM_BYTES} bytes")
    use_small_batches(docs.sparkSession)
    q, *larger_gram_sizes = sorted(
        {max(GRAM_BYTES, length * sixths // 6) for sixths in (2, 5, 6)}
    )
    texts = docs.select(
        *(value.alias(name) for name, value in _doc_key_columns().items()),
        col("text").cast("binary").alias("bytes"),
    )
    with scratch_tables(docs.sparkSession, "repeated-passages") as store:
        candidates = store(_find_candidate_runs(texts, length, q))
        fragments = _split_into_fragments(
            texts.join(candidates, _DOC_KEY).withColumn("start", lit(0)), length
        )
        shards = _split_skewed_anchors(
            store(fragments), length, larger_gram_sizes, max_fragments, store
        )
        first_runs = _first_occurrence_runs(
            reduce(DataFrame.unionByName, shards), length
        )
        run = struct("start", "n_windows")
        first_runs = first_runs.groupBy(*_DOC_KEY).agg(
            collect_list(run).alias("firsts")
        )

        @arrow_udf(_SPANS_TYPE)
        def compute_spans(candidates: pa.Array, first_runs: pa.Array) -> pa.Array:
            runs = zip(_intervals(candidates), _intervals(first_runs))
            doc_spans = [_repeated_spans(*doc_runs, length) for doc_runs in runs]
            flat_spans = pa.StructArray.from_arrays(
                list(np.hstack(doc_spans)), ["start", "end"]
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets([spans.shape[1] for spans in doc_spans]), flat_spans
            )

        result = candidates.join(first_runs, _DOC_KEY, "left")
        result = store(
            result.select(*_DOC_KEY, compute_spans("runs", "firsts").alias("spans"))
        )
        return materialize(result.filter(size("spans") > 0))


def _find_candidate_runs(texts: DataFrame, length: int, q: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once in the corpus.

    Two runs from one task are enough to mark an anchor as repeated across all tasks. Further runs
    are salted so that a frequent anchor does not skew a partition.
    """

    def find_anchors(batches: Batches) -> Batches:
        counter = AnchorCounter()
        for batch in _split_batches(batches, _ANCHOR_BATCH_SIZE):
            runs = anchor_runs(*flatten_bytes(batch["bytes"]), length, q)
            salted_idx = np.flatnonzero(counter.count_earlier(runs.anchors) >= 2)
            doc_keys = {name: batch[name].to_numpy()[runs.rows] for name in _DOC_KEY}
            salts = np.zeros(len(runs.rows), np.int64)
            salts[salted_idx] = (doc_keys["text_hash"][salted_idx] + 2 * salted_idx) | 1
            run_cols = {
                "start": runs.starts,
                "n_windows": runs.n_windows,
                "anchor": runs.anchors,
            }
            yield pa.record_batch({**doc_keys, **run_cols, "salt": salts})

    runs = texts.mapInArrow(find_anchors, f"{_RUN_SCHEMA}, anchor long, salt long")
    return (
        runs.withColumn("n_runs", count("*").over(Window.partitionBy("anchor", "salt")))
        .filter((col("n_runs") > 1) | (col("salt") != 0))
        .groupBy(*_DOC_KEY)
        .agg(collect_set(struct("start", "n_windows", "anchor")).alias("runs"))
    )


def _split_into_fragments(
    texts: DataFrame, length: int, q: int | None = None
) -> DataFrame:
    """Split texts or fragments into distinct fragments, each with its earliest position.

    If ``q`` is set, runs are recomputed with ``q``-byte anchors. Otherwise ``runs`` is used.
    """

    def extract_fragments(batches: Batches) -> Batches:
        for batch in _split_batches(batches, _SPLIT_BATCH_SIZE):
            data, offsets = flatten_bytes(batch["bytes"])
            runs = (
                anchor_runs(data, offsets, length, q)
                if q
                else _runs_from_arrow(batch["runs"])
            )
            for run_slice in row_slices(
                lengths_to_offsets(runs.n_windows + length - 1), _SPLIT_BATCH_SIZE
            ):
                rows, starts, n_windows, anchors = (
                    column[run_slice] for column in runs
                )
                sizes = n_windows + length - 1
                fragments = binary_array(
                    data[concat_ranges(offsets[rows] + starts, sizes)],
                    lengths_to_offsets(sizes),
                )
                doc_keys = {name: batch[name].to_numpy()[rows] for name in _DOC_KEY}
                starts = batch["start"].to_numpy()[rows] + starts
                yield pa.record_batch(
                    {"anchor": anchors, "bytes": fragments, **doc_keys, "start": starts}
                )

    schema = "anchor long, bytes binary, doc long, text_hash long, start long"
    return (
        texts.mapInArrow(extract_fragments, schema)
        .groupBy("anchor", "bytes")
        .agg(F.min(struct(*_DOC_KEY, "start")).alias("place"))
        .select("anchor", "bytes", "place.*")
    )


def _split_skewed_anchors(
    fragments: DataFrame,
    length: int,
    gram_sizes: list[int],
    max_fragments: int,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield DataFrames covering all windows, re-splitting anchors that exceed ``max_fragments``."""
    for q in gram_sizes:
        anchor_counts = fragments.groupBy("anchor").count()
        skewed = store(
            anchor_counts.filter(col("count") > max_fragments).select("anchor")
        )
        if skewed.isEmpty():
            break
        yield join_lookup(fragments, skewed, ["anchor"], "left_anti")
        fragments = store(
            _split_into_fragments(
                join_lookup(fragments, skewed, ["anchor"], "left_semi"), length, q
            )
        )
    yield fragments


def _first_occurrence_runs(fragments: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that are the first occurrence of their content."""

    def find_first_occurrences(batches: Batches) -> Batches:
        for shard in _rebatch_by_anchor(batches):
            data, offsets = flatten_bytes(shard["bytes"])
            doc, text_hash, start = (
                shard[name].to_numpy() for name in [*_DOC_KEY, "start"]
            )
            order = np.lexsort((text_hash, doc))
            doc_ranks = np.empty(len(shard), np.int64)
            doc_ranks[order] = np.cumsum(
                run_start_mask(doc[order]) | run_start_mask(text_hash[order])
            )

            n_windows = np.diff(offsets) - length + 1
            positions = concat_ranges(doc_ranks << 32 | start, n_windows)
            is_first = first_occurrence_mask(
                data, concat_ranges(offsets[:-1], n_windows), positions, length
            )
            rows = np.repeat(np.arange(len(shard)), n_windows)[is_first]
            positions = positions[is_first]
            run_bounds = run_offsets(positions - np.arange(len(positions)))
            rows = rows[run_bounds[:-1]]
            starts = positions[run_bounds[:-1]] & 0xFFFFFFFF
            columns = [doc[rows], text_hash[rows], starts, np.diff(run_bounds)]
            yield pa.record_batch(columns, [*_DOC_KEY, "start", "n_windows"])

    by_anchor = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(find_first_occurrences, _RUN_SCHEMA)


def _split_batches(batches: Batches, n_bytes: int) -> Batches:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in row_slices(flatten_bytes(batch["bytes"])[1], n_bytes)
        )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Regroup fragments sorted by anchor into small batches, keeping each anchor in one batch."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        anchor_offsets = run_offsets(batch["anchor"].to_numpy())
        slices = row_slices(
            flatten_bytes(batch["bytes"])[1][anchor_offsets], _SORT_BATCH_SIZE
        )
        *complete, pending = [
            batch[anchor_offsets[s.start] : anchor_offsets[s.stop]] for s in slices
        ]
        yield from complete
    if pending is not None:
        yield pending


def _runs_from_arrow(run_lists: pa.Array) -> Runs:
    rows = np.repeat(np.arange(len(run_lists)), np.diff(list_offsets(run_lists)))
    return Runs(rows, *(field.to_numpy() for field in run_lists.flatten().flatten()))


def _intervals(run_lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of runs to a (2, n) array of sorted starts and sorted ends."""
    starts, n_windows = (
        run_lists.flatten().field(name).to_numpy() for name in ["start", "n_windows"]
    )
    parts = np.split(
        np.stack([starts, starts + n_windows]), list_offsets(run_lists)[1:-1], axis=1
    )
    return [np.sort(part) for part in parts]


def _repeated_spans(
    candidates: np.ndarray, first_runs: np.ndarray, length: int
) -> np.ndarray:
    """Return the byte spans covered by candidate windows that are not first occurrences.

    The result is a (2, n) array of starts and ends.
    """
    points = np.sort(np.hstack([candidates, first_runs]), axis=None)
    points = points[run_start_mask(points)]

    def is_covered_by(runs: np.ndarray) -> np.ndarray:
        return np.searchsorted(runs[0], points, "right") > np.searchsorted(
            runs[1], points, "right"
        )

    repeated_idx = np.flatnonzero(
        is_covered_by(candidates) & ~is_covered_by(first_runs)
    )
    starts = points[repeated_idx]
    ends = points[repeated_idx + 1] + length - 1
    merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.stack([np.delete(starts, merge_idx + 1), np.delete(ends, merge_idx)])


def _kept_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    offsets = list_offsets(spans).tolist()
    starts, ends = (field.to_pylist() for field in spans.flatten().flatten())
    for text, lo, hi in zip(iter_bytes(texts), offsets, offsets[1:]):
        gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        yield [text[start:end] for start, end in gaps]
