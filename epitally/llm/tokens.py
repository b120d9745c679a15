"""SentencePiece encoding and decoding, with large texts distributed across tasks.

A large text is split into chunks. Each chunk yields a transfer matrix between the states at its two
boundaries. A max-plus scan over a text's matrices resolves the state at every boundary, and each
chunk is then backtraced independently. Single-chunk texts need no merging and are not shuffled.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    substring,
    when,
)

from epitally.llm.arrays import (
    binary_array,
    iter_bytes,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
)
from epitally.llm.frames import SMALL_BATCH_BYTES, unique_column_name, use_small_batches
from epitally.llm.lattice import Chunk, best_paths, best_states, transfer_matrix
from epitally.llm.vocabulary import SPACE_SIGN, Vocabulary
from epitally.workspace import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"

_DECODE_BATCH_SIZE = 1 << 16
# The piece at a chunk boundary, and how many bytes it extends before and after the boundary.
_STATE = pa.struct({"piece": pa.int32(), "before": pa.int32(), "beyond": pa.int32()})
_STATE_TYPE = "struct<piece: int, before: int, beyond: int>"
_ROUTE = pa.struct({"n_taken": pa.int32(), "last": _STATE})


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a unigram or BPE model into a few megabytes of arrays that are sent to every task.

    Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. The model must be lossless:
    it must have byte fallback and apply no normalization other than prepending a space.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " Ａ  ﬁ\tÉ "
    is_lossless = model.normalize(probe) == f" {probe}".replace(" ", SPACE_SIGN)
    if not (is_lossless and all(model.is_byte(byte_ids))):
        raise ValueError(f"{path} normalizes its input or has no byte fallback")

    ids = list(range(len(model)))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        i: model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
    is_bpe = all(score.is_integer() for score in scores.values())
    return Vocabulary(model.id_to_piece(ids), scores, byte_ids, is_bpe)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = 1 << 14
) -> DataFrame:
    """Add ``token_ids`` matching the SentencePiece library's encoding of each full ``text``.

    Empty text yields an empty array and null text yields null. All rows are preserved, including
    duplicates, and an existing ``token_ids`` column is overwritten. Texts of at least
    ``2 * chunk_bytes`` bytes are chunked. The chunk size affects the result only in how ties between
    segmentations with equal unigram scores are broken.

    Token ids use more memory than their text, so the session's Arrow batch size is reduced unless
    the caller has already configured it.
    """
    use_small_batches(docs.sparkSession)
    if chunk_bytes < 2 * vocabulary.longest:
        raise ValueError(f"A chunk must have at least {2 * vocabulary.longest} bytes")
    normalized = concat(lit(" "), replace("text", lit(SPACE_SIGN), lit(" ")))
    data = when(col("text") == "", "").otherwise(normalized).cast("binary")
    is_large = coalesce(octet_length(data) >= 2 * chunk_bytes, lit(False))
    small_docs = docs.filter(~is_large).withColumn(
        "token_ids", _best_path(data, vocabulary)
    )

    key = unique_column_name(docs, "giant")
    ids_col = unique_column_name(docs, "found")
    large_docs = materialize(
        docs.filter(is_large).withColumn(key, monotonically_increasing_id())
    )
    chunks = _split_into_chunks(
        large_docs.select(key, data), chunk_bytes, vocabulary.longest
    )
    boundaries = _resolve_chunk_boundaries(
        chunks.repartition("giant", "number"), vocabulary
    )

    start = col("begin") + col("route.n_taken")
    exit_state = col("route.last")
    interior = substring("data", start + 1, col("end") - exit_state["before"] - start)
    ids = array_append(_best_path(interior, vocabulary), exit_state["piece"]).alias(
        "ids"
    )
    encoded_chunks = chunks.join(boundaries, ["giant", "number"]).select(
        "giant", "number", ids
    )
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    tokens = (
        encoded_chunks.groupBy("giant")
        .agg(flatten(sorted_chunks["ids"]))
        .toDF(key, ids_col)
    )
    large_docs = large_docs.join(tokens, large_docs[key] == tokens[key]).withColumn(
        "token_ids", col(ids_col)
    )
    return small_docs.union(large_docs.drop(key, ids_col))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    Reverses ``encode``, except that a literal "▁" becomes a space. A null array yields null.
    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = []
        for rows in row_slices(list_offsets(id_lists), _DECODE_BATCH_SIZE):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
            is_valid = (ids >= 0) & (ids < len(vocabulary.lengths))
            lengths = vocabulary.lengths.take(ids, mode="clip") * is_valid
            data = vocabulary.surfaces[
                concat_ranges(vocabulary.offsets.take(ids, mode="clip"), lengths)
            ]
            raw_texts = iter_bytes(
                binary_array(
                    data, lengths_to_offsets(lengths)[list_offsets(id_lists[rows])]
                )
            )
            texts += [
                text.removeprefix(b" ").decode(errors="replace") for text in raw_texts
            ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    return decode_batch(token_ids)


def _best_path(data: Column, vocabulary: Vocabulary) -> Column:
    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        parts = []
        for rows in row_slices(flatten_bytes(texts)[1], SMALL_BATCH_BYTES):
            ids, offsets = best_paths(vocabulary, *flatten_bytes(texts[rows]))
            parts.append(
                pa.ListArray.from_arrays(offsets, ids, mask=texts[rows].is_null())
            )
        return pa.concat_arrays(parts)

    # Mark the UDF nondeterministic so the optimizer cannot inline it everywhere its result is used.
    return encode_batch.asNondeterministic()(data)


def _split_into_chunks(texts: DataFrame, chunk_bytes: int, overlap: int) -> DataFrame:
    """Split each text at multiples of ``chunk_bytes``; the last chunk includes the remainder."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_key, text in zip(batch[0].to_pylist(), iter_bytes(batch[1])):
                chunk_idx = np.arange(len(text) // chunk_bytes, dtype=np.int32)
                begins = chunk_idx * chunk_bytes
                ends = np.append(begins[1:], np.int32(len(text)))
                offsets = np.maximum(begins - overlap, 0)
                data = [
                    text[offset : end + overlap] for offset, end in zip(offsets, ends)
                ]
                columns = [
                    np.full(len(data), doc_key),
                    chunk_idx,
                    data,
                    begins - offsets,
                    ends - offsets,
                ]
                yield pa.record_batch(columns, ["giant", "number", *Chunk._fields])

    return texts.mapInArrow(
        split_texts, "giant long, number int, data binary, begin int, end int"
    )


def _resolve_chunk_boundaries(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each chunk's ``last`` piece and how many of its bytes the previous chunk consumed."""

    @arrow_udf(f"scores array<double>, exits array<{_STATE_TYPE}>")
    def compute_transfers(data: pa.Array, begin: pa.Array, end: pa.Array) -> pa.Array:
        batch = list(map(Chunk, data.to_pylist(), begin.to_pylist(), end.to_pylist()))
        transfer_by_chunk = {}
        for chunk in set(batch):
            matrix, exits = transfer_matrix(vocabulary, chunk)
            exits = [
                (piece, chunk.end - start, stop - chunk.end)
                for piece, start, stop in exits
            ]
            transfer_by_chunk[chunk] = (matrix.ravel(), exits)
        fields = {"scores": pa.list_(pa.float64()), "exits": pa.list_(_STATE)}
        return pa.array(
            [transfer_by_chunk[chunk] for chunk in batch], pa.struct(fields)
        )

    @arrow_udf(f"array<struct<n_taken: int, last: {_STATE_TYPE}>>")
    def scan_transfers(doc_transfers: pa.Array) -> pa.Array:
        boundaries = []
        for transfers in doc_transfers:
            scores, exits = transfers.values.flatten()
            widths = map(len, exits)
            matrices = [
                flat.values.to_numpy().reshape(-1, n) for flat, n in zip(scores, widths)
            ]
            best_exits = [
                states[i].as_py() for states, i in zip(exits, best_states(matrices))
            ]
            boundaries.append(
                list(zip([0, *(state["beyond"] for state in best_exits)], best_exits))
            )
        return pa.array(boundaries, pa.list_(_ROUTE))

    chunk_transfer = struct(
        "number", compute_transfers(*Chunk._fields).alias("transfer")
    ).alias("chunk")
    return (
        chunks.select("giant", chunk_transfer)
        .groupBy("giant")
        .agg(sort_array(collect_list("chunk"))["transfer"].alias("transfers"))
        .select("giant", scan_transfers("transfers").alias("routes"))
        .select("giant", posexplode_outer("routes").alias("number", "route"))
    )
