"""Exact top-k search by integer inner product, with block-max pruning.

The index sorts candidates by id and splits them into blocks. Each block stores the maximum and
minimum weight of every term (vector dimension) and a forward index of its vectors. A block's upper
bound for a query is the sum of each term's highest possible contribution. Blocks are scored in
descending order of that bound until it falls below the query's k-th best score. See Mallia, Suel
and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).

The query set grows with the data, so it is not broadcast. Each task searches one index shard for
one query batch, both of bounded size, and emits up to k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from epitally.llm.arrays import list_offsets, concat_ranges
from epitally.workspace import materialize

_BLOCK_SCHEMA = (
    "ids array<long>, maxima array<long>, minima array<long>, forward array<long>"
)
_NO_SCORE = np.iinfo(np.int64).min + 1


def integer_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Return the ``id`` and quantized ``weights``, ``floor(scale * x)``, of each valid vector.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors whose
    squared norm exceeds 2^62, since their scores could overflow a long. Rows are deduplicated by
    id, keeping the lexicographically greatest vector.
    """
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    vectors = df.select(col(id_col).cast("long").alias("id"), scaled.alias("scaled"))
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(isnotnull("id") & (squared_norm <= 2.0**62))
    weights = transform("scaled", lambda x: floor(x))
    return valid_vectors.groupBy("id").agg(F.max(weights).alias("weights"))


def build_block_index(
    vectors: DataFrame, block_size: int = 64, reorder: bool = False
) -> DataFrame:
    """Build a checkpointed index with a row per block of up to ``block_size`` consecutive vectors.

    Vectors are ordered by id. If ids are unrelated to content, set ``reorder`` to sort by the two
    highest-magnitude terms first, which tightens the bounds without affecting search results.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [
                batch.slice(start, block_size)
                for start in range(0, len(batch), block_size)
            ]
            matrices = [_matrix(block["weights"]) for block in blocks]
            columns = {
                "ids": [block["id"].to_numpy() for block in blocks],
                "maxima": [matrix.max(axis=0) for matrix in matrices],
                "minima": [matrix.min(axis=0) for matrix in matrices],
                "forward": [matrix.ravel() for matrix in matrices],
            }
            yield pa.record_batch(
                columns, pa.schema(dict.fromkeys(columns, pa.list_(pa.int64())))
            )

    sort_keys = [_top_weighted_terms(2), "id"] if reorder else ["id"]
    sorted_vectors = vectors.select("id", "weights").orderBy(*sort_keys)
    return materialize(sorted_vectors.mapInArrow(pack_blocks, _BLOCK_SCHEMA))


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_weights: int = 1 << 20,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Ties are broken by ascending id. A query with fewer than ``k`` candidates returns all of them,
    or no rows if there are none. Shorter vectors are zero-padded. Each task processes about
    ``shard_weights`` index weights and ``batch_queries`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries.select("id", "weights"))
    n_weights = index.select(F.sum(size("forward") + size("ids"))).first()[0] or 1
    n_shards = math.ceil(n_weights / shard_weights)
    n_batches = math.ceil(max(queries.count(), 1) / batch_queries)

    def search_shard(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        return BlockSearch(blocks, batch, k, skip_own_id).run()

    shards = index.withColumn("shard", _hash_bucket(n_shards, col("ids")[0]))
    batches = queries.withColumn("batch", _hash_bucket(n_batches, col("id")))
    hits = (
        shards.withColumn("batch", _explode_buckets(n_batches))
        .groupBy("shard", "batch")
        .cogroup(
            batches.withColumn("shard", _explode_buckets(n_shards)).groupBy(
                "shard", "batch"
            )
        )
        .applyInArrow(search_shard, "query_id long, id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


class BlockSearch:
    """Searches one shard for one query batch. ``n_visits`` counts the query-block pairs scored."""

    def __init__(
        self, blocks: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
    ) -> None:
        self._blocks = {
            name: blocks[name].combine_chunks() for name in blocks.column_names
        }
        self._query_ids = queries["id"].to_numpy()
        self._weights = _matrix(queries["weights"].combine_chunks())
        self._skip_own_id = skip_own_id
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.n_visits = 0

    def run(self) -> pa.Table:
        """Score each query's blocks by descending upper bound, doubling the block count each round.

        Queries that score the same block in the same round share one matrix multiplication.
        """
        bounds = self._bounds()
        block_ranks = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        for round_idx in range(bounds.shape[1].bit_length()):
            is_scheduled = ((block_ranks + 1) >> round_idx == 1) & (
                bounds >= self._scores[:, -1:]
            )
            for block in np.flatnonzero(is_scheduled.any(axis=0)):
                can_improve = is_scheduled[:, block] & (
                    bounds[:, block] >= self._scores[:, -1]
                )
                self._visit(block, np.flatnonzero(can_improve))
        has_score = self._scores > _NO_SCORE
        query_ids = np.repeat(self._query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "id": self._ids[has_score],
                "score": self._scores[has_score],
            }
        )

    def _bounds(self) -> np.ndarray:
        """Return the score upper bounds as a (queries, blocks) matrix.

        Positive query weights are multiplied by the term's maximum, negative ones by its minimum.
        """
        maxima = _matrix(self._blocks["maxima"])
        minima = _matrix(self._blocks["minima"])
        n_terms = min(maxima.shape[1], self._weights.shape[1])
        weights = self._weights[:, :n_terms].astype(float)
        weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
        extrema = np.hstack([maxima[:, :n_terms], minima[:, :n_terms]]).T.astype(float)
        rounding_margin = (
            1e-9 * np.abs(weights).sum(axis=1) * np.abs(extrema).max(initial=0)
        )
        return weights_by_sign @ extrema + rounding_margin[:, None]

    def _visit(self, block: int, query_idx: np.ndarray) -> None:
        self.n_visits += len(query_idx)
        ids = self._blocks["ids"][block].values.to_numpy()
        forward_index = self._blocks["forward"][block].values.to_numpy()
        scores = _inner_products(
            self._weights[query_idx], forward_index.reshape(len(ids), -1)
        )
        if self._skip_own_id:
            scores[self._query_ids[query_idx, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self._scores[query_idx], scores[can_improve]])
        ids = np.hstack([self._ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_idx = np.lexsort((ids, -scores))[:, : self._scores.shape[1]]
        self._scores[query_idx] = np.take_along_axis(scores, top_idx, axis=1)
        self._ids[query_idx] = np.take_along_axis(ids, top_idx, axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floating point when no precision is lost."""
    n_terms = min(left.shape[1], right.shape[1])
    left = left[:, :n_terms]
    right = right[:, :n_terms]
    if (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * n_terms
        < 2**53
    ):
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix


def _top_weighted_terms(n_terms: int) -> Column:
    """Return the positions and signs of a vector's highest-magnitude weights."""
    terms = transform(
        "weights",
        lambda weight, i: struct(-F.abs(weight), struct(i, weight > 0).alias("term")),
    )
    return F.slice(sort_array(terms), 1, n_terms)["term"]


def _hash_bucket(n_buckets: int, key: Column) -> Column:
    return pmod(F.hash(key), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))
