import math
import random

import pytest

from epitally.llm import search
from epitally.llm.__main__ import main
from epitally.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.compare import assert_matches_sql, physical_plan, sorted_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows, scale=1):
    df = spark.createDataFrame(rows, "key long, vector array<double>").coalesce(2)
    return search.integer_vectors(
        with_conflicting_columns(df, "id weights scaled"), "key", "vector", scale
    )


def reference_top_k(rows, k):
    results = []
    for query_id, query in rows:
        scores = [
            (sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        top_scores = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_scores, 1)
        ]
    return sorted(results)


def as_floats(rows):
    return [(key, list(map(float, vector))) for key, vector in rows]


def test_sample_matches_reference_sql(spark, sample):
    result_df = nearest_embeddings(spark, sample)
    assert not any(
        operator in physical_plan(result_df) for operator in ("Cartesian", "Broadcast")
    )
    assert_matches_sql(result_df, NEAREST_EMBEDDINGS_SQL, sample)


def test_cli_writes_result(spark, sample, tmp_path):
    main(["nearest_embeddings", sample, str(tmp_path / "found")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "found")), NEAREST_EMBEDDINGS_SQL, sample
    )


@pytest.mark.parametrize(
    ("largest", "reorder"), [(2, False), (2**29, False), (2, True)]
)
def test_handles_ties_ragged_vectors_and_large_scores_across_tasks(
    spark, largest, reorder
):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(n % 6)])
        for n in range(-9, 90)
    ]
    rows += [(n, [1, 1, 1]) for n in range(100, 150)] + [(200, [1] * 5000)]
    vectors_df = make_vectors_df(spark, as_floats(rows))
    index_df = search.build_block_index(vectors_df, block_size=4, reorder=reorder)
    result_df = search.top_k(
        index_df, vectors_df, 5, shard_weights=2000, batch_queries=60
    )
    assert sorted_rows(result_df) == reference_top_k(rows, 5)


def test_prunes_blocks_below_kth_score(spark):
    rows = [
        (n, [(100 + n % 8) * (term == n // 8) for term in range(20)])
        for n in range(160)
    ]
    vectors_df = make_vectors_df(spark, as_floats(rows))
    blocks = search.build_block_index(vectors_df, block_size=8).toArrow()
    block_search = search.BlockSearch(blocks, vectors_df.toArrow(), 3, skip_own_id=True)
    assert sorted_rows(block_search.run()) == sorted(
        (q, n, s) for q, _, n, s in reference_top_k(rows, 3)
    )
    assert block_search.n_visits <= 2 * len(rows) < len(blocks) * len(rows) / 5


def test_reordering_prunes_clusters_with_non_contiguous_ids(spark):
    rows = [
        (n, [(100 + n // 20) * (term == n % 20) for term in range(20)])
        for n in range(400)
    ]
    vectors_df = make_vectors_df(spark, as_floats(rows))
    visit_counts = {}
    for reorder in (False, True):
        blocks = search.build_block_index(
            vectors_df, block_size=20, reorder=reorder
        ).toArrow()
        block_search = search.BlockSearch(
            blocks, vectors_df.toArrow(), 10, skip_own_id=True
        )
        assert sorted_rows(block_search.run()) == sorted(
            (q, n, s) for q, _, n, s in reference_top_k(rows, 10)
        )
        visit_counts[reorder] = block_search.n_visits
    assert 5 * visit_counts[True] <= visit_counts[False]


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, [1e30]),
    ]
    rows = [
        *invalid_rows,
        (None, [1.0]),
        (6, [-0.001]),
        (6, [-0.001]),
        (7, [0.1]),
        (7, [0.5]),
    ]
    vectors_df = make_vectors_df(spark, rows, scale=256)
    result_df = search.top_k(search.build_block_index(vectors_df), vectors_df, 5)
    assert sorted_rows(result_df) == [(6, 1, 7, -128), (7, 1, 6, -128)]


def test_handles_empty_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for candidates_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search.top_k(
            search.build_block_index(candidates_df), queries_df, 5
        ).isEmpty()
