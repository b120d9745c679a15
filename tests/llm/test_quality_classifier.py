import numpy as np
import pytest

from epitally.llm.boosting import BoostingParams, fit_forest
from epitally.llm.frames import bounded_sample
from epitally.llm.quality_classifier import (
    score_quality,
    text_statistics,
    train_quality_model,
)
from epitally.llm.queries import quality_scores
from tests.compare import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(2)


def junk(seed, n_words):
    return prose(seed, n_words).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, (prose if n % 2 else junk)(n, 40 + n)) for n in range(40)]
    docs_df = make_documents_df(spark, [*texts, (50, None)])
    label_rows = [(n, n % 2) for n in range(40)]
    label_rows += [(1, 1), (2, None), (None, 1), (3, 7), (50, 0), (99, 1)]
    return train_quality_model(
        with_conflicting_columns(docs_df, "label"), labels(spark, label_rows)
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = quality_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 100


def test_boosted_trees_learn_feature_interactions():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (samples[:, 0] * samples[:, 2] > 0).astype(float)
    forest = fit_forest(
        samples[:2000], targets[:2000], BoostingParams(n_trees=60, feature_share=1)
    )
    assert (
        (forest.probabilities(samples[2000:]) > 0.5) == targets[2000:]
    ).mean() > 0.93

    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaf_values
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert forest.probabilities(samples[:1])[0] == pytest.approx(
        1 / (1 + np.exp(-margin))
    )


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(b"A b c#\nA b c#\n\nd 12.")
    assert (stats.upper_case_share, stats.symbol_share, stats.digit_share) == (
        0.1,
        0.1,
        0.1,
    )
    assert (stats.distinct_word_share, stats.repeated_triple_share) == (5 / 8, 6 / 8)
    assert (stats.distinct_line_share, stats.sentence_line_share) == (2 / 3, 1 / 3)


def test_handles_edge_case_rows(spark, model):
    mostly_junk_text = f"{prose(1, 2000)} {junk(2, 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (None, mostly_junk_text, None, None),
        *[(4, prose(3, 60))] * 2,
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            make_documents_df(spark, rows), "score predicted result"
        ),
        model,
    )
    long_row, null_row, empty_row, first_copy, second_copy = sorted_rows(
        scored_df.select("doc_id", "predicted", "score")
    )
    assert null_row[1:] == empty_row[1:] and first_copy == second_copy
    assert (long_row[1], first_copy[1]) == (0, 1)


def test_handles_empty_inputs_and_predicts_positive_at_threshold(spark, model):
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    docs_df = make_documents_df(spark, [(1, "text")])
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels(spark, [])))
    assert sorted_rows(scored_df.select("score", "predicted")) == [(0.5, 1)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), 100)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
