import random

import numpy as np
import pytest

from epitally.llm import near_duplicates as operator
from epitally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from epitally.llm.queries import near_duplicates
from epitally.llm.sketches import Similarity
from tests.compare import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    reference_components,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_sample_matches_exact_jaccard_reference(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    expected = reference_components(texts)
    n_exact_duplicates = len(texts) - len(set(texts.values()))
    assert sum(not is_kept for *_, is_kept in expected) > n_exact_duplicates > 0
    assert sorted_rows(near_duplicates(spark, sample)) == sorted_rows(expected)


def test_handles_clusters_chains_and_thresholds_with_small_blocks(
    spark, no_broadcasts, tiny_segments
):
    original = prose(1, 150)
    passage = prose(2, 70)
    words = prose(3, 400).split()
    boundary_words = prose(4, 84).split()
    texts = [
        *[original] * 30,
        *(apply_random_edits(original, n, 1 + n % 5) for n in range(60)),
        *(f"{passage} {prose(f'tail{n}', 5 + n)}" for n in range(30)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 12)),
        # Sharing 60 of 80 shingles exactly meets the Jaccard threshold; 59 falls below it.
        *(
            " ".join(part)
            for part in (boundary_words, boundary_words[:64], boundary_words[21:])
        ),
        *("Two words", "two\tWORDS\n", "two words more", "É", "é", "", " \n", None),
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    result = near_duplicate_groups(
        make_documents_df(spark, texts.items()), block_nodes=3
    )
    assert sorted_rows(result.drop("text_hash")) == sorted_rows(
        reference_components(texts)
    )


def test_shared_template_does_not_trigger_pairwise_block_comparison(spark, monkeypatch):
    template = prose("template", 104)
    n_compared = []
    original_links = operator._links

    def spy_on_links(tiles, *args):
        n_compared.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(operator, "_links", spy_on_links)
    docs = make_documents_df(
        spark, [(n, f"{template} {prose(n, 20)}") for n in range(300)]
    )
    assert near_duplicate_groups(docs, block_nodes=10).filter("kept").count() == 300
    assert 2 * 300 <= sum(n_compared) <= 3 * 300


def test_finds_single_near_duplicate_pair_in_large_candidate_group(spark):
    # Only the two shortest texts are near-duplicates. The duplicated text that identifies the group matches neither.
    template = prose("template", 60)
    suffix_lengths = [8, 8, *[15] * 200]
    texts = [
        f"{template} {prose(n, length)}" for n, length in enumerate(suffix_lengths)
    ]
    texts += [f"{template} {prose('long', 60)}"] * 2
    result = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), block_nodes=2
    )
    assert sorted_rows(result.filter("NOT kept").select("doc_id", "component_id")) == [
        (1, 0),
        (203, 202),
    ]


@pytest.mark.parametrize("union", [4, 100, 132, 148, 200, 4000])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(union):
    rng = np.random.default_rng(union)
    similarity = Similarity()
    for trial in range(300):
        values = rng.integers(-(2**63), 2**63 - 1, union)
        n_first_only = trial % (union // 4 + 1)
        similar_pair = [values[: n_first_only + 3 * union // 4], values[n_first_only:]]
        dissimilar_pair = [values[: union * 3 // 5], values[union * 2 // 5 :]]
        assert similarity.likely_pairs(list(map(np.sort, similar_pair)))[0, 1]
        assert not similarity.likely_pairs(list(map(np.sort, dissimilar_pair)))[0, 1]


def test_handles_edge_case_rows(spark):
    long_text, a, b, c, d = prose(0, 200_000), *(prose(n, 40) for n in range(1, 5))
    rows = [
        (1, long_text),
        (2, apply_random_edits(long_text, 1, 500)),
        (3, a),
        (3, a),
        (4, b),
        (4, c, None, None),
    ]
    rows += [(None, b), (None, d), (None, d), (5, None), (6, None), (7, "")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept group verdict row text_hash count"
    )
    assert sorted_rows(
        near_duplicate_groups(docs).select("doc_id", "component_id", "kept")
    ) == [
        *[(None, None, True)] * 2,
        (None, 4, False),
        (1, 1, True),
        (2, 1, False),
        *((n, n, True) for n in (3, 3, 4, 4, 5, 6, 7)),
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [
        (1, long_text),
        (3, a),
        (4, b),
        (4, c),
        (None, d),
        (5, None),
        (6, None),
        (7, ""),
    ]
    assert sorted_rows(deduped.select("doc_id", "text")) == sorted_rows(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
