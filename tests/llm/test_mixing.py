from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from epitally.llm import mixing
from epitally.llm.mixing import Weights
from epitally.llm.queries import (
    MIX_EXPONENT,
    MIX_TOKEN_SHARE,
    fit_corpus_mixture,
    mixture_rates,
)
from tests.compare import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (3,000 north and 1,000 south words), their domain model and memberships."""
    langs = ["north", "north", "north", "south"] * 10
    rows = [
        (n, prose(n, 100, lang), lang, "ab"[n // 20]) for n, lang in enumerate(langs)
    ]
    docs = make_documents_df(spark, rows)
    model = mixing.train_domain_model(docs, "lang")
    return docs, model, mixing.domain_memberships(docs, model)


def test_sample_mixture_meets_targets_on_true_labels(spark, sample):
    docs = {row["doc_id"]: row for row in read_sample_rows(sample, "documents")}
    rates = mixture_rates(spark, sample).collect()
    assert len(rates) == len(docs) and all(0 <= row.rate <= 1 for row in rates)
    for column in ("lang", "source"):
        before, after = Counter(), Counter()
        for row in rates:
            n_words = len(docs[row.doc_id]["text"].split())
            before[docs[row.doc_id][column]] += n_words
            after[docs[row.doc_id][column]] += n_words * row.rate
        scale = (
            MIX_TOKEN_SHARE
            * before.total()
            / sum(n**MIX_EXPONENT for n in before.values())
        )
        targets = {name: scale * n**MIX_EXPONENT for name, n in before.items()}
        assert dict(after) == pytest.approx(targets, rel=0.02)
    n_sampled = sum(row.n_copies for row in rates)
    assert n_sampled == pytest.approx(sum(row.rate for row in rates), rel=0.1)


def test_long_bilingual_text_has_membership_in_both_domains(spark, corpus):
    north = prose(1, 30_000)
    south = prose(2, 10_000, "south")
    row = mixing.domain_memberships(
        make_documents_df(spark, [(1, f"{north} {south}")]), corpus[1]
    ).first()
    north_share = len(north) / (len(north) + len(south))
    assert row.n_tokens == 40_000
    assert row.posteriors == pytest.approx([north_share, 1 - north_share], abs=0.01)


def test_fits_rates_for_soft_memberships(spark, corpus):
    rows = [(1, "a", 1, 100, [1.0, 0.0]), (2, "a", 2, 100, [0.5, 0.5])]
    memberships = spark.createDataFrame(rows, corpus[2].schema).coalesce(1)
    weights = Weights({"north": 3, "south": 2}, {})
    mixture = mixing.fit_mixture(memberships, corpus[1], weights, token_share=0.5)
    # 40 south tokens require a rate of 0.8 for document 2, which also yields 40 of the 60 north tokens.
    rates = [row.rate for row in mixture.rates.orderBy("doc_id").collect()]
    assert rates == pytest.approx([0.2, 0.8], abs=0.01)


def test_upsamples_rare_domain_when_max_rate_allows(corpus):
    docs, model, memberships = corpus
    weights = Weights({"south": 1}, {})
    mixture = mixing.fit_mixture(
        memberships, model, weights, token_share=0.75, max_rate=4
    )
    sampled = mixing.sample_mixture(docs, mixture).collect()
    assert Counter(row.doc_id for row in sampled) == dict.fromkeys(range(3, 40, 4), 3)


def test_expected_counts_reflect_infeasible_target(corpus):
    _, model, memberships = corpus
    mixture = mixing.fit_mixture(
        memberships, model, Weights({"north": 1, "south": 1}, {}), 1.0
    )
    assert mixture.targets.domains == {"north": 2000, "south": 2000}
    assert mixture.expected.domains == pytest.approx(
        {"north": 2000, "south": 1000}, rel=0.01
    )
    with pytest.raises(ValueError, match="no domain"):
        mixing.fit_mixture(memberships, model, Weights({"west": 1}, {}), 1.0)


@pytest.mark.parametrize(
    ("n_listed", "listed", "others"),
    [
        (0, {}, 325),
        (2, {"big": 139, "a": 46}, 139),
        (5, {"big": 139, **dict.fromkeys("abcd", 46)}, 0),
    ],
)
def test_unlisted_sources_keep_their_weight(spark, corpus, n_listed, listed, others):
    sizes = {"big": 900, **dict.fromkeys("abcd", 100)}
    rows = [
        (n, source, n, size, [1.0, 0.0])
        for n, (source, size) in enumerate(sizes.items())
    ]
    memberships = spark.createDataFrame(rows, corpus[2].schema).coalesce(1)
    tempered = mixing.tempered_weights(memberships, corpus[1], 0.5)
    source_weights = [(source, tempered.sources[source]) for source in sizes]
    unlisted_weight = sum(weight for _, weight in source_weights[n_listed:])
    weights = Weights(
        tempered.domains, dict(source_weights[:n_listed]), unlisted_weight
    )
    # Square-root weighting splits the 325 tokens in the ratio 30:10:10:10:10.
    expected = mixing.fit_mixture(
        memberships, corpus[1], weights, token_share=0.25
    ).expected
    assert expected.sources == pytest.approx(listed, abs=1)
    assert expected.other_sources == pytest.approx(others, abs=1)


def test_fits_per_source_targets_at_high_cardinality(spark, corpus):
    memberships = spark.range(60_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "concat('host', id) AS source",
        "id AS text_hash",
        "CASE WHEN id < 5000 THEN 100L WHEN id < 10000 THEN 900L ELSE 1600L END AS n_tokens",
        "array(1D, 0D) AS posteriors",
    )
    weights = mixing.tempered_weights(memberships, corpus[1], 0.5)
    mixture = mixing.fit_mixture(memberships, corpus[1], weights, token_share=0.2)
    rate_stats = mixture.rates.groupBy("n_tokens").agg(
        count("*"), F.min("rate"), F.max("rate")
    )
    # 20% of 85 million tokens is allocated by square-root weights that sum to 2.2 million.
    counts = {100: 5000, 900: 5000, 1600: 50_000}
    for row, (size, n) in zip(sorted_rows(rate_stats), counts.items(), strict=True):
        rate = 17 / 2.2 / size**0.5
        assert row == pytest.approx((size, n, rate, rate), abs=1e-3)
    assert mixture.targets.sources.rows.count() == 60_000
    assert mixture.expected.other_sources == 0


def test_fits_sources_with_broadcast_disabled(
    spark, corpus, no_broadcasts, tiny_segments
):
    sizes = [("hot", 30)] * 30 + [(None, 100)] * 4 + [("small", 100), ("wordless", 0)]
    rows = [(n, source, n, size, [1.0, 0.0]) for n, (source, size) in enumerate(sizes)]
    memberships = (
        spark.createDataFrame(rows, corpus[2].schema).coalesce(2).localCheckpoint()
    )
    weights = mixing.tempered_weights(memberships, corpus[1], 0.5)._replace(domains={})
    mixture = mixing.fit_mixture(memberships, corpus[1], weights, token_share=0.3)
    # Square-root weighting splits the 420 tokens in the ratio 30:20:10.
    assert mixture.expected.sources == pytest.approx(
        {"hot": 210, None: 140, "small": 70}
    )
    rates = [rate for _, rate in sorted_rows(mixture.rates.select("doc_id", "rate"))]
    assert rates == pytest.approx([210 / 900] * 30 + [0.35] * 4 + [0.7, 0])


def test_handles_edge_case_rows(spark):
    text = prose(1, 50)
    rows = [
        (1, None),
        (2, ""),
        (None, text, None, None),
        (4, text),
        (4, text),
        (5, text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "rate n_copies drawn copy text_hash found"
    )
    mixture = fit_corpus_mixture(docs)
    rates = mixture.rates.collect()
    assert [row.rate for row in rates if row.doc_id in (1, 2)] == [0, 0]
    assert len({row.rate for row in rates if row.doc_id in (4, 5)}) == 1
    assert mixture.expected.sources == pytest.approx(mixture.targets.sources, rel=0.01)
    assert set(mixture.targets.sources) == {None, "site"}
    sampled = mixing.sample_mixture(docs, mixture)
    assert sampled.columns == docs.columns
    expected = Counter(row.doc_id for row in rates for _ in range(row.n_copies))
    assert Counter(row.doc_id for row in sampled.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, "no label", None)]])
def test_rates_are_uniform_without_labels(spark, rows):
    rates = fit_corpus_mixture(make_documents_df(spark, rows)).rates.collect()
    assert [row.rate for row in rates] == pytest.approx([MIX_TOKEN_SHARE] * len(rows))
