"""Resample a corpus to target mixture weights, with soft assignment of documents to domains.

A classifier trained on a labelled table computes each document's domain posteriors. These and the
document's source determine how its tokens count towards each target. Projected gradient descent
then fits one nonnegative sampling rate per document, by least squares on the expected token totals.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrow_udf,
    broadcast,
    bround,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sign,
    xxhash64,
)

from epitally.llm.arrays import iter_bytes
from epitally.llm.frames import (
    Materializer,
    bounded_sample,
    scratch_tables,
    unique_column_name,
    with_match,
)
from epitally.llm.naive_bayes import NaiveBayes, NgramHashing, train_naive_bayes
from epitally.llm.words import count_words
from epitally.operators.lookups import join_lookup
from epitally.workspace import materialize

_PASSAGE_HASHING = NgramHashing(orders=(3,), passage_chars=1024)
_SAMPLE_HASH_RANGE = 1 << 52


class SourceTable(Mapping[str | None, float]):
    """A per-source mapping backed by ``rows``, a DataFrame of ``source`` and ``value``.

    Fitting reads only ``rows``, so it scales to any number of sources. Accessing the table as a
    mapping collects all rows to the driver.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows.toDF("source", "value")

    def __getitem__(self, source: str | None) -> float:
        return self._collected[source]

    def __iter__(self) -> Iterator[str | None]:
        return iter(self._collected)

    def __len__(self) -> int:
        return len(self._collected)

    @cached_property
    def _collected(self) -> dict[str | None, float]:
        return dict(self.rows.collect())


class Weights(NamedTuple):
    """Relative token weights by domain and by source. Either group may be left empty.

    In a non-empty group, unlisted domains have weight 0, and unlisted sources share a combined
    weight of ``other_sources``.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float]
    other_sources: float = 0.0


class Mixture(NamedTuple):
    """The fitted sampling ``rates``, with the target and expected token totals."""

    rates: DataFrame
    targets: Weights
    expected: Weights
    n_steps: int


def train_domain_model(
    training_df: DataFrame, label_col: str, max_rows: int = 20_000
) -> NaiveBayes:
    """Train a domain classifier for ``label_col`` on a sample of at most ``max_rows`` texts."""
    examples = training_df.select(col(label_col).alias("label"), "text").dropna()
    examples = examples.withColumn("key", xxhash64("label", "text"))
    sampled_keys = broadcast(bounded_sample(examples.select("key"), max_rows))
    with scratch_tables(training_df.sparkSession, "domain-sample") as store:
        sample = store(examples.join(sampled_keys, "key", "left_semi").distinct())
        return train_naive_bayes(sample, "label", _PASSAGE_HASHING)


def domain_memberships(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return ``doc_id``, ``source``, ``text_hash``, ``n_tokens`` and ``posteriors`` for each row.

    Tokens are words. Posteriors are ordered by ``model.labels`` and averaged over all passages of
    the text, so a text split evenly between two domains counts half towards each. A null or empty
    text has no tokens and belongs to no domain. The result is checkpointed.
    """

    @arrow_udf("n_tokens long, posteriors array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        doc_posteriors = np.zeros((len(texts), len(model.labels)))
        for batch in model.hashing.count(texts):
            posteriors = model.posteriors(model.log_likelihoods(batch))
            np.add.at(doc_posteriors, batch.rows, posteriors * batch.sizes[:, None])
        doc_posteriors /= np.maximum(doc_posteriors.sum(axis=1, keepdims=True), 1)
        columns = [
            pa.array(map(count_words, iter_bytes(texts)), pa.int64()),
            pa.array(list(doc_posteriors), pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors"])

    classified = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        classify("text").alias("found"),
    )
    return materialize(classified.select("doc_id", "source", "text_hash", "found.*"))


def tempered_weights(
    memberships: DataFrame, model: NaiveBayes, exponent: float
) -> Weights:
    """Weight each domain and source by its token count raised to ``exponent``.

    An exponent of 1 keeps the current distribution, and 0 makes it uniform. Every source with
    tokens gets its own weight in a ``SourceTable``.
    """
    source_tokens = (
        memberships.groupBy("source")
        .agg(F.sum("n_tokens").alias("size"))
        .filter("size > 0")
    )
    source_weights = materialize(
        source_tokens.select("source", F.pow("size", lit(exponent)))
    )
    posteriors = memberships.select(
        "n_tokens", posexplode("posteriors").alias("domain", "share")
    )
    domain_tokens = (
        posteriors.groupBy("domain")
        .agg(F.sum(col("n_tokens") * col("share")))
        .collect()
    )
    return Weights(
        {
            model.labels[domain]: tokens**exponent
            for domain, tokens in domain_tokens
            if tokens
        },
        SourceTable(source_weights),
    )


def fit_mixture(
    memberships: DataFrame,
    model: NaiveBayes,
    weights: Weights,
    token_share: float,
    max_rate: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] to allocate ``token_share`` of all tokens by weight.

    ``rates`` extends the memberships with ``rate`` and ``n_copies``. The latter is the rate rounded
    stochastically using a hash of the id, text and ``seed``, so duplicate rows get the same value.
    A null source is treated like any other source. Rows without tokens get a rate of 0. Infeasible
    targets are approximated by least squares, and ``expected`` reports the resulting totals.

    Each step makes one pass over the memberships and computes one sum per target. The targets, sums
    and steps of listed sources stay distributed; only those of the domains and ``other_sources``
    are collected. The descent converges when a step changes no total by more than ``tolerance``
    times the tokens available for it.
    """
    if unknown_domains := set(weights.domains) - set(model.labels):
        raise ValueError(f"The model knows no domain {sorted(unknown_domains)}")
    source_weights = _source_rows(memberships, weights.sources)
    min_weight, listed_weight = (
        source_weights.agg(F.min("value"), F.sum("value")).fillna(0).first()
    )
    if (
        min(
            token_share,
            max_rate,
            *weights.domains.values(),
            min_weight,
            weights.other_sources,
        )
        < 0
    ):
        raise ValueError("Weights, shares and rates cannot be negative")

    n_domains = len(model.labels)
    domain_weights = np.array([weights.domains.get(name, 0.0) for name in model.labels])
    weight_sums = np.array(
        [domain_weights.sum(), listed_weight + weights.other_sources], float
    )
    token_budget = token_share * (memberships.agg(F.sum("n_tokens")).first()[0] or 0)
    domain_factor, source_factor = (
        token_budget / (total or 1) for total in weight_sums.tolist()
    )
    targets = np.append(
        domain_factor * domain_weights, source_factor * weights.other_sources
    )
    # Normalizing each squared error by the available tokens bounds the curvature by the number of
    # weight groups (domains, sources) with targets, so this step size guarantees descent.
    step_size = 2 / (1 + int(np.count_nonzero(weight_sums)))

    with scratch_tables(memberships.sparkSession, "mixture") as store:
        sources = source_weights.select(
            "source",
            (source_factor * col("value")).alias("target"),
            array().cast("array<double>").alias("steps"),
        )
        available_tokens, sources = _expected_tokens(
            memberships, sources, _DescentHistory(n_domains, 1, 1), store
        )
        scale = np.repeat(weight_sums > 0, [n_domains, 1]) / np.maximum(
            available_tokens, 1
        )

        history = _DescentHistory(n_domains, min(token_share, max_rate), max_rate)
        expected, tokens = history.first_rate * available_tokens, col("tokens")
        sources = sources.withColumn(
            "scale", float(weight_sums[1] > 0) / greatest(tokens, lit(1))
        )
        sources = sources.withColumn("tokens", history.first_rate * tokens)
        exceeds_tolerance = F.abs(col("scale") * (tokens - col("before"))) > tolerance
        for _ in range(max_steps):
            # Round away floating-point differences caused by the order of summing task results.
            step = np.round(step_size * scale * (expected - targets), 9)
            source_step = bround(step_size * col("scale") * (tokens - col("target")), 9)
            history = replace(history, steps=(*history.steps, step))
            sources = sources.withColumn("steps", array_append("steps", source_step))
            prev_expected, sources = expected, sources.withColumn(
                "before", tokens
            ).drop("tokens")
            expected, sources = _expected_tokens(memberships, sources, history, store)
            converged = np.abs(scale * (expected - prev_expected)).max() <= tolerance
            if converged and sources.filter(exceeds_tolerance).isEmpty():
                break
        sources = materialize(sources.select("source", "target", "tokens", "steps"))

    @arrow_udf("double")
    def compute_rate(posteriors: pa.Array, source_steps: pa.Array) -> pa.Array:
        return pa.array(history.rates(*history.design(posteriors, source_steps)))

    uniform_draw = (
        pmod(xxhash64("doc_id", "text_hash", lit(seed)), lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )
    steps_col = unique_column_name(memberships, "steps")
    source_steps = sources.select("source", col("steps").alias(steps_col))
    rates = join_lookup(memberships, source_steps, ["source"], "left")
    rates = rates.withColumn(
        "rate", compute_rate("posteriors", steps_col) * sign("n_tokens")
    ).drop(steps_col)
    rates = rates.withColumn("n_copies", floor(col("rate") + uniform_draw).cast("int"))

    def to_weights(totals: np.ndarray, column: str) -> Weights:
        *domain_totals, other_total = totals.tolist()
        per_source = SourceTable(sources.select("source", column))
        return Weights(dict(zip(model.labels, domain_totals)), per_source, other_total)

    n_steps = len(history.steps)
    return Mixture(
        rates, to_weights(targets, "target"), to_weights(expected, "tokens"), n_steps
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row ``n_copies`` times. ``docs`` must be the data the mixture was fitted on."""
    join_keys = {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "text_hash": xxhash64("text"),
    }
    overrides = (
        mixture.rates.filter(col("n_copies") != 1)
        .select(*join_keys, "n_copies")
        .distinct()
    )
    override_col = unique_column_name(docs, "drawn")
    copy_col = unique_column_name(docs, "copy")
    copies = array_repeat(lit(0), coalesce(col(override_col)["n_copies"], lit(1)))
    joined_df = with_match(docs, override_col, materialize(overrides), join_keys)
    return joined_df.withColumn(copy_col, explode(copies)).drop(override_col, copy_col)


@dataclass(frozen=True)
class _DescentHistory:
    """Gradient descent steps, which tasks replay to recompute rates instead of storing them.

    Each step has one entry per domain and one for all unlisted sources. The steps of a listed
    source are joined onto its documents.
    """

    n_domains: int
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def design(
        self, posteriors: pa.Array, source_steps: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the design matrix (document by step entry) and the matrix of source steps."""
        is_listed = source_steps.is_valid().to_numpy(zero_copy_only=False)
        posterior_matrix = (
            posteriors.flatten().to_numpy().reshape(len(is_listed), self.n_domains)
        )
        steps = np.zeros((len(is_listed), len(self.steps)))
        steps[is_listed] = (
            source_steps.flatten().to_numpy().reshape(is_listed.sum(), len(self.steps))
        )
        return np.column_stack([posterior_matrix, ~is_listed]), steps

    def rates(self, design_matrix: np.ndarray, source_steps: np.ndarray) -> np.ndarray:
        rates = np.full(len(design_matrix), self.first_rate, float)
        for step, source_step in zip(self.steps, source_steps.T):
            gradient = design_matrix @ step + source_step
            rates = np.clip(rates - gradient, 0, self.max_rate)
        return rates


def _source_type(memberships: DataFrame) -> str:
    return memberships.schema["source"].dataType.simpleString()


def _source_rows(
    memberships: DataFrame, sources: Mapping[str | None, float]
) -> DataFrame:
    if isinstance(sources, SourceTable):
        return sources.rows
    rows = [(source, float(value)) for source, value in sources.items()]
    schema = f"source {_source_type(memberships)}, value double"
    return memberships.sparkSession.createDataFrame(rows, schema)


def _expected_tokens(
    memberships: DataFrame,
    sources: DataFrame,
    history: _DescentHistory,
    store: Materializer,
) -> tuple[np.ndarray, DataFrame]:
    """Return expected token totals per step entry, and ``sources`` with expected ``tokens``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["entry", "source", "tokens"]
        for batch in batches:
            design_matrix, source_steps = history.design(
                batch["posteriors"], batch["steps"]
            )
            tokens = batch["n_tokens"].to_numpy() * history.rates(
                design_matrix, source_steps
            )
            entries = np.arange(history.n_domains + 1)
            null_sources = pa.nulls(len(entries), batch["source"].type)
            yield pa.record_batch(
                [entries, null_sources, tokens @ design_matrix], column_names
            )

            is_listed = design_matrix[:, -1] == 0
            if is_listed.any():
                encoded_sources = pc.dictionary_encode(
                    batch["source"].filter(is_listed), null_encoding="encode"
                )
                sums = np.bincount(
                    encoded_sources.indices.to_numpy(), tokens[is_listed]
                )
                null_entries = pa.nulls(len(sums), pa.int64())
                yield pa.record_batch(
                    [null_entries, encoded_sources.dictionary, sums], column_names
                )

    input_df = memberships.select("source", "n_tokens", "posteriors")
    input_df = join_lookup(
        input_df, sources.select("source", "steps"), ["source"], "left"
    )
    schema = f"entry long, source {_source_type(memberships)}, tokens double"
    passthrough_aggs = [
        first(name, True).alias(name) for name in sources.drop("source").columns
    ]
    totals_df = store(
        input_df.mapInArrow(aggregate_partition, schema)
        .unionByName(sources, allowMissingColumns=True)
        .groupBy("entry", "source")
        .agg(coalesce(F.sum("tokens"), lit(0.0)).alias("tokens"), *passthrough_aggs)
    )
    totals = np.zeros(history.n_domains + 1)
    for entry, tokens in (
        totals_df.filter(isnotnull("entry")).select("entry", "tokens").collect()
    ):
        totals[entry] = tokens
    return totals, totals_df.filter(isnull("entry")).drop("entry")
