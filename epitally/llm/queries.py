"""Queries that run each operator on a directory of Parquet tables with production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from epitally.llm import mixing, search, tokens
from epitally.llm.language import identify_language, train_language_model
from epitally.llm.main_text import extract_main_text, train_extractor
from epitally.llm.near_duplicates import near_duplicate_groups
from epitally.llm.page_layouts import generate_synthetic_pages
from epitally.llm.quality_classifier import score_quality, train_quality_model
from epitally.llm.quality_rules import BASE_COUNTS, evaluate_quality_rules
from epitally.llm.repeated_passages import with_repeated_spans
from epitally.sources.tables import table_path

# The mixture keeps this fraction of the tokens and weights languages and sources by their size
# raised to this exponent, which upweights the small ones without repeating any document.
MIX_TOKEN_SHARE = 0.6
MIX_EXPONENT = 0.7

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language, its posterior, sampling rate and copy count."""
    mixture = fit_corpus_mixture(read_corpus_table(spark, data_dir, "documents"))
    domains = array(*map(lit, mixture.targets.domains)).cast("array<string>")
    argmax_position = array_position("posteriors", array_max("posteriors")).cast("int")
    return mixture.rates.select(
        "doc_id",
        "source",
        when(col("n_tokens") > 0, get(domains, argmax_position - 1)).alias("domain"),
        array_max("posteriors").alias("posterior"),
        "n_tokens",
        "rate",
        "n_copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, ranked by integer inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = search.integer_vectors(embeddings, "vec_id", "embedding", scale=256)
    neighbours = search.top_k(
        search.build_block_index(vectors), vectors.filter("id % 50 = 0"), k=5
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans that repeat 100+ earlier bytes, and hash the remaining text."""
    with_spans = with_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    zero = lit(0).cast("long")
    return with_spans.select(
        "doc_id",
        coalesce(octet_length("text"), zero).alias("n_bytes"),
        aggregate("spans", zero, lambda acc, span: acc + span.end - span.start).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic pages."""
    model = train_extractor(generate_synthetic_pages(spark))
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"), model)
    return pages.select("page_id", "url", "text", "n_chars")


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = tokenize_corpus(docs, model_path)
    return encoded.select("doc_id", "n_tokens", "token_ids", "decodes_to_text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the non-held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality rule results, using ``source`` as the host."""
    return evaluate_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_words_left",
    )


def fit_corpus_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit a mixture with temperature-scaled weights for sources and predicted languages."""
    model = mixing.train_domain_model(docs, "lang")
    memberships = mixing.domain_memberships(docs, model)
    weights = mixing.tempered_weights(memberships, model, MIX_EXPONENT)
    return mixing.fit_mixture(memberships, model, weights, MIX_TOKEN_SHARE)


def tokenize_corpus(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``decodes_to_text`` round-trip flag."""
    vocabulary = tokens.load_vocabulary(model_path)
    summary_cols = {
        "n_tokens": coalesce(array_size("token_ids"), lit(0)),
        "decodes_to_text": tokens.decode("token_ids", vocabulary).eqNullSafe(
            col("text")
        ),
    }
    return tokens.encode(docs, vocabulary).withColumns(summary_cols).drop("text")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    """Flag the one third of documents that are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
