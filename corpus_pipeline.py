"""From raw documents to token ids: filter, remove copies and repeats, mix, and tokenize.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but
the last preserve the input schema and keep ``n_chars`` up to date. Every stage accepts an empty
DataFrame; other edge cases are documented on the individual stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epitally.llm.mixing import sample_mixture
from epitally.llm.near_duplicates import drop_near_duplicates
from epitally.llm.quality_rules import apply_quality_rules
from epitally.llm.queries import fit_corpus_mixture, read_corpus_table, tokenize_corpus
from epitally.llm.repeated_passages import remove_repeated_passages
from epitally.session import build_session
from epitally.workspace import new_work_folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or heavily stripped texts."""
    return _recompute_n_chars(apply_quality_rules(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Texts without words are retained."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte passage. Rows left empty are retained."""
    return _recompute_n_chars(remove_repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample towards the target source and language weights. Texts without words are dropped."""
    return sample_mixture(docs, fit_corpus_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and verify them by decoding. Null text yields null."""
    return tokenize_corpus(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under the stage name and read back for the next stage.
    ``output_dir`` must be new; it defaults to a work directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
