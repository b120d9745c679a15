"""Shared DataFrame helpers for result columns, bounded samples and scratch tables."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from epitally.operators.lookups import join_lookup
from epitally.session import session_defaults
from epitally.sources.files import FileSystem
from epitally.workspace import new_work_folder

Materializer = Callable[[DataFrame], DataFrame]

SMALL_BATCH_BYTES = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_HASH_RANGE = 1 << 40


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session to send small Arrow batches to Python, unless a size is already set.

    The setting is not restored, because Spark only reads it when the caller triggers an action.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_match(
    df: DataFrame, output_col: str, lookup: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``lookup``, adding the matched row as struct ``output_col`` (null if unmatched).

    ``keys`` maps the lookup's join keys to expressions over ``df``. The keys are aliased to avoid
    collisions with the columns of ``df``.
    """
    aliases = {key: unique_column_name(df, f"match_{key}") for key in keys}
    keyed_df = df.withColumns({aliases[key]: value for key, value in keys.items()})
    struct_lookup = lookup.select(
        *(col(key).alias(alias) for key, alias in aliases.items()),
        struct(*lookup.drop(*keys).columns).alias(output_col),
    )
    return join_lookup(keyed_df, struct_lookup, list(aliases.values()), "left").drop(
        *aliases.values()
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows."""
    row_hash = pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE))
    n_distinct = df.select(approx_count_distinct(row_hash)).first()[0]
    fraction = min(1.0, 1.25 * max_rows / max(n_distinct, 1))
    sample = df.filter(row_hash < int(fraction * _SAMPLE_HASH_RANGE)).distinct()
    return sample.orderBy(row_hash, *df.columns).limit(max_rows)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to the shared work directory and reads it back.

    Stored tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    The tables are deleted when the context exits; checkpoint any result that is needed afterwards.
    """
    scratch_dir = new_work_folder(spark, purpose)

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    try:
        with session_defaults(spark, shuffle_cleanup_conf):
            yield store
    finally:
        FileSystem(spark, scratch_dir).remove_staging(scratch_dir)
