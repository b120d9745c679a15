"""Collapse duplicate rows into counts, and expand counts back into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    struct,
    to_json,
)

from epitally.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def count_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    """Deduplicate rows, storing each row's number of occurrences in ``count_column``.

    Grouping normalizes -0.0 to 0.0, so floating-point columns are grouped by their JSON encoding.
    """
    float_columns = [
        name for name, dtype in df.dtypes if "double" in dtype or "float" in dtype
    ]
    json_keys = [to_json(struct(*float_columns))] if float_columns else []
    return (
        df.groupBy(*df.drop(*float_columns).columns, *json_keys)
        .agg(
            count("*").alias(count_column),
            *(first(name).alias(name) for name in float_columns),
        )
        .select(*df.columns, count_column)
    )


def repeat_rows(df: DataFrame, count_column: str, number: str = "copy") -> DataFrame:
    """Repeat each row by its ``count_column`` value, with a zero-based copy index in ``number``.

    Copies are generated in chunks distributed across all tasks, so one row can expand to billions.
    """
    last_index = col(count_column) - 1
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK))
    chunk_end = least(col("_chunk") + _COPIES_PER_CHUNK - 1, last_index)
    return (
        df.filter(col(count_column) > 0)
        .withColumn("_chunk", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_chunk")
        .withColumn(number, explode(sequence("_chunk", chunk_end)))
        .drop("_chunk")
    )
