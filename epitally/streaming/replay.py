"""Replay a stored table through a streaming job to backfill it from historical data."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.types import StructType

from epitally.functions.dates import moment
from epitally.streaming.runner import read_inbox

Result = TypeVar("Result")

# A time slice often comes from only a few input files. Cap the file size to avoid idle cores.
_ROWS_PER_FILE = 250_000


def split_by_time(rows: DataFrame, time_column: str, n_slices: int) -> list[DataFrame]:
    """Split rows into roughly equal time slices, oldest first. Equal timestamps share a slice."""
    if n_slices == 1:
        return [rows]
    timestamp = col(time_column)
    quantiles = [n / n_slices for n in range(1, n_slices)]
    boundaries = rows.agg(percentile_approx(timestamp, quantiles)).first()[0] or []
    slices = []
    for boundary in map(moment, sorted(set(boundaries))):
        slices.append(rows.filter(timestamp <= boundary))
        rows = rows.filter(timestamp > boundary)
    return [*slices, rows]


def replay(
    slices: list[DataFrame],
    input_dir: str,
    schema: StructType,
    job: Callable[[DataFrame], Result],
) -> Result:
    """Append each slice to ``input_dir`` and run ``job`` on the stream; return the last result.

    The job stops after each slice and resumes from its checkpoint.
    """
    for slice_df in slices:
        writer = slice_df.select(*schema.names).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.mode("append").parquet(input_dir)
        result = job(read_inbox(slice_df.sparkSession, input_dir, schema))
    return result
