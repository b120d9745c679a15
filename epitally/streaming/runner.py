"""Read a directory as a stream and process all data that has arrived since the last run."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from epitally.session import session_defaults, session_settings, get_shuffle_partitions

_ROWS_PER_STATE_PARTITION = 250_000
_STATE_STORE = "spark.sql.streaming.stateStore"
# State grows with the number of places, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return disable_max_file_age(reader).parquet(input_dir)


def disable_max_file_age(reader: DataStreamReader) -> DataStreamReader:
    """Accept new files of any age. By default, Spark skips those a week older than the newest."""
    return reader.option("maxFileAge", "36500d")


def limit_state_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Cap state partitions for streams started in this context, based on the size of ``rows``.

    AQE cannot coalesce state partitions, and each one writes files in every batch.
    """
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, rows.count() // _ROWS_PER_STATE_PARTITION
    )
    n_partitions = min(target_partitions, get_shuffle_partitions(spark))
    return session_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})


def drain(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available data with ``on_batch``, then stop.

    Progress is saved in ``checkpoint``. A failed batch is retried with the same batch ID, so
    ``on_batch`` must be idempotent and overwrite any earlier output for that ID.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with session_defaults(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
        query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
