"""Publish datasets and expose them to SQL clients as tables and views.

The catalog is given absolute paths because it resolves relative ones against its warehouse.
"""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.dates import event_date, week_start
from epitally.sources.files import (
    absolute_path,
    batched_listing,
    gathered_by,
    get_parquet_codec,
)

# A _SUCCESS marker among the Parquet files breaks warehouses that load a dataset by wildcard.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def overwrite_dataset(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads it back.

    ``files`` sets the number of output files. It adds a shuffle so that upstream stages keep their
    parallelism, even when writing a single file.
    """
    output_df = df if files is None else df.repartition(files)
    writer = output_df.write.mode("overwrite").options(**_NO_SUCCESS_MARKER)
    writer.parquet(path, compression=get_parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": absolute_path(spark, location)},
    )


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create or replace an external table over a Parquet directory, inferring its schema."""
    _drop_external_table(spark, name)
    return spark.catalog.createTable(
        name, path=absolute_path(spark, path), source="parquet"
    )


def publish_partitioned_table(
    df: DataFrame,
    name: str,
    path: str,
    time_column: str = "last_update",
    partition_column: str = "update_date",
) -> DataFrame:
    """Create or replace a table partitioned by the date of ``time_column``.

    All existing rows are replaced, and a query for one date scans only that partition. Writes
    alternate between ``path`` and a sibling directory (blue/green). The new table is fully written
    to the inactive one and then renamed, so the old table stays queryable until the swap, or if the
    write fails.
    """
    spark = df.sparkSession
    path = absolute_path(spark, path)
    staging_table = f"{name}_next"
    if _is_registered(spark, name) and unquote(
        _get_table_location(spark, name)
    ) == unquote(path):
        path += "_twin"
    _drop_external_table(spark, staging_table)
    # Rebalance by week so a series' consecutive rows stay adjacent and the shuffle compresses well.
    weekly_df = df.withColumn(partition_column, week_start(time_column))
    with gathered_by(weekly_df, partition_column) as rebalanced_df, batched_listing(
        spark
    ):
        daily_df = rebalanced_df.withColumn(partition_column, event_date(time_column))
        writer = (
            daily_df.write.format("parquet")
            .mode("overwrite")
            .partitionBy(partition_column)
        )
        writer = writer.options(partitionOverwriteMode="static", **_NO_SUCCESS_MARKER)
        writer.saveAsTable(
            staging_table, path=path, compression=get_parquet_codec(spark)
        )
    _drop_external_table(spark, name)
    rename_sql = "ALTER TABLE IDENTIFIER(:successor) RENAME TO IDENTIFIER(:name)"
    spark.sql(rename_sql, args={"successor": staging_table, "name": name})
    return spark.table(name)


def point_view(spark: SparkSession, name: str, table: str) -> None:
    """Create or alter the permanent view ``name`` to select from ``table``, never dropping it."""
    quoted = ".".join("`" + part.replace("`", "``") + "`" for part in table.split("."))
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW IDENTIFIER(:name) AS SELECT * FROM {quoted}",
        args={"name": name},
    )


def query_view(
    df: DataFrame,
    name: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and run a statement with ``:named`` parameters."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement, args=dict(parameters or {}))


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if _is_registered(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def _is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether the table exists, raising ``ValueError`` if it is not external.

    Dropping an external table leaves its files, but dropping a managed table would delete them.
    """
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is no external table, so it is not replaced"
        )
    return exists


def _get_table_location(spark: SparkSession, name: str) -> str:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    return absolute_path(
        spark, {row.col_name: row.data_type for row in details}["Location"]
    )
