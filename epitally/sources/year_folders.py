"""Read and write the clean zone (normalized CSV) and typed zone (Parquet), partitioned by year.

Writes use dynamic partition overwrite, so rerunning a year is idempotent. Any partition listed in
``years`` that receives no rows is truncated. With ``append``, rows are added to the existing
partitions instead, and the caller is responsible for avoiding duplicates.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from epitally.operators.conform import apply_schema, trim_values
from epitally.schema import REPORT_COLUMNS, REPORT_SCHEMA
from epitally.sources.files import FileSystem
from epitally.sources.raw_zone import CSV_DIALECT

_YEAR_FIELD = StructField("report_year", IntegerType())
# report_date comes last, so files with only the nine report columns are read with a null date.
_CLEAN_COLUMNS = (*REPORT_COLUMNS, "report_date")
_CLEAN_CSV_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "lineSep": "\n"}
# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_CSV_FILE = 2_000_000


def write_clean_zone(
    rows: DataFrame, root: str, years: Collection[int] = (), *, append: bool = False
) -> dict[int, int]:
    """Write string columns as CSV with headers, partitioned by ``report_year``.

    ``report_date`` is optional. Returns the number of rows written for each year in ``years``.
    """
    if "report_date" not in rows.columns:
        rows = rows.withColumn("report_date", lit(None).cast("date"))
    options = {
        **_CLEAN_CSV_OPTIONS,
        "format": "csv",
        "maxRecordsPerFile": _ROWS_PER_CSV_FILE,
    }
    return _write_year_partitions(
        rows.select(*_CLEAN_COLUMNS, _YEAR_FIELD.name), root, years, append, **options
    )


def read_clean_zone(
    spark: SparkSession, root: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the clean zone with report columns as strings, optionally pruned to ``years``."""
    schema = StructType(
        [*(StructField(name, StringType()) for name in _CLEAN_COLUMNS), _YEAR_FIELD]
    )
    rows = spark.read.schema(schema).options(**_CLEAN_CSV_OPTIONS).csv(root)
    rows = rows.withColumn("report_date", col("report_date").try_cast("date"))
    return rows if years is None else rows.filter(col(_YEAR_FIELD.name).isin(*years))


def scan_typed_csv(
    spark: SparkSession, root: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read CSV files with the nine report columns in canonical order and apply the report schema.

    Columns are matched by position, ignoring header names. Malformed values do not fail the scan.
    """
    return apply_schema(trim_values(read_clean_zone(spark, root, years)))


def write_typed_zone(
    rows: DataFrame, root: str, years: Collection[int] = (), *, append: bool = False
) -> None:
    """Write typed rows as Parquet, partitioned by ``report_year``."""
    _write_year_partitions(rows, root, years, append, format="parquet")


def read_typed_zone(spark: SparkSession, root: str) -> DataFrame:
    """Read all year partitions of the typed zone."""
    rows = spark.read.schema(StructType([*REPORT_SCHEMA, _YEAR_FIELD])).parquet(root)
    return rows.select(_YEAR_FIELD.name, *REPORT_COLUMNS)


def list_stored_years(spark: SparkSession, root: str) -> list[int]:
    """Return the years that have a partition directory under ``root``."""
    partitions = (
        name.partition("=") for name in FileSystem(spark, root).children(root)
    )
    return [
        int(year)
        for column, _, year in partitions
        if column == _YEAR_FIELD.name and year.isdigit()
    ]


def _write_year_partitions(
    rows: DataFrame, root: str, years: Collection[int], append: bool, **options: object
) -> dict[int, int]:
    observation = Observation()
    count_exprs = [
        count_if(col(_YEAR_FIELD.name) == year).alias(str(year)) for year in set(years)
    ]
    writer = (
        rows.observe(observation, *count_exprs) if years else rows
    ).write.partitionBy(_YEAR_FIELD.name)
    mode = "append" if append else "overwrite"
    writer.save(root, mode=mode, partitionOverwriteMode="dynamic", **options)
    row_counts = {year: observation.get.get(str(year), 0) for year in sorted(years)}
    for year in list_stored_years(rows.sparkSession, root):
        if row_counts.get(year) == 0 and not append:
            empty_df = rows.drop(_YEAR_FIELD.name).limit(0)
            empty_df.write.save(
                f"{root}/{_YEAR_FIELD.name}={year}", mode="overwrite", **options
            )
    return row_counts
