"""Read the feed from a directory of Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from epitally.schema import LOADED_REPORT_SCHEMA, REPORT_COLUMNS, REVISION_SCHEMA


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_DEGREES = DoubleType()

TABLE_SCHEMAS = {
    # One row per delivered file, and one row per line after its header.
    "report_files": _build_schema(
        file_id=_ID, file_name=_TEXT, header_line=_TEXT, landed_at=_TIME
    ),
    "report_lines": _build_schema(line_id=_ID, file_id=_ID, line_text=_TEXT),
    "clean_rows": _build_schema(
        report_year=IntegerType(), **dict.fromkeys(REPORT_COLUMNS, _TEXT)
    ),
    "lake_reports": LOADED_REPORT_SCHEMA,
    "report_revisions": REVISION_SCHEMA,
    # Dashboard searches by place name, with the user's coordinates.
    "dashboard_lookups": _build_schema(
        lookup_id=_ID, asked_at=_TIME, place_name=_TEXT, lat=_DEGREES, long_=_DEGREES
    ),
    "country_renames": _build_schema(old_name=_TEXT, new_name=_TEXT),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
