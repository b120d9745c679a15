"""Canonical report schemas and the grouping keys used by the jobs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The nine report columns. Timestamps are timezone-naive and represent UTC, so results do not depend
# on the session time zone.
REPORT_SCHEMA = StructType(
    [
        StructField("province_state", StringType()),
        StructField("country_region", StringType()),
        StructField("last_update", TimestampNTZType()),
        StructField("confirmed", IntegerType()),
        StructField("deaths", IntegerType()),
        StructField("lat", DoubleType()),
        StructField("long_", DoubleType()),
        StructField("incident_rate", DoubleType()),
        StructField("case_fatality_ratio", DoubleType()),
    ]
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.names)
DATED_REPORT_COLUMNS = ("report_date", *REPORT_COLUMNS)

# A lake row as passed between jobs: the report columns plus the report date and load timestamp.
LOADED_REPORT_SCHEMA = StructType(
    [
        StructField("report_date", DateType()),
        *REPORT_SCHEMA,
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# A correction to one place's row in a past report.
REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("withdrawn", BooleanType()),
        StructField("report_date", DateType()),
        *REPORT_SCHEMA,
    ]
)

LABEL_COLUMNS = ("country_region", "province_state")
POINT_COLUMNS = ("lat", "long_")
# A place is the finest geographic grain in the lake. All four key columns are nullable.
PLACE_KEY = (*LABEL_COLUMNS, *POINT_COLUMNS)
# A location is the dashboard's grain: a series key with its filled province label.
LOCATION_KEY = ("coordinates", "province_state")
