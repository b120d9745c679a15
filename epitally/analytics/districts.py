"""City and county case counts, read from raw reports because the standard load drops the column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, isnotnull, lag, lit

from epitally.functions.text import trimmed
from epitally.operators.conform import apply_schema
from epitally.operators.deliveries import field_index
from epitally.schema import LABEL_COLUMNS

DISTRICT_HEADER = "District"


def district_daily_cases(conformed: DataFrame) -> DataFrame:
    """Compute cumulative and new cases per district and report date from conformed raw lines."""
    district_key = (*LABEL_COLUMNS, "district")
    district_window = Window.partitionBy(*district_key).orderBy("report_date")
    return (
        apply_schema(conformed)
        .withColumn(
            "district", trimmed(get("fields", field_index(lit(DISTRICT_HEADER))))
        )
        .filter(isnotnull("district"))
        .groupBy(*district_key, "report_date")
        .agg(F.max("confirmed").alias("confirmed"))
        .filter(col("confirmed") >= 0)
        .withColumns(
            {
                "new_cases": col("confirmed").cast("long")
                - lag("confirmed").over(district_window),
                "gap_days": datediff(
                    "report_date", lag("report_date").over(district_window)
                ),
            }
        )
    )
