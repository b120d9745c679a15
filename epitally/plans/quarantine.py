"""Split raw lines into valid typed rows and invalid lines quarantined for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer, isnotnull, when

from epitally.operators.conform import apply_schema, conform_current
from epitally.quality.raw import with_faults
from epitally.schema import DATED_REPORT_COLUMNS


def quarantine_bad_lines(
    files: DataFrame, lines: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate and write the current, accepted reports; return accepted and quarantined rows.

    Valid lines are cast and written to the ``verdict=accepted`` partition under ``output_path``.
    Invalid lines go to ``verdict=quarantined`` with their raw text, one row per fault. A single
    write produces both partitions, so each line is parsed once and lands in exactly one of them.
    """
    is_invalid = isnotnull("fault")
    validated_df = (
        apply_schema(with_faults(conform_current(files, lines)))
        .select("line_id", *DATED_REPORT_COLUMNS, inline_outer("faults"), "line_text")
        .withColumns(
            {
                "line_text": when(is_invalid, col("line_text")),
                "verdict": when(is_invalid, "quarantined").otherwise("accepted"),
            }
        )
    )
    writer = validated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict").parquet(output_path)
    stored_df = files.sparkSession.read.schema(validated_df.schema).parquet(output_path)
    accepted_df = stored_df.filter(col("verdict") == "accepted")
    quarantined_df = stored_df.filter(col("verdict") == "quarantined")
    return (
        accepted_df.select("line_id", *DATED_REPORT_COLUMNS),
        quarantined_df.select(
            "line_id", "fault", "report_date", "bad_text", "line_text"
        ),
    )
