"""Data quality checks on raw deliveries, given as a ``files`` table and a ``lines`` table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    equal_null,
    every,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    year,
    zeroifnull,
)

from epitally.functions.text import csv_fields, is_blank, trimmed
from epitally.layouts import known_header_aliases
from epitally.operators.conform import (
    apply_schema,
    conform_current,
    conform_fields,
    parse_delivery_lines,
    build_typed_columns,
)
from epitally.operators.deliveries import (
    DELIVERY_ORDER,
    validate_headers_by_date,
    with_delivery_metadata,
    is_accepted,
    is_current,
)
from epitally.operators.lookups import join_lookup
from epitally.schema import PLACE_KEY


def validate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's validation status and its blank, short, long and duplicate line counts."""
    deliveries = validate_headers_by_date(files)
    line_text = col("line_text")
    line_stats = lines.select(
        "file_id",
        unhex(sha2(line_text, 256)).alias("digest"),
        when(~is_blank(line_text), size(csv_fields(line_text))).alias("n_fields"),
    )
    distinct_lines = join_lookup(
        line_stats.groupBy(*line_stats.columns).agg(F.count("*").alias("copies")),
        deliveries.select("file_id", size("header").alias("header_width")),
        ["file_id"],
    ).withColumn("surplus", col("n_fields") - col("header_width"))
    occurrences = col("copies")
    field_count_diff = col("surplus")
    counts = {
        "n_lines": occurrences,
        "n_blank": when(field_count_diff.isNull(), occurrences),
        "n_short": when(field_count_diff < 0, occurrences),
        "n_long": when(field_count_diff > 0, occurrences),
        "n_repeated": when(field_count_diff.isNotNull(), occurrences - 1),
    }
    file_counts = distinct_lines.groupBy("file_id").agg(
        *(F.sum(n).alias(name) for name, n in counts.items())
    )
    is_report = isnotnull("report_date")
    status = (
        when(~is_report, "not_report")
        .when(~is_current(), "superseded")
        .when(~is_accepted(), "rejected")
        .when(col("n_lines") == col("n_blank"), "empty")
        .otherwise("ok")
    )
    return (
        deliveries.join(file_counts, "file_id", "left")
        .fillna(0, list(counts))
        .select(
            "file_id",
            "report_date",
            status.alias("status"),
            when(is_report, size("missing_columns")).alias("n_missing_columns"),
            *counts,
        )
    )


def row_count_audit(conformed: DataFrame) -> DataFrame:
    """Count conformed rows per year, and the timestamps, case counts and coordinates that parse."""
    typed_rows = apply_schema(
        conformed.withColumn("has_time_text", isnotnull("last_update"))
    )
    counts = {
        "n_rows": F.count("*"),
        "n_timed": F.count("last_update"),
        "n_time_lost": count_if(col("has_time_text") & isnull("last_update")),
        "n_counted": F.count("confirmed"),
        "n_located": count_if(isnotnull("lat") & isnotnull("long_")),
    }
    return (
        typed_rows.groupBy("report_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(year("report_date").alias("report_year"))
        .agg(
            F.count("*").alias("n_dates"), *(F.sum(name).alias(name) for name in counts)
        )
    )


def with_faults(conformed: DataFrame) -> DataFrame:
    """Add a ``faults`` array of (``fault``, ``bad_text``) for errors that lenient casts hide."""

    def build_fault(name: str, bad_text: Column, condition: Column) -> Column:
        return when(
            condition, struct(lit(name).alias("fault"), bad_text.alias("bad_text"))
        )

    field_count_mismatch = size("fields") != size("header")
    cast_failures = [
        build_fault(name, col(name), isnotnull(name) & typed_col.isNull())
        for name, typed_col in build_typed_columns().items()
    ]
    faults = array(
        build_fault("field_count", lit(None).cast("string"), field_count_mismatch),
        *cast_failures,
    )
    return conformed.withColumn("faults", array_compact(faults))


def redelivery_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the places that each redelivery of a report added, removed or changed counts for.

    Only dates with multiple accepted deliveries are parsed. Each delivery's lines are exploded into
    the new side of its own diff and the old side of the next, so one groupBy replaces a self-join.
    """
    delivery_window = Window.partitionBy("report_date").orderBy(*DELIVERY_ORDER)

    def build_role(comparison_id: Column, is_new: bool) -> Column:
        return struct(comparison_id.alias("compared_in"), lit(is_new).alias("is_new"))

    roles = array(
        build_role(when(row_number().over(delivery_window) > 1, col("file_id")), True),
        build_role(lead("file_id").over(delivery_window), False),
    )
    deliveries_to_compare = (
        validate_headers_by_date(files)
        .filter(is_accepted())
        .withColumn("roles", roles)
        .withColumn(
            "roles", F.filter("roles", lambda role: role["compared_in"].isNotNull())
        )
        .filter(size("roles") > 0)
    )
    lines_to_compare = join_lookup(
        lines, deliveries_to_compare, ["file_id"], "left_semi"
    )
    is_new = col("is_new")
    measure_aggs = {
        f"{side}_{measure}": F.max(when(side_filter, col(measure)))
        for measure in ("confirmed", "deaths")
        for side, side_filter in (("old", ~is_new), ("new", is_new))
    }
    is_unchanged = equal_null("old_confirmed", "new_confirmed") & equal_null(
        "old_deaths", "new_deaths"
    )
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(~is_unchanged, "changed")
    )
    return (
        apply_schema(
            conform_fields(
                parse_delivery_lines(lines_to_compare, deliveries_to_compare)
            )
        )
        .select("*", inline("roles"))
        .groupBy(col("compared_in").alias("file_id"), "report_date", *PLACE_KEY)
        .agg(
            every(is_new).alias("only_new"),
            every(~is_new).alias("only_old"),
            *(expr.alias(name) for name, expr in measure_aggs.items()),
        )
        .select(
            "file_id",
            "report_date",
            *PLACE_KEY,
            change_type.alias("change"),
            *measure_aggs,
        )
        .filter(isnotnull("change"))
    )


def reconcile_raw_and_lake(
    files: DataFrame, lines: DataFrame, reports: DataFrame, start: date, end: date
) -> DataFrame:
    """Count raw and lake rows, and matching, mismatched and missing places, per calendar day."""
    columns = ("report_date", *PLACE_KEY, "confirmed")
    raw_rows = apply_schema(conform_current(files, lines)).select(
        *columns, lit(True).alias("is_raw")
    )
    combined_rows = raw_rows.union(reports.select(*columns, lit(False)))
    is_raw = col("is_raw")
    place_counts = (
        combined_rows.filter(col("report_date").between(start, end))
        .groupBy("report_date", *PLACE_KEY)
        .agg(
            count_if(is_raw).alias("raw_rows"),
            count_if(~is_raw).alias("lake_rows"),
            equal_null(
                F.max(when(is_raw, col("confirmed"))),
                F.max(when(~is_raw, col("confirmed"))),
            ).alias("agrees"),
        )
    )
    in_raw = col("raw_rows") > 0
    in_lake = col("lake_rows") > 0
    daily_counts = place_counts.groupBy("report_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("lake_rows").alias("lake_rows"),
        count_if(~in_lake).alias("only_raw"),
        count_if(~in_raw).alias("only_lake"),
        count_if(in_raw & in_lake & col("agrees")).alias("agreeing"),
        count_if(in_raw & in_lake & ~col("agrees")).alias("differing"),
    )
    date_spine = reports.sparkSession.tvf.explode(sequence(lit(start), lit(end)))
    return (
        date_spine.toDF("report_date")
        .join(daily_counts, "report_date", "left")
        .fillna(0)
    )


def source_column_coverage(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the date range and populated value count of every header name used in a report.

    A name without a ``uniform_column`` is either dropped during ingestion or indicates schema
    drift. All deliveries of a report are included, even superseded, rejected or empty ones.
    """
    alias_to_column = {
        name: column
        for column, aliases in known_header_aliases().items()
        for name in aliases
    }
    column_mapping = map_from_arrays(
        lit(list(alias_to_column)), lit(list(alias_to_column.values()))
    )
    report_files = with_delivery_metadata(files).filter(isnotnull("report_date"))
    line_text = col("line_text")
    field_counts = (
        lines.filter(~is_blank(line_text))
        .select("file_id", posexplode(csv_fields(line_text)).alias("position", "field"))
        .groupBy("file_id", "position")
        .agg(
            F.count("*").alias("n_lines"),
            F.count(trimmed(col("field"))).alias("n_filled"),
        )
    )
    header_names = report_files.select(
        "*", posexplode("header").alias("position", "header_name")
    )
    return (
        header_names.join(field_counts, ["file_id", "position"], "left")
        # Every line has a first field, so the max is the file's non-blank line count.
        # Fields missing from short lines count as empty.
        .withColumn("n_fields", F.max("n_lines").over(Window.partitionBy("file_id")))
        .groupBy(
            "header_name", column_mapping[col("header_name")].alias("uniform_column")
        )
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count_distinct("report_date").alias("n_dates"),
            zeroifnull(F.sum("n_fields")).alias("n_fields"),
            zeroifnull(F.sum("n_filled")).alias("n_filled"),
        )
    )
