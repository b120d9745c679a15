"""Job entry points, each run on a directory of Parquet tables as ``query(spark, data_dir)``.

The directory contains the input tables: ``report_files`` and ``report_lines`` (the deliveries),
``clean_rows``, ``lake_reports``, ``report_revisions``, ``dashboard_lookups`` and
``country_renames``. A query that writes output does so in a new directory under
``spark.checkpoint.dir``, then reads it back and returns it. ``data_dir`` is never modified.
"""
