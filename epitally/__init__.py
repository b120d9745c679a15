"""Spark jobs for a feed of daily reports with cumulative case counts.

The feed delivers one CSV per day, and its schema changes over time. This package loads the files
into a typed Parquet lake, converts the cumulative counts to increments, and publishes the tables
behind a monitoring dashboard.
"""

__version__ = "0.1.0"
