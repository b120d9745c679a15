"""Resolve country renames to keep each national time series continuous."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, zeroifnull

from epitally.operators.graphs import find_cycle_minima, find_roots
from epitally.operators.lookups import join_lookup


def resolve_renames(renames: DataFrame) -> DataFrame:
    """Follow ``old_name`` to ``new_name`` to get each name's ``current_name`` and ``n_steps``.

    A rename chain ends at a name that was never renamed or, if it enters a cycle, at the smallest
    name in that cycle.
    """
    edges = renames.select(
        col("old_name").alias("node"), col("new_name").alias("parent")
    )
    nodes = edges.select(explode(array("node", "parent")).alias("node")).distinct()
    forest = nodes.join(
        edges.join(find_cycle_minima(edges), "node", "left_anti"), "node", "left"
    )
    return find_roots(forest).toDF("country_region", "current_name", "n_steps")


def with_current_names(df: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Add ``current_name`` and ``n_steps``. Unmapped or null country names are left unchanged."""
    return join_lookup(df, name_mapping, ["country_region"], "left").withColumns(
        {
            "current_name": coalesce("current_name", "country_region"),
            "n_steps": zeroifnull("n_steps"),
        }
    )
