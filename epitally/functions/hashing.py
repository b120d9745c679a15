"""Row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since Spark's hashes skip nulls."""
    return xxhash64(*columns, *map(isnull, columns))
