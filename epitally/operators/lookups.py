"""Skew-resistant lookup joins and group aggregates that avoid sending a hot key to a single task.

Adaptive execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on the partitioning. These operators do not depend on that optimization.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from epitally.operators.joins import join_null_safe
from epitally.operators.segments import find_segment_boundaries
from epitally.session import get_shuffle_partitions

MAX_BROADCAST_ROWS_SETTING = "spark.epitally.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES_SETTING = "spark.epitally.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

_SLOT_BYTES = 8
# Bloom filter size in 64-bit words. It is independent of the key count, so it is safe to broadcast.
_SIEVE_WORDS = 1 << 19


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a ``lookup`` that has only a few rows per join key, using null-safe equality.

    The lookup is measured and broadcast if it is small enough. Otherwise, only its rows for the few
    hot keys are broadcast and the rest are shuffled; if even those are too large, the hot keys are
    salted. Materialize the lookup first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, broadcast(lookup), keys, how)
    boundaries = find_segment_boundaries(rows, keys, order=keys)
    if boundaries is None:
        return join_null_safe(rows, lookup, keys, how)

    hot_keys = broadcast(boundaries.table.select(*keys))
    non_skewed = join_null_safe(
        join_null_safe(rows, hot_keys, keys, "left_anti"), lookup, keys, how
    )
    rows, lookup = (
        join_null_safe(side, hot_keys, keys, "left_semi") for side in (rows, lookup)
    )
    if fits_broadcast(lookup):
        return non_skewed.union(join_null_safe(rows, broadcast(lookup), keys, how))
    n_salts = get_shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("_salt", spark_partition_id() % n_salts)
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    return non_skewed.union(
        join_null_safe(rows, lookup, [*keys, "_salt"], how).drop("_salt")
    )


def anti_join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``lookup``, using null-safe equality.

    If the lookup is too large to broadcast, a single-hash Bloom filter of its keys is broadcast
    instead. Only rows that pass the filter can match, so only they are shuffled and compared.
    """
    lookup = lookup.select(*keys)
    if fits_broadcast(lookup):
        return join_null_safe(rows, broadcast(lookup), keys, "left_anti")
    # Equal values of different types hash differently, so the Bloom filter cannot be used.
    if rows.select(*keys).dtypes != lookup.dtypes:
        return join_lookup(rows, lookup, keys, "left_anti")

    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed = rows.join(broadcast(bloom), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) != 0
    unmatched, candidates = (
        probed.filter(cond).drop(*bloom.columns) for cond in (~may_match, may_match)
    )
    return unmatched.union(join_lookup(candidates, lookup, keys, "left_anti"))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` once and return whether it fits the session's broadcast row and byte limits."""
    conf = df.sparkSession.conf
    max_rows = int(
        conf.get(MAX_BROADCAST_ROWS_SETTING, None) or DEFAULT_MAX_BROADCAST_ROWS
    )
    max_bytes = int(
        conf.get(MAX_BROADCAST_BYTES_SETTING, None) or DEFAULT_MAX_BROADCAST_BYTES
    )
    row_bytes = sum(
        _estimate_bytes(df[index], field.dataType)
        for index, field in enumerate(df.schema)
    )
    n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= max_rows and (n_bytes or 0) <= max_bytes


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size within a row, in bytes."""
    slot = lit(_SLOT_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind), slot
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value, slot, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return coalesce(array_bytes, slot)
    if isinstance(kind, StringType | BinaryType):
        return slot + zeroifnull(octet_length(value))
    return slot


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, like an unordered window over non-null ``keys``.

    Each aggregate pairs a function that can merge its own partial results (``sum``, ``min``,
    ``max``) with the value to aggregate. Groups are salted by the ``spread_by`` columns, which
    should vary within a group; only the per-salt partial results, at most one per task, are merged.
    """
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(n_salts)))
    by_group = Window.partitionBy(*keys)
    per_salt = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_fn(col(name)).over(by_group)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return salted.join(per_salt, [*keys, "_salt"]).select(*rows.columns, *aggregates)
