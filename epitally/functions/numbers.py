"""Arithmetic that does not raise on invalid values, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, pmod, try_subtract, when

PER_100K = 100_000.0


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def increment(current: Column | str, previous: Column | str) -> Column:
    """Return ``current - previous``, or null if either is null or the result overflows."""
    return try_subtract(current, previous)


def positive_part(number: Column | str) -> Column:
    """Clamp negative values to zero. Null is treated as zero."""
    return greatest(number, lit(0))


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide by a positive divisor using only integer arithmetic."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def implied_population(confirmed: Column, incident_rate: Column) -> Column:
    """Derive population from a count and its rate per 100,000; null unless both are positive."""
    is_valid = (confirmed > 0) & (incident_rate > 0) & is_finite(incident_rate)
    return when(is_valid, PER_100K * confirmed / incident_rate)
