"""Lenient parsing of trimmed strings: invalid values become null instead of failing the job.

Spark's casts accept values that are invalid in this feed (``2020`` as a timestamp, ``NaN`` and
``1d`` as numbers), so each cast is guarded by a regex of the accepted formats.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from epitally.functions.numbers import is_finite

_INTEGER = r"^[+-]?+\d++\z"
_DECIMAL = r"^[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?\z"
_SLASH_TIME = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)\z"
_SHORT_YEAR = r"(?<=/)(\d\d )"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign. Accepts ``007`` but not ``28.0``."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm[:ss]``."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_slash_time(text: Column) -> Column:
    """Parse the early reports' ``M/d/yyyy H:mm`` or ``M/d/yy H:mm``, reading ``yy`` as 20yy."""
    with_century = regexp_replace(text, _SHORT_YEAR, "20$1")
    reordered = regexp_replace(with_century, _SLASH_TIME, "$3-$1-$2 $4")
    return when(with_century.rlike(_SLASH_TIME), reordered.try_cast("timestamp_ntz"))
