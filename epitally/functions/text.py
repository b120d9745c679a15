"""Expressions for trimming strings and splitting CSV records stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Characters trimmed from values: the space and all control characters below it.
PADDING = "".join(map(chr, range(0x21)))
_FIRST_VISIBLE = chr(0x21)

# Possessive quantifiers keep matching linear and avoid stack overflows on multi-kilobyte fields.
_FIELD_AND_COMMA = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trimmed(text: Column) -> Column:
    """Trim padding from both ends, returning null if the result is empty."""
    # Fast path: few values are padded, and checking both ends is much cheaper than trimming.
    is_trimmed = (text >= _FIRST_VISIBLE) & (substring(text, -1, 1) >= _FIRST_VISIBLE)
    return when(is_trimmed, text).otherwise(null_if_empty(btrim(text, lit(PADDING))))


def normalize_name(name: Column) -> Column:
    """Trim spaces and lowercase a name for lookup, returning null if the result is empty."""
    return null_if_empty(lower(trim(name)))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only padding."""
    return ~text.rlike(r"[^\x00-\x20]")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors put at the start of a file."""
    return regexp_replace(text, r"^\uFEFF", "")


def csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields.

    Unlike ``from_csv``, this needs no schema and preserves the field count, so lines with missing
    or extra fields can be detected. Most records contain no quotes and use a plain split.
    """
    quoted = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    return when(record.contains('"'), transform(quoted, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
