"""Rule-based quality filtering: per-document counts and per-host boilerplate line removal."""

import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    xxhash64,
)

from epitally.llm.arrays import iter_bytes
from epitally.llm.frames import scratch_tables, unique_column_name, with_match
from epitally.llm.words import count_repeated_words, hash_words, iter_word_chunks
from epitally.operators.lookups import join_lookup
from epitally.workspace import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_ZEROS = re.compile(b"00+")
_LINES_TYPE = pa.list_(
    pa.struct({"number": pa.int32(), "line": pa.int64(), "n_line_words": pa.int64()})
)
_PROFILE_TYPE = pa.struct(
    {**dict.fromkeys(BASE_COUNTS, pa.int64()), "lines": _LINES_TYPE}
)
_PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<number: int, line: long, n_line_words: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. A line is boilerplate for a host if it
    appears in more than ``max_line_documents`` of that host's documents, regardless of host size.
    A document is ``depleted`` if under ``min_left_percent`` of its words remain after removing
    boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    min_left_percent: int = 40


def evaluate_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the counts and rule results for each row, without shuffling any text.

    Returns ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept``, ``depleted``,
    ``n_words_left``, ``removed_lines`` (zero-based), ``host`` and ``text_hash``.

    Lines are compared after normalizing case, whitespace and numbers. Documents are identified by
    their text, so exact duplicates count once and cannot turn each other's lines into boilerplate;
    each still gets an output row. Null text has no words and fails. A null host is treated like any
    other host. A line or document exactly at a threshold passes. Other columns are ignored.
    """

    @arrow_udf(_PROFILE_SCHEMA)
    def profile_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_profile_text, iter_bytes(texts)), _PROFILE_TYPE, size=len(texts)
        )

    doc_keys = ["host", "text_hash"]
    profiles = docs.select(
        "doc_id",
        col(host_col).alias("host"),
        xxhash64("text").alias("text_hash"),
        profile_texts("text").alias("profile"),
    )
    with scratch_tables(docs.sparkSession, "quality-rules") as store:
        profiles = store(profiles.select("doc_id", *doc_keys, "profile.*"))
        distinct_docs = store(
            profiles.select(*doc_keys, "lines").dropDuplicates(doc_keys)
        )
        lines = distinct_docs.select(*doc_keys, inline("lines"))
        boilerplate = store(
            lines.groupBy("host", "line")
            .agg(count_distinct("text_hash").alias("n_documents"))
            .filter(col("n_documents") > rules.max_line_documents)
            .select("host", "line")
        )
        removals = store(
            join_lookup(lines, boilerplate, ["host", "line"], "left_semi")
            .groupBy(*doc_keys)
            .agg(
                F.sum("n_line_words").alias("n_lost"),
                sort_array(collect_list("number")).alias("removed_lines"),
            )
        )
        metrics = materialize(
            join_lookup(profiles.drop("lines"), removals, doc_keys, "left")
        )

    n_words = col("n_words")
    n_remaining = n_words - coalesce("n_lost", lit(0))
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    depleted = 100 * n_remaining < rules.min_left_percent * n_words
    return metrics.select(
        "doc_id",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        n_remaining.alias("n_words_left"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        *doc_keys,
    )


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep rows that pass ``evaluate_quality_rules`` and remove boilerplate lines from ``text``."""
    join_keys = {"host": col(host_col), "text_hash": xxhash64("text")}
    changes = evaluate_quality_rules(docs, host_col, rules)
    changes = changes.filter(~col("kept") | (size("removed_lines") > 0))
    changes = materialize(
        changes.select(*join_keys, "kept", "removed_lines").distinct()
    )

    @arrow_udf("string")
    def remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        cleaned = map(_remove_lines, iter_bytes(texts), numbers.to_pylist())
        return pa.array(cleaned, pa.binary(), size=len(texts)).view(pa.string())

    change_col = unique_column_name(docs, "change")
    change = col(change_col)
    valid_docs = with_match(docs, change_col, changes, join_keys).filter(
        isnull(change) | change["kept"]
    )
    return valid_docs.withColumn(
        "text", remove_lines("text", change["removed_lines"])
    ).drop(change_col)


def _remove_lines(text: bytes, numbers: list[int] | None) -> bytes:
    to_remove = set(numbers or ())
    return b"\n".join(
        line for index, line in enumerate(text.split(b"\n")) if index not in to_remove
    )


def _profile_text(text: bytes) -> tuple:
    """Return the base counts, plus the index, hash and word count of each non-blank line."""
    words = hash_words(text)
    lines = {
        index: line for index, line in enumerate(text.split(b"\n")) if line.strip()
    }
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines.values())),
        count_repeated_words(words, 3),
        [(index, *_hash_and_count(line)) for index, line in lines.items()],
    )


def _hash_and_count(line: bytes) -> tuple[int, int]:
    lowercased = line.decode(errors="replace").lower().encode()
    hasher, n_words = xxhash.xxh3_64(), 0
    for words in iter_word_chunks(
        _ZEROS.sub(b"0", lowercased.translate(_DIGITS_TO_ZERO))
    ):
        hasher.update(b" ".join([*words, b""]))
        n_words += len(words)
    return hasher.intdigest() - (1 << 63), n_words
