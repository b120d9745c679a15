"""Fuzzy-match misspelt place names to location labels without a cross join.

Candidates come from an equi-join on *signatures*. Strings within edit distance 2 always share one:

- The signatures of a short string are its variants with up to two characters deleted.
- Long strings have too many variants, so a label is split into three segments, at least one of
  which survives two edits. A name emits a substring for each position a segment can shift to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    concat,
    count,
    explode,
    flatten,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from epitally.functions.locations import location_label
from epitally.functions.text import normalize_name
from epitally.operators.lookups import join_lookup
from epitally.workspace import materialize

_MAX_EDITS = 2
_SHORT_LABEL_LENGTH = 32


def match_typed_places(lookups: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each lookup's nearest ``label`` within two ``edits``, and the number of tied labels.

    Names and labels are normalized first. Ties are broken by highest row count, then label order.
    Null, blank or unmatched names get nulls and an ``n_nearest`` of 0. The fuzzy search runs once
    per distinct name, and only for names without an exact match.
    """
    labels = reports.groupBy(normalize_name(location_label()).alias("label")).count()
    labels = materialize(labels.dropna())
    lookup_names = lookups.select(
        "lookup_id", normalize_name(col("place_name")).alias("name")
    )
    exact = labels.withColumn("name", col("label"))
    unmatched = (
        lookup_names.select("name").dropna().distinct().join(exact, "name", "left_anti")
    )

    by_distance = (
        _candidate_matches(materialize(unmatched), labels)
        .unionByName(exact.withColumn("edits", lit(0)))
        .groupBy("name", "edits")
        .agg(F.min(struct(-col("count"), "label")).alias("best"), count("*").alias("n"))
    )
    nearest = F.min(struct("edits", "best.label", "n")).alias("nearest")
    best_matches = materialize(by_distance.groupBy("name").agg(nearest))
    return join_lookup(lookup_names, best_matches, ["name"], "left").select(
        "lookup_id",
        "nearest.label",
        "nearest.edits",
        zeroifnull("nearest.n").alias("n_nearest"),
    )


def _candidate_matches(names: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct name-label pairs within ``_MAX_EDITS``, with their edit distance."""
    name, label = col("name"), col("label")
    label_signatures = when(
        F.length(label) <= _SHORT_LABEL_LENGTH, _deletion_variants(label)
    )
    label_signatures = label_signatures.otherwise(
        _segment_substrings(label, array(F.length(label)), slack=0)
    )
    long_lengths = F.filter(
        _range_around(F.length(name), _MAX_EDITS), lambda n: n > _SHORT_LABEL_LENGTH
    )
    name_signatures = array_union(
        when(
            F.length(name) <= _SHORT_LABEL_LENGTH + _MAX_EDITS, _deletion_variants(name)
        ).otherwise(array()),
        _segment_substrings(name, long_lengths, slack=_MAX_EDITS),
    )
    # Force a sort-merge join: the exploded rows far exceed the planner's estimate, so neither side
    # is safe to broadcast.
    label_index = labels.withColumn(
        "signature", explode(array_distinct(label_signatures))
    ).hint("merge")
    return (
        names.withColumn("signature", explode(name_signatures))
        .join(label_index, "signature")
        .select(
            "name", *labels.columns, levenshtein(name, label, _MAX_EDITS).alias("edits")
        )
        .filter(col("edits") >= 0)
        .distinct()
    )


def _deletion_variants(text: Column) -> Column:
    """Hash every variant of the text with up to two characters deleted.

    Deleting past the end is a no-op, which produces the variants with fewer deletions.
    """
    end = F.length(text) + 1

    def hash_variant(first: Column, second: Column) -> Column:
        return xxhash64(overlay(overlay(text, lit(""), first, 1), lit(""), second, 1))

    def hash_variants_from(first: Column) -> Column:
        return transform(
            sequence(first, end), lambda second: hash_variant(first, second)
        )

    return flatten(transform(sequence(lit(1), end), hash_variants_from))


def _segment_substrings(text: Column, label_lengths: Column, slack: int) -> Column:
    """Hash the substrings within ``slack`` of the three segment positions of each label length."""

    def hash_segment(length: Column, index: int) -> Column:
        width = (length / 3).cast("int")
        return transform(
            _range_around(index * width + 1, slack),
            lambda start: xxhash64(length, lit(index), substring(text, start, width)),
        )

    def hash_all_segments(length: Column) -> Column:
        return concat(*(hash_segment(length, index) for index in range(3)))

    return flatten(transform(label_lengths, hash_all_segments))


def _range_around(number: Column, slack: int) -> Column:
    return sequence(number - slack, number + slack)
