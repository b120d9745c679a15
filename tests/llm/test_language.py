import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from epitally.llm.language import identify_language, train_language_model
from epitally.llm.naive_bayes import NgramHashing
from epitally.llm.queries import document_languages
from tests.compare import physical_plan, sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 200, lang), lang) for n, lang in enumerate(["north", "south"] * 3)
    ]
    return train_language_model(
        make_documents_df(spark, [*rows, (7, None, "east"), (8, "text", None)])
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    predictions = document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_handles_edge_case_rows(spark, model):
    south = prose("s", 30, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 !?"),
        (None, south, None, None),
        (5, south),
        (5, south),
    ]
    predictions = identify_language(
        with_conflicting_columns(make_documents_df(spark, rows), "result score"), model
    )
    assert model.labels == ("north", "south")
    assert sorted_rows(
        predictions.select("doc_id", "lang_pred", "score", "result")
    ) == [
        (None, "south", 1.0, "extra"),
        *((n, "und", 0.0, "extra") for n in (1, 2, 3)),
        *[(5, "south", 1.0, "extra")] * 2,
    ]
    assert "Exchange" not in physical_plan(predictions)


def test_ignores_invalid_utf8_bytes(spark, model):
    # Simulate corruption by prepending an invalid UTF-8 byte.
    corrupted_text = concat(lit(b"\xff").cast("string"), "text")
    docs = make_documents_df(spark, [(1, prose(1, 30, "south"))]).withColumn(
        "text", corrupted_text
    )
    assert identify_language(docs, model).select("lang_pred").first()[0] == "south"


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{prose(1, 20_000)} {prose(2, 60_000, 'south')}"
    assert (
        identify_language(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "south"
    )


def test_breaks_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions = identify_language(docs, train_language_model(docs))
    assert sorted_rows(predictions.select("lang_pred", "score")) == [("a", 0.5)] * 2


def test_handles_empty_input(spark, model):
    assert identify_language(make_documents_df(spark, []), model).isEmpty()
    untrained = train_language_model(make_documents_df(spark, []))
    predictions = identify_language(make_documents_df(spark, [(1, "word")]), untrained)
    assert sorted_rows(predictions.select("lang_pred", "score")) == [("und", 0.0)]


def test_hashed_counts_match_ngram_counts():
    (batch,) = NgramHashing(bits=24).count(pa.array(["Abab, 12 AB!", None, "ñ"]))
    for passage, normalized in enumerate([" abab ab ", " ñ "]):
        spans = [(i, i + n) for n in (1, 2, 3) for i in range(len(normalized) - n + 1)]
        expected = Counter(normalized[start:end] for start, end in spans)
        assert sorted(batch.counts[batch.passages == passage]) == sorted(
            expected.values()
        )
    assert batch.rows.tolist() == [0, 2]


def test_rejects_too_many_labels_to_broadcast(spark):
    docs = make_documents_df(spark, [(n, "text", f"lang{n}") for n in range(3)])
    with pytest.raises(ValueError, match="fewer than 24 bits"):
        train_language_model(docs, NgramHashing(bits=24))
