from epitally.llm.quality_rules import (
    BASE_COUNTS,
    QualityRules,
    apply_quality_rules,
    evaluate_quality_rules,
)
from epitally.llm.queries import quality_verdicts
from tests.compare import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    reference_base_counts,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

BASE_COLUMNS = ("doc_id", *BASE_COUNTS, "base_failed")


def test_sample_counts_match_reference_and_good_documents_are_kept(spark, sample):
    docs = read_sample_rows(sample, "documents")
    labels = read_sample_rows(sample, "labels")
    result_df = quality_verdicts(spark, sample)
    expected = [(row["doc_id"], *reference_base_counts(row["text"])) for row in docs]
    assert sorted_rows(result_df.select(*BASE_COLUMNS)) == sorted_rows(expected)
    good_doc_ids = {row["doc_id"] for row in labels if row["quality"]}
    assert all(
        row.kept != row.base_failed
        for row in result_df.collect()
        if row.doc_id in good_doc_ids
    )


def test_base_counts_for_edge_cases_and_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        None,
        "",
        " \r\n\v\f\t",
        "é 😀 <b>\x1c|",
        "a\na\n a\n\n\na\r\na",
        "a a a",
        "a a a a",
    ]
    texts += [" ".join(words) for words in (unique_words, unique_words[1:])]
    texts += [" ".join(unique_words + ["x"] * n) for n in (50, 51)]
    texts += [prose(1, 300_000)]
    actual = sorted_rows(
        evaluate_quality_rules(make_documents_df(spark, enumerate(texts))).select(
            *BASE_COLUMNS
        )
    )
    assert actual == [(n, *reference_base_counts(text)) for n, text in enumerate(texts)]
    assert actual[3] == (3, 2, 8, 3, 0, 0, True)
    assert [row[-1] for row in actual[7:11]] == [False, True, False, True]


def test_removes_frequent_lines_per_host(spark, no_broadcasts, tiny_segments):
    boilerplate = prose("notice", 57)
    bodies = [prose(n, 60) for n in range(20)]
    rows = [
        (n, f"{bodies[n]}\n\n{boilerplate} Page {9**n} É", "north", None)
        for n in range(2)
    ]
    rows += [(2, f" {boilerplate.upper()}\tpage 7 é\r\n{bodies[2]}", "north", None)]
    # Retaining 40 of 100 words just meets the threshold; retaining 39 of 99 does not.
    rows += [
        (n, f"{prose(n, n)}\n{boilerplate} page 1 é", "north", None) for n in (39, 40)
    ]
    # Four distinct documents are just within the limit, regardless of repeated lines or duplicates.
    footer_rows = [(10 + n, f"{bodies[10 + n % 4]}\nfooter\nfooter") for n in range(8)]
    docs_df = make_documents_df(
        spark, [*rows, *footer_rows, (20, f"{bodies[19]}\n{boilerplate} page 1 é")]
    )
    assert dict(sorted_rows(apply_quality_rules(docs_df).select("doc_id", "text"))) == {
        0: f"{bodies[0]}\n",
        1: f"{bodies[1]}\n",
        2: bodies[2],
        40: prose(40, 40),
        20: f"{bodies[19]}\n{boilerplate} page 1 é",
        **dict(footer_rows),
    }


def test_removes_line_only_when_document_frequency_exceeds_limit(spark):
    rows = [
        (n, prose(n, 60) + "\nhalf" * (n < 5) + "\nmost" * (n < 6)) for n in range(10)
    ]
    result_df = evaluate_quality_rules(
        make_documents_df(spark, rows), rules=QualityRules(max_line_documents=5)
    )
    removed_lines = [
        lines for _, lines in sorted_rows(result_df.select("doc_id", "removed_lines"))
    ]
    assert removed_lines == [[2]] * 5 + [[1]] + [[]] * 4


def test_removes_footer_regardless_of_host_size(spark):
    footer = prose("footer", 70)
    rows = [(n, f"{prose(n, 60 if n < 2 else 10)}\n{footer}") for n in range(5)]
    expected = [(n, [1], n >= 2, n < 2) for n in range(5)]
    for n_clean in (0, 2_000):
        clean_ids = range(5, 5 + n_clean)
        docs_df = make_documents_df(
            spark, rows + [(n, prose(n, 60)) for n in clean_ids]
        )
        result_df = evaluate_quality_rules(docs_df).select(
            "doc_id", "removed_lines", "depleted", "kept"
        )
        assert sorted_rows(result_df) == expected + [
            (n, [], False, True) for n in clean_ids
        ]
    retained_rows = sorted_rows(apply_quality_rules(docs_df).select("doc_id", "text"))
    assert retained_rows == [(n, prose(n, 60)) for n in (0, 1, *clean_ids)]


def test_handles_edge_case_rows(spark):
    text = prose(1, 60)
    rows = [(None, text, None, None), (2, None), (3, ""), *[(4, text)] * 9]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "host kept change lines n_words text_hash"
    )
    filtered_df = apply_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == [
        (None, text),
        *[(4, text)] * 9,
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality_rules(make_documents_df(spark, [])).isEmpty()
