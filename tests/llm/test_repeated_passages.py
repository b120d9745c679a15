import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.queries import repeated_passages
from epitally.llm.repeated_passages import remove_repeated_passages, with_repeated_spans
from epitally.llm.suffixes import AnchorCounter, build_suffix_array
from tests.compare import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    reference_repeated_passages,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def collect_digests(spans_df):
    return sorted_rows(
        (
            row.doc_id,
            len((row.text or "").encode()),
            sum(end - start for start, end in row.spans),
            len(row.spans),
            hashlib.sha256(row.kept_bytes).hexdigest(),
        )
        for row in spans_df.collect()
    )


def test_sample_matches_brute_force_reference(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    assert sorted_rows(repeated_passages(spark, sample)) == reference_repeated_passages(
        texts
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"abab", b"a" * 20, b"\xff"]), min_size=1))
def test_suffix_array_matches_naive_sort(parts):
    data = b"".join(parts)
    suffix_array = build_suffix_array(
        np.frombuffer(data, np.uint8), depth=len(data) + 1
    )
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_anchor_counter_accumulates_across_batches_without_overcounting():
    counter = AnchorCounter()
    colliding_hash = 7 + (1 << 40)
    batches = [[7, -3], [], [7, 7, -3], [colliding_hash], [7]]
    counts = [
        sorted(counter.count_earlier(np.array(batch, np.int64))) for batch in batches
    ]
    assert counts == [[0, 0], [], [1, 1, 2], [0], [0]]


@pytest.mark.parametrize("length", [100, 12])
def test_frequent_periodic_and_boundary_length_passages(
    spark, no_broadcasts, tiny_segments, length
):
    line = prose(1, 9)
    passage = prose(2, 60)
    boundary_text = prose(3, 60)
    rng = random.Random(0)
    texts = [
        *(
            f"{prose(f'a{n % 25}', 9)}\n{line}\n{prose(f'b{n % 20}', 9)}"
            for n in range(60)
        ),
        *(f"{prose(f'c{n}', n)} {passage} {prose(f'd{n}', 3)}" for n in range(40)),
        *(
            f"<{boundary_text[:length]}>",
            f"[{boundary_text[:length]}]",
            f"({boundary_text[1:length]})",
        ),
        # The last two would contain a repeated passage if they were concatenated.
        *(
            boundary_text[200:],
            boundary_text[200 : 200 + length // 2],
            boundary_text[200 + length // 2 : 200 + length],
        ),
        *(
            "z" * length,
            "y" * (length + 1),
            "\0" * 700,
            "periodic " * 14,
            "añ" * 400,
            "",
            None,
        ),
        *("".join(rng.choices(["ab" * 9, "a", "b"], k=90)) for _ in range(10)),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    spans_df = with_repeated_spans(
        make_documents_df(spark, texts.items()), length, max_fragments=3
    )
    assert collect_digests(spans_df) == reference_repeated_passages(texts, length)


def test_handles_very_long_text(spark):
    body = prose(1, 150_000)
    texts = {1: f"{body} {body[500_000:700_000]} end", 2: body[-300:]}
    assert collect_digests(
        with_repeated_spans(make_documents_df(spark, texts.items()))
    ) == reference_repeated_passages(texts)


def test_handles_edge_case_rows(spark):
    a, b = prose(1, 30), prose(2, 30)
    # The two accented characters share a UTF-8 lead byte, which is removed with the repeated span.
    rows = [
        (1, a + "é"),
        (1, a + "é"),
        (2, f"x{a}èy", None, None),
        (None, a),
        (None, b),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans found doc bytes start match_doc"
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, a + "é"), (1, a + "é"), (2, "xy"), (None, ""), (None, b), (3, None)]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert with_repeated_spans(make_documents_df(spark, [])).isEmpty()
