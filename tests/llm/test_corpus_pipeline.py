import os

import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from epitally.llm.tokens import DEFAULT_MODEL
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    reference_base_counts,
    reference_components,
    reference_repeated_passages,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, sample, tmp_path):
    result = corpus_pipeline.run(spark, sample, str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(table.schema.equals(DOCUMENT_SCHEMA) for table in tables)
    stages = [
        read_sample_rows(sample, "documents"),
        *(table.to_pylist() for table in tables),
    ]
    assert all(row["n_chars"] == len(row["text"]) for rows in stages for row in rows)
    raw, filtered, deduped, trimmed, mixed = (
        {r["doc_id"]: r["text"] for r in rows} for rows in stages
    )

    assert filtered.keys() == {
        key for key, text in raw.items() if not reference_base_counts(text)[-1]
    }
    assert all(
        set(text.split("\n")) <= set(raw[key].split("\n"))
        for key, text in filtered.items()
    )
    assert any(text != raw[key] for key, text in filtered.items())
    assert deduped == {
        key: filtered[key]
        for key, *_, is_kept in reference_components(filtered)
        if is_kept
    }
    passage_stats = reference_repeated_passages(deduped)
    assert any(n_removed for _, _, n_removed, _, _ in passage_stats)
    for key, n_bytes, n_removed, n_spans, _ in passage_stats:
        assert 0 <= n_bytes - n_removed - len(trimmed[key].encode()) <= 2 * n_spans
    assert mixed.items() < trimmed.items() and 0.5 < len(mixed) / len(trimmed) < 0.7
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert {
        row.doc_id: tokenizer.decode(row.token_ids) for row in result.collect()
    } == mixed


def test_every_stage_handles_edge_case_rows(spark):
    text = prose(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, prose(2, 50_000), None, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept rate spans token_ids result found a.b"
    )
    outputs = {name: stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES}
    assert all(
        outputs[name].columns == docs.columns for name in outputs if name != "tokens"
    )
    ids = {
        name: sorted(row.doc_id or 0 for row in outputs[name].collect())
        for name in outputs
    }
    assert ids.pop("mixing") in ([], [0], [3, 3], [0, 3, 3])
    assert ids == {
        "quality_rules": [0, 3, 3],
        "near_duplicates": [0, 1, 2, 3],
        "repeated_passages": [0, 1, 2, 3, 3],
        "tokens": [0, 1, 2, 3, 3],
    }


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
