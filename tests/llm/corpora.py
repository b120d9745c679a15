"""Synthetic test documents and naive reference implementations for checking exact results."""

import hashlib
import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "ka ke ko ta tu ri ro sk st va ny gr".split(),
    "south": "la lé lo mi mu ña be bo ci de fa ju".split(),
}


def prose(seed: object, n_words: int, lang: str = "north") -> str:
    """Generate text in a synthetic language, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_document(
    doc_id: int | None, text: str | None, lang="north", source="site"
) -> dict:
    """Build one row of the documents table."""
    n_chars = None if text is None else len(text)
    return dict(doc_id=doc_id, text=text, lang=lang, source=source, n_chars=n_chars)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with at most three partitions from tuples of ``make_document`` arguments."""
    table = pa.Table.from_pylist([make_document(*row) for row in rows], DOCUMENT_SCHEMA)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names.split(), lit("extra")))


def read_sample_rows(data_dir: Path | str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_components(texts: dict[int, str | None]) -> list[tuple]:
    """Return (ID, shingle count, component ID, kept flag) per document, using exact Jaccard similarity."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    component = {doc_id: doc_id for doc_id in texts}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        low, high = sorted([component[a], component[b]])
        if low != high and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return [
        (key, len(shingles[key]), value, key == value)
        for key, value in component.items()
    ]


def reference_repeated_passages(
    texts: dict[int, str | None], length: int = 100
) -> list[tuple]:
    """Remove previously seen byte windows; return (ID, bytes, removed bytes, spans, kept-bytes digest) rows."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        n_spans = (b"\0" + removed).count(b"\0\1")
        rows.append(
            (
                doc_id,
                len(data),
                sum(removed),
                n_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    return rows


def reference_base_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and repeated words, and flag base rule failure."""
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )
