import os
import random
from functools import cache

import pytest
import sentencepiece

from epitally.llm import tokens
from epitally.llm.queries import document_tokens
from epitally.llm.vocabulary import Vocabulary
from tests.compare import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.load_vocabulary()


def encode_texts(spark, texts, vocabulary, **options):
    encoded_df = tokens.encode(
        make_documents_df(spark, enumerate(texts)), vocabulary, **options
    )
    return [ids for _, ids in sorted_rows(encoded_df.select("doc_id", "token_ids"))]


def test_sample_matches_sentencepiece(spark, sample, library):
    docs = [
        (r["doc_id"], library.encode(r["text"]))
        for r in read_sample_rows(sample, "documents")
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in docs]
    assert sorted_rows(document_tokens(spark, sample)) == sorted(expected)


@pytest.mark.parametrize("chunk_bytes", [50, 77, 10_000])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, library, vocabulary, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    pieces = library.id_to_piece(list(range(259, len(library))))
    texts = [
        *("".join(rng.choices(pieces, k=80)) for _ in range(30)),
        "".join(char * rng.randint(1, 60) for char in rng.choices(" a-=.\n😀𒀀é", k=40)),
        # These texts have no safe split point, so the suffix determines how the prefix is tokenized.
        *("a" * 401, " " * 333, "-" * 250, "ha" * 150 + "t", "ingthe" * 70, "сто" * 99),
        "<s> </s> <unk> <0x41> \0",
    ]
    assert encode_texts(
        spark, texts, vocabulary, chunk_bytes=chunk_bytes
    ) == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    pieces = ["▁", "a", "b", "ab", "ba", "aa", "▁a", "aba", "bab", "abba"]
    scores = {piece_id: -rng.uniform(1, 5) for piece_id in range(len(pieces))}
    model = Vocabulary(pieces + [""] * 256, scores, range(10, 266), merges_pairs=False)

    @cache
    def compute_best_score(text):
        prefix_ids = [n for n, piece in enumerate(pieces) if text.startswith(piece)]
        return max(
            (
                scores[n] + compute_best_score(text[len(pieces[n]) :])
                for n in prefix_ids
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aaabbb ", k=length)) for length in range(1, 120, 4)]
    for text, ids in zip(texts, encode_texts(spark, texts, model, chunk_bytes=8)):
        reconstructed = "".join(pieces[n] for n in ids)
        assert reconstructed == f" {text}".replace(" ", "▁")
        assert sum(scores[n] for n in ids) == pytest.approx(
            compute_best_score(reconstructed)
        )


def test_handles_edge_case_rows(spark, library, vocabulary):
    long_text = prose(1, 100_000, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a▁b"),
        (None, long_text, None),
        (5, long_text),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids giant found data number"
    )
    encoded_df = tokens.encode(docs_df, vocabulary)
    assert encoded_df.columns == docs_df.columns
    decoded_col = tokens.decode("token_ids", vocabulary)
    expected = [(1, None, None)] + [
        (doc_id, library.encode(text), text.replace("▁", " "))
        for doc_id, text, *_ in rows[1:]
    ]
    assert sorted_rows(
        encoded_df.select("doc_id", "token_ids", decoded_col)
    ) == sorted_rows(expected)


def test_decode_handles_special_and_invalid_token_ids(spark, library, vocabulary):
    ids = [
        library.bos_id(),
        *library.encode("so"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert df.select(tokens.decode("ids", vocabulary)).first()[0] == "so�"


def test_handles_empty_input(spark, vocabulary):
    assert encode_texts(spark, [], vocabulary) == []
    assert encode_texts(spark, [None, ""], vocabulary) == [None, []]
