"""Split text into words on ASCII whitespace and compute 64-bit word and n-gram hashes."""

import re
from collections.abc import Iterator

import numpy as np
import xxhash

from epitally.llm.arrays import chain_hashes

_WHITESPACE_PATTERN = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 20


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in chunks of about 1 MB."""
    start = 0
    while start < len(text):
        delimiter = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = delimiter.start() if delimiter else len(text)
        yield text[start:end].split()
        start = end


def count_words(text: bytes) -> int:
    """Return the number of words in a text."""
    return sum(map(len, iter_word_chunks(text)))


def hash_words(text: bytes) -> np.ndarray:
    """Return the hash of each word, in order."""
    hash_chunks = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        for words in iter_word_chunks(text)
    ]
    return np.concatenate(hash_chunks) if hash_chunks else np.empty(0, np.uint64)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram, or an empty array given fewer than ``ngram_size`` words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = chain_hashes(
            ngram_hashes, word_hashes[offset : offset + n_ngrams]
        )
    return ngram_hashes


def count_repeated_words(word_hashes: np.ndarray, ngram_size: int) -> int:
    """Count the words covered by n-grams that occur more than once."""
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = order[np.concatenate([duplicates, duplicates + 1])]
    covered = np.zeros(len(word_hashes), bool)
    for offset in range(ngram_size):
        covered[starts + offset] = True
    return int(np.count_nonzero(covered))
