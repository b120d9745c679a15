"""Viterbi decoding over the lattice of pieces that match a text, using max-plus algebra.

A long text is split into chunks at fixed offsets. The *state* at a boundary is the piece containing
the last byte before it. A chunk's transfer matrix gives the best score from each entry state to
each exit state.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from epitally.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    run_offsets,
)
from epitally.llm.vocabulary import NO_PIECE, Vocabulary

_SEARCH_BATCH_SIZE = 1 << 17
_INVALID_UTF8_BYTE = b"\xff"


class State(NamedTuple):
    """A piece id with its start and end offsets in a chunk's data."""

    piece: int
    start: int
    end: int


class Chunk(NamedTuple):
    """The byte range ``begin`` to ``end`` of ``data``, which includes context on both sides."""

    data: bytes
    begin: int
    end: int

    def states(self, vocabulary: Vocabulary, boundary: int) -> list[State]:
        """Return the states at a boundary, ordered consistently across adjacent chunks."""
        if boundary == 0:
            return [State(NO_PIECE, 0, 0)]
        window_start = boundary - vocabulary.longest
        window = np.frombuffer(
            self.data[window_start : boundary + vocabulary.longest], np.uint8
        )
        starts, pieces = vocabulary.matches(window, np.arange(len(window), 0, -1))
        starts += window_start
        matches = np.column_stack([pieces, starts, starts + vocabulary.lengths[pieces]])
        states = sorted(map(State._make, matches.tolist()), key=lambda state: state[1:])
        return [state for state in states if state.start < boundary <= state.end]


def best_paths(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece ids on each row's best path, and the row offsets into those ids.

    Every path passes through the guaranteed split points, so the segments between them are
    deduplicated and each is decoded once.
    """
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = vocabulary.sure_cuts(data)
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    segments = binary_array(data, splits).dictionary_encode()
    distinct_data, bounds = flatten_bytes(segments.dictionary)

    piece_by_end = np.full(len(distinct_data), NO_PIECE, np.int32)
    for rows in row_slices(bounds, _SEARCH_BATCH_SIZE):
        byte_range = slice(bounds[rows.start], bounds[rows.stop])
        lengths = np.diff(bounds[rows.start : rows.stop + 1])
        piece_by_end[byte_range] = _backtrace(
            vocabulary, distinct_data[byte_range], lengths
        )
    piece_ends = np.flatnonzero(piece_by_end != NO_PIECE)
    piece_offsets = np.searchsorted(piece_ends, bounds)
    segment_ids = segments.indices.to_numpy()
    counts = np.diff(piece_offsets)[segment_ids]
    ids = piece_by_end[piece_ends][concat_ranges(piece_offsets[segment_ids], counts)]
    return ids, lengths_to_offsets(counts)[np.searchsorted(splits, offsets)]


def transfer_matrix(
    vocabulary: Vocabulary, chunk: Chunk
) -> tuple[np.ndarray, list[State]]:
    """Return the chunk's transfer matrix, up to an additive constant, and its exit states.

    All best paths coincide between the first and last guaranteed split, so that range is skipped.
    """
    entries = chunk.states(vocabulary, chunk.begin)
    exits = chunk.states(vocabulary, chunk.end)
    inner_start = chunk.begin + vocabulary.longest
    inner_end = chunk.end - vocabulary.longest
    inner = np.frombuffer(chunk.data[inner_start:inner_end], np.uint8)
    data = chunk.data
    if len(splits := inner_start + 1 + np.flatnonzero(vocabulary.sure_cuts(inner))):
        data = data[: splits[0]] + _INVALID_UTF8_BYTE + data[splits[-1] :]
    pieces, starts, _ = np.array(exits).T

    rows = []
    batch_size = max(1, _SEARCH_BATCH_SIZE // len(data))
    for i in range(0, len(entries), batch_size):
        prev_pieces, _, ends = np.array(entries[i : i + batch_size]).T
        sequences = np.frombuffer(b"".join(data[end:] for end in ends), np.uint8)
        scores, last_pieces, start_nodes = _viterbi_forward(
            vocabulary, sequences, len(data) - ends, prev_pieces
        )
        nodes = (
            (start_nodes - ends)[:, None] + starts - (len(chunk.data) - len(data))
        ).ravel()
        exit_weights = vocabulary.step_weights(
            last_pieces[nodes], np.tile(pieces, len(ends))
        )
        rows.append(scores[nodes] + exit_weights)
    return np.concatenate(rows).reshape(len(entries), len(exits)), exits


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path through the whole text.

    The max-plus product is associative, so adjacent matrices are combined in a balanced tree
    reduction. A top-down pass then derives each node's middle state from its entry and exit states.
    """
    levels = [list(matrices)]
    while len(levels[-1]) > 1:
        levels.append([_max_plus_product(*pair) for pair in _pairs(levels[-1])])
    states = [int(levels.pop()[0].argmax())]
    for level in reversed(levels):
        endpoints, states = zip([0, *states], states), []
        for (left, *right), (entry, exit_) in zip(_pairs(level), endpoints):
            states += [
                int((left[entry] + matrix[:, exit_]).argmax()) for matrix in right
            ] + [exit_]
    return states


def _pairs(matrices: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    return (matrices[i : i + 2] for i in range(0, len(matrices), 2))


def _max_plus_product(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    return left if right is None else (left[:, :, None] + right).max(axis=1)


def _viterbi_forward(
    vocabulary: Vocabulary,
    data: np.ndarray,
    lengths: np.ndarray,
    prev_pieces: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass over a batch of byte sequences.

    ``prev_pieces`` gives the piece preceding each sequence. A sequence has one node before each
    byte and one after the last. Returns the best score and last piece for each node, and the start
    node of each sequence. Ties are broken in favour of the longer piece.
    """
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    start_nodes = lengths_to_offsets(lengths + 1)[:-1]
    positions = concat_ranges(0, lengths)
    starts, pieces = vocabulary.matches(data, lengths[sequence_ids] - positions)
    order = np.argsort(
        positions[starts].astype(np.min_scalar_type(lengths.max())), kind="stable"
    )
    starts, pieces = starts[order], pieces[order]
    all_sources = starts + sequence_ids[starts]

    scores = np.full(len(data) + len(lengths), -np.inf)
    last_pieces = np.full(len(scores), NO_PIECE)
    scores[start_nodes], last_pieces[start_nodes] = 0, prev_pieces
    position_offsets = run_offsets(positions[starts])
    for start, end in zip(position_offsets, position_offsets[1:]):
        sources = all_sources[start:end]
        next_pieces = pieces[start:end]
        targets = sources + vocabulary.lengths[next_pieces]
        candidate_scores = scores[sources] + vocabulary.step_weights(
            last_pieces[sources], next_pieces
        )
        improved = np.flatnonzero(candidate_scores > scores[targets])
        targets = targets[improved]
        scores[targets], last_pieces[targets] = (
            candidate_scores[improved],
            next_pieces[improved],
        )
    return scores, last_pieces, start_nodes


def _backtrace(
    vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the best-path piece ending at each byte of the sequences, or ``NO_PIECE`` if none."""
    _, last_pieces, start_nodes = _viterbi_forward(vocabulary, data, lengths, NO_PIECE)
    path_pieces = np.full(len(last_pieces), NO_PIECE)
    nodes = start_nodes + lengths
    while len(nodes := nodes[last_pieces[nodes] != NO_PIECE]):
        path_pieces[nodes] = last_pieces[nodes]
        nodes = nodes - vocabulary.lengths[last_pieces[nodes]]
    return np.delete(path_pieces, start_nodes)
