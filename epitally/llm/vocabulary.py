"""Array-backed SentencePiece vocabulary for piece matching and transition scoring.

A unigram model selects the segmentation with the highest total score. A BPE model merges pairs
instead, but its output is also a path through the lattice: the unique one in which every adjacent
pair, encoded in isolation, yields the same two pieces. See Berglund and van der Merwe, "Formalizing
BPE Tokenization" (2023). Both model types can therefore share one best-path search.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

from epitally.llm.arrays import lengths_to_offsets, concat_ranges

# SentencePiece's whitespace marker. Pieces are stored here with a literal space instead.
SPACE_SIGN = "▁"
NO_PIECE = -1

_MEMO_BITS = 20


class Vocabulary:
    """A model's pieces, indexed by ID.

    ``scores`` is keyed by the IDs of the normal pieces. ``byte_ids`` holds the IDs of the 256
    byte-fallback pieces, which encode out-of-vocabulary characters. Any other ID is a control token
    with no text.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        merges_pairs: bool,
    ) -> None:
        ids = {
            pieces[piece_id].replace(SPACE_SIGN, " "): piece_id for piece_id in scores
        }
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("Every character of a piece must be a piece of its own")
        surfaces = {piece_id: text.encode() for text, piece_id in ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        ordered_surfaces = [
            surfaces.get(piece_id, b"") for piece_id in range(len(pieces))
        ]
        self.surfaces = np.frombuffer(b"".join(ordered_surfaces), np.uint8)
        self.lengths = np.array([len(surface) for surface in ordered_surfaces])
        self.offsets = lengths_to_offsets(self.lengths)
        self.longest = max(int(self.lengths.max()), len("\U0010ffff".encode()))

        self.weights = np.zeros(len(pieces))
        self._merges = _MergeStages(ids, scores, len(pieces)) if merges_pairs else None
        if merges_pairs:
            ids = self._merges.reachable
        else:
            self.weights[list(scores)] = list(scores.values())
        self._byte_ids = np.array(byte_ids)
        self._is_character = np.zeros(len(pieces), bool)
        self._is_character[
            [piece_id for text, piece_id in ids.items() if len(text) == 1]
        ] = True

        # Build a byte-level trie. Node 0 is the root, and edge n leads to node n + 1.
        id_by_bytes = {text.encode(): piece_id for text, piece_id in ids.items()}
        prefixes = sorted(
            {text[: end + 1] for text in id_by_bytes for end in range(len(text))}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._piece_after_step = np.array(
            [id_by_bytes.get(prefix, NO_PIECE) for prefix in prefixes]
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._separable[first, second] = False

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: adjacent bytes no piece or character can span."""
        return self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and ID of each matching piece of up to ``max_lengths[offset]`` bytes."""
        trie_matches = [
            (np.empty(0, np.int64),) * 2,
            *self._walk_trie(data, max_lengths),
        ]
        starts, pieces = map(np.concatenate, zip(*trie_matches))
        is_char = self._is_character[pieces]
        unknown = np.ones(len(data), bool)
        unknown[concat_ranges(starts[is_char], self.lengths[pieces[is_char]])] = False
        unknown = np.flatnonzero(unknown)
        return np.append(starts, unknown), np.append(
            pieces, self._byte_ids[data[unknown]]
        )

    def step_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return transition scores from ``prev_pieces`` to ``pieces``, or -inf where disallowed."""
        if self._merges is None:
            return self.weights[pieces]
        return np.where(self._merges.stay_apart(prev_pieces, pieces), 0.0, -np.inf)

    def _walk_trie(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            edges = self._steps.get_indexer(nodes << 8 | data[starts + depth])
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            depth = depth + 1
            pieces = self._piece_after_step[edges]
            yield starts[pieces != NO_PIECE], pieces[pieces != NO_PIECE]
            can_extend = max_lengths[starts] > depth
            starts = starts[can_extend]
            nodes = edges[can_extend] + 1


class _MergeStages:
    """The sequence of BPE merges that builds each piece from its characters.

    Each stage records the piece's current first and last symbols and the score of its next merge.
    Stage 0 is a sentinel for byte-fallback pieces and ``NO_PIECE``, which never merge.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: Mapping[int, float], vocab_size: int
    ) -> None:
        self.reachable = {}
        self._base = vocab_size + 1
        self._first_stage = np.zeros(vocab_size + 1, np.int64)
        score_by_text = {text: scores[piece_id] for text, piece_id in ids.items()}
        stages = [(vocab_size, vocab_size, -np.inf)]
        merge_scores = {}
        for text, piece_id in ids.items():
            self._first_stage[piece_id], symbols = len(stages), list(text)
            while True:
                pair_scores = [
                    score_by_text.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(pair_scores, default=-np.inf)
                stages.append((ids[symbols[0]], ids[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[text] = piece_id
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    merge_scores[ids[text[:split]] * self._base + ids[text[split:]]] = (
                        scores[piece_id]
                    )
        self._firsts, self._lasts, self._next_scores = map(np.array, zip(*stages))
        self._joins = pd.Index(list(merge_scores), dtype=np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf])
        self._memo = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs with no merge across their boundary, using a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1)
        pair_keys = (left + 1) * self._base + right
        slots = (pair_keys * 0x9E3779B1 >> 12) & ((1 << _MEMO_BITS) - 1)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces together, highest score first and leftmost on ties."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(active):
            merges = self._joins.get_indexer(
                self._lasts[left] * self._base + self._firsts[right]
            )
            boundary_score = self._join_scores[merges]
            left_score = self._next_scores[left]
            right_score = self._next_scores[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active[crosses_boundary]] = False
            can_advance = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = active[can_advance]
            left = left[can_advance]
            right = right[can_advance]
        return is_compatible
