"""Forward algorithm over all segmentations of byte strings into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.llm.words import flatten_bytes

_WINDOW_BYTES = 2048


class PieceTrie:
    """Vocabulary trie stored as one pair of arrays per level. The vocabulary must include every single byte."""

    def __init__(self, pieces: Sequence[bytes]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self._levels: list[tuple[pa.Array, np.ndarray]] = []
        self._joined = np.zeros(1 << 16, bool)
        self._joined[
            [
                first << 8 | second
                for piece in pieces
                for first, second in pairwise(piece)
            ]
        ] = True
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        parents, remaining = {b"": 0}, pieces
        while remaining := [
            piece for piece in remaining if len(piece) > len(self._levels)
        ]:
            nodes = sorted({piece[: len(self._levels) + 1] for piece in remaining})
            edges = pa.array(
                [parents[node[:-1]] << 8 | node[-1] for node in nodes], pa.int32()
            )
            self._levels.append(
                (edges, np.array([piece_ids.get(node, -1) for node in nodes], np.int32))
            )
            parents = {node: index for index, node in enumerate(nodes)}

    def borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries that no piece spans, where every segmentation must split."""
        return ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield stacked starts, lengths and ids of all matching pieces, limited by `max_lengths` at each start."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        for length, (edges, piece_ids) in enumerate(self._levels, 1):
            nodes = (
                pc.index_in(nodes << 8 | data[starts + (length - 1)], edges)
                .fill_null(-1)
                .to_numpy()
            )
            is_match = (nodes >= 0) & (piece_ids[nodes] >= 0)
            yield np.stack(
                [
                    starts[is_match],
                    np.full(is_match.sum(), length, np.int32),
                    piece_ids[nodes[is_match]],
                ]
            )
            can_extend = (nodes >= 0) & (max_lengths[starts] > length)
            if not can_extend.any():
                return
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """Segmentation lattice for a batch of byte strings. States are byte boundaries and arcs are word pieces.

    Arcs with the same length and the same end offset within their word are grouped into a step. Each
    word appears at most once per step, so a step is a single vectorised operation over all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = flatten_bytes(words)
        word_ids = np.arange(len(words)).repeat(np.diff(offsets))
        starts, lengths, piece_ids = np.hstack(
            list(trie.matches(data, offsets[word_ids + 1] - np.arange(len(data))))
        )
        steps = (starts + lengths - offsets[word_ids[starts]]).astype(
            np.int64
        ) * lengths.max(initial=1) + lengths
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        self.word = word_ids[starts[order]]
        self.piece = piece_ids[order]
        self._source = starts[order] + self.word
        self._target = self._source + lengths[order]
        self._first, self._last = (
            bounds + np.arange(len(words)) for bounds in (offsets[:-1], offsets[1:])
        )
        self._states = len(data) + len(words)
        self._edges = np.flatnonzero(np.diff(steps[order], prepend=-1, append=-1))

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, per column of the arcs' `log_weights`."""
        return self._sweep(log_weights, backward=False)[self._last]

    def arc_shares(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each arc's posterior probability given its word, per column of the arcs' `log_weights`."""
        alpha = self._sweep(log_weights, backward=False)
        beta = self._sweep(log_weights, backward=True)
        return np.exp(
            alpha[self._source]
            + log_weights
            + beta[self._target]
            - alpha[self._last[self.word]]
        )

    def _sweep(self, log_weights: np.ndarray, backward: bool) -> np.ndarray:
        """Sum path weights in log space from a word's start to each state, or from each state to its end if `backward`."""
        direction = -1 if backward else 1
        source, target = (self._source, self._target)[::direction]
        scores = np.full((self._states, *log_weights.shape[1:]), -np.inf)
        scores[self._last if backward else self._first] = 0
        for start, stop in zip(
            self._edges[:-1][::direction], self._edges[1:][::direction]
        ):
            step_targets = target[start:stop]
            incoming = scores.take(source[start:stop], axis=0) + log_weights[start:stop]
            scores[step_targets] = np.logaddexp(
                scores.take(step_targets, axis=0), incoming
            )
        return scores


def long_word_log_likelihoods(
    word: bytes, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return the log likelihood of one very long word, per column of the pieces' `log_probabilities`.

    A single-word `Lattice` gives the same result, but needs one step per arc and holds all arcs in memory.
    Here each step processes all arcs into one state, and only a sliding window of states is kept.
    """
    data = np.frombuffer(word, np.uint8)
    num_columns = log_probabilities.shape[1]
    scores = np.full((trie.longest, num_columns), -np.inf)
    scores[-1] = 0
    for offset in range(0, len(data), _WINDOW_BYTES):
        overlap = min(offset, trie.longest)
        window = data[offset - overlap : offset + _WINDOW_BYTES]
        arcs = np.hstack(
            list(trie.matches(window, len(window) - np.arange(len(window))))
        )
        starts, lengths, piece_ids = arcs[:, arcs[0] + arcs[1] > overlap]
        max_length = int(lengths.max())
        incoming = np.full((len(window) - overlap, max_length, num_columns), -np.inf)
        incoming[starts + lengths - overlap - 1, max_length - lengths] = (
            log_probabilities[piece_ids]
        )
        scores = np.vstack(
            [scores[-trie.longest :], np.empty((len(incoming), num_columns))]
        )
        for state, log_weights in enumerate(incoming, trie.longest):
            scores[state] = np.logaddexp.reduce(
                scores[state - max_length : state] + log_weights
            )
    return scores[-1]
