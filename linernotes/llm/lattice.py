"""Subword segmentation lattices, with a forward-backward algorithm vectorised across words."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linernotes.llm.batches import to_utf8_buffer


class PieceTrie(NamedTuple):
    """A trie of byte strings. Node ``n + 1`` is reached by ``edges[n]``: 256 * parent + byte."""

    edges: np.ndarray
    piece_at_node: np.ndarray

    @classmethod
    def build(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie from vocabulary pieces.

        ``pieces`` must be distinct and include all single bytes, so any word can be segmented.
        """
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        # Numbering nodes in breadth-first order keeps the edges sorted.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        edges = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        piece_at_node = np.full(len(node_ids), -1, np.int32)
        piece_at_node[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(edges, piece_at_node)

    def follow(self, nodes: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        edge_keys = 256 * nodes + byte_values
        edge_indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[edge_indices] == edge_keys, edge_indices + 1, 0)


class Arcs(NamedTuple):
    """A batch of lattice arcs for pieces with the same length and offset in different words."""

    words: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    length: int


class Lattice:
    """A lattice for a batch of words. Each piece occurrence is an arc between byte boundaries."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        buffer, offsets = to_utf8_buffer(words)
        data = np.frombuffer(buffer, np.uint8)
        lengths = np.diff(offsets)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._points = len(data) + len(words)
        self._arcs = []
        remaining_words = np.arange(len(words), dtype=np.int32)
        for start in range(lengths.max(initial=0)):
            active_words = remaining_words = remaining_words[
                lengths[remaining_words] > start
            ]
            nodes = np.zeros(len(active_words), np.int64)
            end = start
            while len(active_words):
                nodes = trie.follow(nodes, data[offsets[active_words] + end])
                end += 1
                pieces = trie.piece_at_node[nodes]
                is_piece = pieces >= 0
                sources = self._first[active_words[is_piece]] + start
                self._arcs.append(
                    Arcs(active_words[is_piece], pieces[is_piece], sources, end - start)
                )
                can_extend = (nodes > 0) & (lengths[active_words] > end)
                active_words = active_words[can_extend]
                nodes = nodes[can_extend]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood under each column of ``log_probabilities``."""
        shape = (self._points, log_probabilities.shape[1])
        return self._forward(shape, lambda arcs: log_probabilities[arcs.pieces])[
            self._last
        ]

    def add_expected_counts(
        self,
        counts: np.ndarray,
        log_probabilities: np.ndarray,
        column_indices: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add weighted expected piece counts to ``counts``, using each word's assigned column."""

        def get_log_weights(arcs: Arcs) -> np.ndarray:
            return log_probabilities[arcs.pieces, column_indices[arcs.words]]

        log_alpha = self._forward(self._points, get_log_weights)
        log_beta = np.full(self._points, -np.inf)
        log_beta[self._last] = np.log(weights) - log_alpha[self._last]
        for arcs in reversed(self._arcs):
            suffix_scores = get_log_weights(arcs) + log_beta[arcs.sources + arcs.length]
            log_beta[arcs.sources] = np.logaddexp(log_beta[arcs.sources], suffix_scores)
            count_indices = (arcs.pieces, column_indices[arcs.words])
            np.add.at(
                counts, count_indices, np.exp(log_alpha[arcs.sources] + suffix_scores)
            )

    def _forward(
        self, shape, get_log_weights: Callable[[Arcs], np.ndarray]
    ) -> np.ndarray:
        """Compute the log of the total weight of all paths from a word's start to each position."""
        log_alpha = np.full(shape, -np.inf)
        log_alpha[self._first] = 0
        for arcs in self._arcs:
            targets = arcs.sources + arcs.length
            prefix_scores = log_alpha[arcs.sources] + get_log_weights(arcs)
            log_alpha[targets] = np.logaddexp(log_alpha[targets], prefix_scores)
        return log_alpha
