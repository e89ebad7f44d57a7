"""SentencePiece segmentation lattices for subword sampling (Kudo, 2018).

A segmentation's probability is proportional to the product of its pieces' weights. Forward filtering
sums over all paths to each byte; backward sampling then uses those sums to sample pieces from last
to first. Both passes are vectorised over all words in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from flowtrace.llm import arrays
from flowtrace.llm.arrays import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class PieceModel:
    """The bytes (empty for control ids) and log-probability of each piece id, plus the byte fallback ids."""

    pieces: Sequence[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Load a SentencePiece model file. Byte fallback is required for lossless encoding.

        A unigram model's scores are log-probabilities. A BPE model has only ranks, so its pieces
        are assigned Zipf probabilities. The model's text normalisation rules are not applied.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError(f"{path} has no byte fallback")

        def get_piece_bytes(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                return b""
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace("▁", " ").encode()
            )

        scores = np.array(list(map(model.get_score, ids)))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.maximum(np.array(ids) - byte_ids.max(), 1)
            scores = np.log(zipf_weights / zipf_weights[byte_ids.max() + 1 :].sum())
        scores[byte_ids] = scores.min()
        return cls(list(map(get_piece_bytes, ids)), scores, byte_ids)

    @cached_property
    def _text_pieces(self) -> dict[bytes, int]:
        fallback_ids = set(self.byte_ids.tolist())
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece and piece_id not in fallback_ids
        }

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Transitions (``256 * state + byte``) and each state's piece id. Transition ``n`` leads to state ``n + 1``."""
        prefixes = sorted(
            {
                piece[:end]
                for piece in self._text_pieces
                for end in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = pd.Index(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        return transitions, np.array(
            [self._text_pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.pieces)))

    @cached_property
    def may_join(self) -> np.ndarray:
        """Whether two bytes can be adjacent within a piece or character, indexed by ``256 * byte + next_byte``."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        for pair in {pair for piece in self._text_pieces for pair in pairwise(piece)}:
            table[pair] = True
        return table.ravel()

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield match groups as ``(length, starts, piece_ids)``. Out-of-vocabulary characters use byte fallback."""
        transitions, piece_id_by_state = self._trie
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        needs_fallback = np.ones(len(char_starts), bool)
        char_indices = np.arange(len(char_starts))
        states = np.zeros_like(char_starts)
        for length in count(1):
            starts = char_starts[char_indices]
            states = (
                transitions.get_indexer(256 * states + data[starts + (length - 1)]) + 1
            )
            piece_ids = piece_id_by_state[states]
            hits = np.flatnonzero(piece_ids >= 0)
            yield length, starts[hits], piece_ids[hits]
            matched = char_indices[hits]
            needs_fallback[matched[char_widths[matched] == length]] = False
            active = np.flatnonzero((states > 0) & (bytes_left[starts] > length))
            if not len(active):
                break
            char_indices = char_indices[active]
            states = states[active]
        starts = arrays.concat_ranges(
            char_starts[needs_fallback], char_widths[needs_fallback]
        )
        yield 1, starts, self.byte_ids[data[starts]]


class Lattice:
    """Forward-filtered lattices for a batch of non-empty words, with piece probabilities raised to ``alpha``.

    Node 0 is the start of every word. Every other node follows one byte and is ordered by that byte's
    position in its word, so each forward step operates on a slice. Edges are sorted by target node.
    """

    def __init__(self, model: PieceModel, words: pa.Array, alpha: float) -> None:
        data, offsets = arrays.flatten_bytes(words)
        lengths = np.diff(offsets)
        positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
        node_after = np.empty(len(data), np.int64)
        order = np.argsort(
            positions.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        node_after[order] = np.arange(1, len(data) + 1)
        node_before = np.roll(node_after, 1) * (positions > 0)
        edge_groups = [
            (node_before[starts], node_after[starts + (length - 1)], piece_ids)
            for length, starts, piece_ids in model.matches(
                data, np.repeat(lengths, lengths) - positions
            )
        ]

        in_degree = np.zeros(len(data) + 1, np.int64)
        for _, targets, _ in edge_groups:
            in_degree[targets] += 1
        self._first_edge = arrays.lengths_to_offsets(in_degree)
        self._last_node = node_after[offsets[1:] - 1]
        self._source, self._piece = np.empty((2, self._first_edge[-1]), np.int32)
        # Fill in reverse so each node's longest piece, usually the most likely, comes first.
        cursors = self._first_edge[1:].copy()
        for sources, targets, piece_ids in edge_groups:
            cursors[targets] = edges = cursors[targets] - 1
            self._source[edges], self._piece[edges] = sources, piece_ids
        self._lengths = model.lengths
        node_offsets = 1 + arrays.lengths_to_offsets(np.bincount(positions))
        self._chance = self._filter(
            alpha * model.log_probabilities, in_degree, node_offsets
        )

    def _filter(
        self, weights: np.ndarray, in_degree: np.ndarray, node_offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each edge's probability given its target node. A node's last edge absorbs the remaining mass."""
        forward = np.zeros(len(in_degree))
        edge_probs = np.empty(len(self._piece))
        for start, end in pairwise(node_offsets.tolist()):
            nodes = start + np.flatnonzero(in_degree[start:end])
            edges = slice(self._first_edge[start], self._first_edge[end])
            targets = np.repeat(np.arange(len(nodes)), in_degree[nodes])
            scores = forward[self._source[edges]] + weights[self._piece[edges]]
            max_scores = np.full(len(nodes), -np.inf)
            np.maximum.at(max_scores, targets, scores)
            exp_scores = np.exp(scores - max_scores[targets])
            totals = np.bincount(targets, exp_scores)
            forward[nodes], edge_probs[edges] = (
                max_scores + np.log(totals),
                exp_scores / totals[targets],
            )
        edge_probs[self._first_edge[1:][in_degree > 0] - 1] = np.inf
        return edge_probs

    def sample(
        self, word_indices: np.ndarray, ends: np.ndarray, rng_states: np.ndarray
    ) -> np.ndarray:
        """Sample segmentations for consecutive word occurrences. Return the piece id ending at each byte, or -1.

        Each occurrence is specified by its word index, exclusive end offset and RNG state at that offset.
        """
        sampled_ids = np.full(ends.max(initial=0), -1, np.int32)
        nodes = self._last_node[word_indices]
        while len(nodes):
            edges = self._first_edge[nodes]
            residuals = (mix64(rng_states) >> np.uint64(11)).view(
                np.int64
            ) * 2.0**-53 - self._chance[edges]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residuals[pending] = next_residuals = (
                    residuals[pending] - self._chance[next_edges]
                )
                pending = pending[next_residuals >= 0]
            sampled_ids[ends - 1] = piece_ids = self._piece[edges]
            nodes = self._source[edges]
            active = np.flatnonzero(nodes)
            lengths = self._lengths[piece_ids[active]]
            nodes = nodes[active]
            ends = ends[active] - lengths
            rng_states = rng_states[active] - lengths.view(np.uint64) * GOLDEN_GAMMA
        return sampled_ids
