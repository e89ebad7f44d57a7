"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) with edit distance verification.

A sketch samples the k-mers with the smallest hashes and lists them in text order. Each k-mer is tagged
with its occurrence index, so repeats count. Two texts have a matching sketch only if they share those
k-mers *and* their order, so the match rate tracks edit similarity rather than just set overlap.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowtrace.llm import arrays
from flowtrace.llm.arrays import GOLDEN_GAMMA, Words, mix64

BAG_BITS = 1024
_INITIAL_BAND_WIDTH = 256
_MAX_RANKS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Two texts are a candidate pair if ``min_agreeing`` of their ``sketches`` (``sample`` k-mers each) match.

    The defaults assume worst-case edit placement. An edit changes at most three k-mers, so texts with
    similarity 0.8 have a k-mer Jaccard similarity of at least 1/4, and a sketch matches with probability
    at least 1/16. The false negative rate is below 1 in 10,000 at similarity 0.8 and below 1 in 10^11 at
    0.85, provided the shared k-mers keep their order. With five-word k-mers, editing every fifth word
    would change all of them. A lower ``min_similarity`` needs shorter k-mers or more sketches.
    """

    kmer_words: int = 3
    min_similarity: float = 0.8
    sketches: int = 192
    sample: int = 2
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.kmer_words, self.sample, self.min_agreeing) < 1
            or self.min_agreeing > self.sketches
        ):
            raise ValueError(
                "sizes must be positive, and min_agreeing at most sketches"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def max_edits(self, longer_length: np.ndarray | int) -> np.ndarray:
        return np.floor((1 - self.min_similarity) * longer_length + 1e-9).astype(
            np.int64
        )

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text: ``n_words``, ``sketches`` (one hash each) and ``bag`` (bag-of-words bitmap)."""
        words = Words(pc.utf8_lower(texts))
        hashes = words.hashes()
        bags = np.zeros((len(texts), BAG_BITS), bool)
        bags[
            words.text_of,
            _hash_with_occurrence(hashes, words.text_of) % np.uint64(BAG_BITS),
        ] = True
        row_offsets = np.arange(len(texts) + 1)
        return arrays.struct_array(
            n_words=words.counts,
            sketches=arrays.list_array(
                self._sketch(words, hashes).view(np.int64).ravel(),
                row_offsets * self.sketches,
            ),
            bag=arrays.binary_array(np.packbits(bags), row_offsets * BAG_BITS // 8),
        )

    def are_similar(self, left: Sequence[bytes], right: Sequence[bytes]) -> bool:
        """Return whether ``1 - word edit distance / longer length`` is at least ``min_similarity``."""
        return (
            banded_edit_distance(
                left, right, int(self.max_edits(max(len(left), len(right))))
            )
            is not None
        )

    def _sketch(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Compute sketch hashes. Texts are padded at both ends so edits do not penalise short texts more."""
        multipliers = mix64(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
        ) | np.uint64(1)
        padding = self.kmer_words - 1
        counts = words.counts + padding
        offsets = arrays.lengths_to_offsets(counts)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[arrays.concat_ranges(offsets[:-1] + padding, words.counts)] = hashes
        kmers = _hash_with_occurrence(
            arrays.window_hashes(padded, self.kmer_words),
            np.repeat(np.arange(len(counts)), counts),
        )

        sampled = np.zeros((len(words.counts), self.sketches, self.sample), np.uint64)
        for text_index in np.flatnonzero(words.counts):
            text_kmers = kmers[offsets[text_index] : offsets[text_index + 1]]
            count = min(self.sample, len(text_kmers))
            sampled[text_index, :, :count] = text_kmers[
                np.sort(_min_hash_positions(text_kmers, multipliers, count))
            ]

        sketches = multipliers
        for position in range(self.sample):
            sketches = mix64(sketches * GOLDEN_GAMMA + sampled[:, :, position])
        return sketches


def split_lowercase_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split each text into lowercase words, matching the normalisation used for sketching."""
    return map(bytes.split, pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist())


def _hash_with_occurrence(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Mix each hash with its occurrence index within its text."""
    order = np.argsort(hashes, kind="stable")
    positions = np.arange(len(order))
    occurrence = np.empty_like(positions)
    occurrence[order] = positions - np.maximum.accumulate(
        positions * arrays.run_starts(hashes[order], text_indices[order])
    )
    return mix64(hashes + occurrence.view(np.uint64) * GOLDEN_GAMMA)


def _min_hash_positions(
    kmers: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """For each odd multiplier, return the positions of the ``count`` k-mers with the smallest products."""
    positions = np.empty((len(multipliers), count), np.int64)
    chunk_size = max(_MAX_RANKS_AT_ONCE // len(kmers), 1)
    for start in range(0, len(multipliers), chunk_size):
        ranks = multipliers[start : start + chunk_size, None] * kmers
        for sample_index in range(count):
            positions[start : start + chunk_size, sample_index] = min_positions = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_positions] = ~np.uint64(0)
    return positions


def edit_distance_lower_bound(
    left_bags: np.ndarray,
    left_lengths: np.ndarray,
    right_bags: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on each pair's edit distance. A bit set in only one bag implies an unmatched word."""
    left_only = np.bitwise_count(left_bags & ~right_bags).sum(axis=1, dtype=np.int64)
    right_only = np.bitwise_count(right_bags & ~left_bags).sum(axis=1, dtype=np.int64)
    length_diff = left_lengths - right_lengths
    return np.maximum(
        left_only + np.maximum(-length_diff, 0), right_only + np.maximum(length_diff, 0)
    )


def banded_edit_distance(
    source: Sequence[Hashable], target: Sequence[Hashable], max_edits: int
) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_edits``.

    An alignment within that limit stays near the diagonal (Ukkonen, 1985), so only a band of the
    DP table is computed. The band starts narrow and is widened until it covers the distance found.
    """
    length_diff = abs(len(source) - len(target))
    if length_diff > max_edits:
        return None
    prefix_len = _common_prefix_length(source, target)
    suffix_len = _common_prefix_length(
        reversed(source[prefix_len:]), reversed(target[prefix_len:])
    )
    source = source[prefix_len : len(source) - suffix_len]
    target = target[prefix_len : len(target) - suffix_len]

    threshold = min(length_diff + _INITIAL_BAND_WIDTH, max_edits)
    while (
        distance := _distance_in_band(source, target, (threshold + length_diff) // 2)
    ) > threshold:
        if threshold == max_edits:
            return None
        threshold = min(distance, max_edits)
    return distance


def _distance_in_band(
    source: Sequence[Hashable], target: Sequence[Hashable], radius: int
) -> int:
    """Return the cost of an alignment at least as good as any within ``radius`` of the diagonal.

    Each column of the band is stored as two bit vectors, ``vp`` and ``vn``, marking the positive and
    negative vertical deltas (Myers, 1999). The band shifts down after each block of columns.
    """
    block_size = min(max(2 * radius, 128), 4096)
    top = bottom = top_distance = vp = vn = 0
    for block_start in range(0, max(len(target), 1), block_size):
        block = target[block_start : block_start + block_size]
        shift = max(block_start - radius, 0) - top
        top_distance += (
            (vp & ~(-1 << shift)).bit_count()
            - (vn & ~(-1 << shift)).bit_count()
            + len(block)
        )
        top += shift
        overlap = bottom - top
        bottom = min(block_start + len(block) + radius, len(source))
        band_mask = ~(-1 << (bottom - top))
        vp = (vp >> shift | -1 << overlap) & band_mask
        vn = vn >> shift

        match_masks = dict.fromkeys(block, 0)
        for row, item in enumerate(source[top:bottom]):
            if item in match_masks:
                match_masks[item] |= 1 << row
        for item in block:
            xv = match_masks[item] | vn
            d0 = ((xv & vp) + vp) ^ vp | xv
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp = ((vp & d0) << 1 | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return top_distance + vp.bit_count() - vn.bit_count()


def _common_prefix_length(left: Iterable[Hashable], right: Iterable[Hashable]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))
