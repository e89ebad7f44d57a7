"""Tokenization and feature extraction for the secret tagger: token shape, context and file type."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from flowtrace.llm import arrays

# Cue word groups: credential names, token prefixes of well-known services, non-secret identifiers, and "is".
_CUES = (
    "password passwd pwd pass passphrase secret token key apikey auth authorization bearer credential",
    "ghp gho ghs glpat xoxb xoxp sk rk npm hf pypi",
    "id uuid guid commit rev version build order ref invoice http https",
    "is",
)
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_NOT_HEX = 16
_LENGTH_BOUNDARIES = [2, 4, 6, 8, 12, 16, 20, 24, 32, 48]
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1, 2)
_MAX_CUE_DISTANCE = 7
# Each feature template has its own range of feature ids.
_TEMPLATE_SIZE = 1024
FEATURE_COUNT = (len(_NEIGHBOUR_OFFSETS) + 7) * _TEMPLATE_SIZE


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CHAR_FLAGS = (
    _LOWER * _byte_mask(string.ascii_lowercase)
    + _UPPER * _byte_mask(string.ascii_uppercase)
    + _DIGIT * _byte_mask(string.digits)
    + _FOREIGN * (np.arange(256) > 127)
    + _NOT_HEX * (_byte_mask(string.ascii_letters) & ~_byte_mask(string.hexdigits))
).astype(np.uint8)
_JOINS_VALUE, _IS_CODE = _byte_mask("+/_-.!#$%^&*"), _byte_mask("=:;{}[]\"'_")
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_BOUNDARIES, np.arange(_LENGTH_BOUNDARIES[-1] + 1), "right"
).astype(np.int16)
_CUE_WORDS = {
    word: group for group, words in enumerate(_CUES, 1) for word in words.split()
}
_CUE_INDEX = pd.Index(
    [int.from_bytes(word[:8].ljust(8).encode(), "little") for word in _CUE_WORDS],
    dtype="uint64",
)
_CUE_GROUP = np.array([*_CUE_WORDS.values(), 0], np.int16)


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and single punctuation marks. Each line is one CRF sequence."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = arrays.flatten_bytes(texts)
        self._flags = _CHAR_FLAGS[self.data]
        continues_token = np.zeros(len(self.data) + 1, bool)
        continues_token[1:-1] = (self._flags[1:] > 0) & (self._flags[:-1] > 0)
        continues_token[self.text_offsets] = False
        self._joined = continues_token[:-1]
        self.starts = np.flatnonzero((self.data > 0x20) & ~continues_token[:-1])
        self.ends = np.flatnonzero((self.data > 0x20) & ~continues_token[1:]) + 1
        line_breaks = np.append(
            self.text_offsets, np.flatnonzero(self.data == ord("\n"))
        )
        self.line_offsets = np.unique(np.searchsorted(self.starts, line_breaks))

    def features(self) -> np.ndarray:
        """Return the feature ids as an array of shape (templates, tokens)."""
        if not len(self.starts):
            return np.empty((FEATURE_COUNT // _TEMPLATE_SIZE, 0), np.int64)
        lengths = self.ends - self.starts
        first_byte = self.data[self.starts]
        flags = np.bitwise_or.reduceat(self._flags, self.starts).astype(np.int16)
        lowercase_prefixes = arrays.leading_bytes(
            self.data, self.starts, lengths
        ) | np.uint64(0x2020202020202020)
        cue_group = _CUE_GROUP[_CUE_INDEX.get_indexer(lowercase_prefixes)]
        # Encode punctuation by byte value, cue words by group, and other words by coarse shape. Zero means no token.
        token_type = np.where(
            flags == 0,
            first_byte,
            np.where(cue_group > 0, cue_group, 128 + _coarse_shape(flags, lengths)),
        )

        line_lengths = np.diff(self.line_offsets)
        line_pos = arrays.concat_ranges(np.zeros_like(line_lengths), line_lengths)
        tokens_left = np.repeat(line_lengths, line_lengths) - line_pos
        adjacent_to_previous = (np.roll(self.ends, 1) == self.starts) & (line_pos > 0)
        spacing = adjacent_to_previous + 2 * np.roll(adjacent_to_previous, -1).astype(
            np.int16
        )

        # A value is a run of contiguous tokens that could form one credential, such as ``sk-live_4f9``.
        is_value_part = (flags > 0) | _JOINS_VALUE[first_byte]
        is_value_start = ~(
            adjacent_to_previous & is_value_part & np.roll(is_value_part, 1)
        )
        value_starts = np.flatnonzero(is_value_start)
        value_index = np.cumsum(is_value_start) - 1
        value_flags = np.bitwise_or.reduceat(flags, value_starts)
        value_lengths = np.add.reduceat(lengths, value_starts)
        value_shape = _coarse_shape(value_flags, value_lengths)
        switch_rate = np.minimum(
            12 * self._class_switches(self.starts[value_starts]) // value_lengths, 7
        )
        cue_distance = _distance_to_previous_marked(cue_group == 1, line_pos)[
            value_starts
        ]

        templates = [
            flags * 16 + _length_bucket(lengths),
            token_type * 4 + spacing,
            token_type * 4 + is_value_start + 2 * np.roll(is_value_start, -1),
            (value_flags * 16 + _length_bucket(value_lengths))[value_index],
            (
                (switch_rate * 16 + _length_bucket(value_lengths)) * 8
                + cue_group[value_starts]
            )[value_index],
            (cue_distance * 64 + value_shape)[value_index],
            self._file_kinds(first_byte, flags) * 64 + value_shape[value_index],
            *(
                np.roll(token_type, -offset)
                * ((line_pos >= -offset) & (tokens_left > offset))
                for offset in _NEIGHBOUR_OFFSETS
            ),
        ]
        return np.stack(templates) + _TEMPLATE_SIZE * np.arange(len(templates))[:, None]

    def _class_switches(self, starts: np.ndarray) -> np.ndarray:
        """Count transitions between lowercase, uppercase and digits, which are far more frequent in random text."""
        char_classes = self._flags & (_UPPER | _DIGIT)
        switches = np.flatnonzero(
            self._joined & (char_classes != np.roll(char_classes, 1))
        )
        return np.bincount(
            np.searchsorted(starts, switches, "right") - 1, minlength=len(starts)
        )

    def _file_kinds(self, first_byte: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """Return a bitmask per token indicating whether its file is code-like, digit-heavy or long."""
        offsets = np.searchsorted(self.starts, self.text_offsets)
        token_counts = np.diff(offsets)
        is_code = 8 * arrays.segment_sums(_IS_CODE[first_byte], offsets) > token_counts
        is_numeric = 8 * arrays.segment_sums(flags & _DIGIT > 0, offsets) > token_counts
        return np.repeat(
            is_code + 2 * is_numeric + 4 * (token_counts > 24), token_counts
        )


def _length_bucket(lengths: np.ndarray) -> np.ndarray:
    return _LENGTH_BUCKETS[np.minimum(lengths, _LENGTH_BOUNDARIES[-1])]


def _coarse_shape(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode the character classes and length (short, long or very long) as an integer below 64."""
    return (flags & ~_NOT_HEX) * 4 + (lengths >= 6) + (lengths >= 16)


def _distance_to_previous_marked(
    is_marked: np.ndarray, line_pos: np.ndarray
) -> np.ndarray:
    """Return the distance to the last marked token on the line, or zero if none is within ``_MAX_CUE_DISTANCE``."""
    index = np.arange(len(is_marked))
    distance = index - np.maximum.accumulate(
        np.where(is_marked, index, -_MAX_CUE_DISTANCE - 1)
    )
    return distance * (distance <= np.minimum(line_pos, _MAX_CUE_DISTANCE))
