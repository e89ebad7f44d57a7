"""Encode text as token ids with a ``tokenizers`` vocabulary, caching the ids of each distinct word."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from itertools import islice, pairwise
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flowtrace.llm import arrays

# These limits keep each Python worker's word cache under about 150 MB.
MAX_REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32
IDLE_SECONDS = 10
_WORDS_PER_CALL = 256
# UTF-8 lead bytes that cannot start a whitespace character.
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's one of the tests, e.g.  No. 12 345...\n\n \tDéjà vu,  東京 (x).\nof the end. \n"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file on the driver. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. Its ``version`` changes whenever the file's content does."""

    version: str
    definition: str = field(repr=False, compare=False)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        content = Path(path).read_bytes()
        return cls(
            f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}",
            content.decode(),
        )


_encoder_cache: dict[Vocabulary, tuple[Encoder, Timer]] = {}


def get_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the worker's encoder. Its word cache is reused across tasks and released after an idle timeout."""
    encoder, idle_timer = _encoder_cache.get(vocabulary, (None, None))
    _encoder_cache.clear()
    if idle_timer:
        idle_timer.cancel()
    encoder = encoder or Encoder(vocabulary)
    idle_timer = Timer(IDLE_SECONDS, _encoder_cache.pop, (vocabulary, None))
    _encoder_cache[vocabulary] = encoder, idle_timer
    idle_timer.daemon = True
    idle_timer.start()
    return encoder


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Common tokenizers never merge across the space before a word, or between a letter and a following
    comma or full stop. Texts are split at those boundaries, and only uncached parts are encoded.
    If splitting changes the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[bytes, bytes] = {}
        # Whitespace before a special token is encoded like trailing whitespace, so do not split there.
        special_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = _IS_NON_SPACE_LEAD_BYTE & ~np.isin(
            np.arange(256), special_lead_bytes
        )
        self._cuts_words = True
        ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._cuts_words = (
            ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as one flat little-endian uint32 array, and each text's offset into it."""
        encoded, part_indices, part_offsets = self._encode_parts(texts)
        id_buffer, byte_offsets = arrays.flatten_bytes(encoded)
        lengths = (np.diff(byte_offsets) // 4)[part_indices]
        ids = id_buffer.view("<u4")[
            arrays.concat_ranges((byte_offsets // 4)[part_indices], lengths)
        ]
        return ids, arrays.lengths_to_offsets(
            arrays.segment_sums(lengths, part_offsets)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        encoded, part_indices, part_offsets = self._encode_parts(texts)
        _, byte_offsets = arrays.flatten_bytes(encoded)
        return arrays.segment_sums(
            (np.diff(byte_offsets) // 4)[part_indices], part_offsets
        )

    def _encode_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids of the distinct parts, each part's dictionary index, and each text's part offset."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words and len(data):
            is_boundary[:-2] = (
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            ) & self._starts_word[data[1:]]
            is_boundary[offsets - 1] = False
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
            is_boundary[
                before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
            ] = True
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        distinct_parts, part_indices = arrays.dictionary_encode_segments(data, starts)
        encoded = self._recall(distinct_parts.to_numpy(zero_copy_only=False).tolist())
        return (
            pa.array(encoded, pa.large_binary()),
            part_indices,
            np.searchsorted(starts, offsets),
        )

    def _recall(self, parts: list[bytes]) -> list[bytes]:
        if len(self._memo) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._memo = dict(islice(self._memo.items(), MAX_REMEMBERED_WORDS // 2))
        encoded = list(map(self._memo.get, parts))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices,
                self._tokenize([parts[index].decode() for index in indices]),
                strict=True,
            ):
                encoded[index] = ids
                if len(parts[index]) <= MAX_CACHED_WORD_BYTES:
                    self._memo[parts[index]] = ids
        return encoded

    def _tokenize(self, parts: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(parts) + 1))
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]
