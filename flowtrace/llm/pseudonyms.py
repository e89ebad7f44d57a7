"""Replace PII with format-preserving pseudonyms.

A pseudonym depends only on the value and a secret key. Equal values therefore stay linked across
documents, partitions and runs, distinct values never collide, and no lookup table is stored or
shuffled. Anyone with the key can reverse the replacement.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from flowtrace.llm.feistel import FeistelCipher
from flowtrace.llm.frames import prepare_for_udfs, with_rewritten_text, sanitised_text
from flowtrace.llm.personal_formats import FORMATS

# Every PII format contains one of these characters, and none spans a line break.
_PII_PREFILTER = re.compile("[0-9@]")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)})


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(FORMATS)
) -> DataFrame:
    """Replace valid PII of the given ``kinds`` in ``text``, and add a ``pseudonyms`` column of output spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. All other content,
    including null and empty texts, is unchanged. Long texts are scanned in full. Rows are processed
    independently, so duplicates are preserved. As with any permutation, a value may rarely map to itself.
    """
    return _apply_cipher(docs, FeistelCipher(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(FORMATS)
) -> DataFrame:
    """Reverse ``pseudonymise``. Dates are restored to the same day, but padding or abbreviation may differ."""
    return _apply_cipher(docs, FeistelCipher(key, inverse=True), kinds)


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    if unknown := set(kinds) - set(FORMATS):
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")

    def replace_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [replace_values(text, cipher, kinds) for text in texts.to_pylist()],
            _RESULT_TYPE,
        )

    schema = (
        "text string, pseudonyms array<struct<kind: string, start: long, end: long>>"
    )
    return with_rewritten_text(
        prepare_for_udfs(docs), arrow_udf(replace_pii, schema)(sanitised_text())
    )


def replace_values(
    text: str, cipher: FeistelCipher, kinds: Collection[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, output_length = [], [], 0
    for line in text.splitlines(keepends=True):
        position = 0
        for start, end, kind, replacement in (
            _find_valid_values(line, cipher, kinds)
            if _PII_PREFILTER.search(line)
            else ()
        ):
            parts += [line[position:start], replacement]
            output_length += start - position + len(replacement)
            spans.append((kind, output_length - len(replacement), output_length))
            position = end
        parts.append(line[position:])
        output_length += len(line) - position
    return "".join(parts), spans


def _find_valid_values(
    line: str, cipher: FeistelCipher, kinds: Collection[str]
) -> list[tuple[int, int, str, str]]:
    """Return a line's valid PII matches in order. An invalid match does not suppress an overlapping valid one."""
    valid_matches = []
    matched_mask = bytearray(len(line))
    for kind, (pattern, permute) in FORMATS.items():
        position = 0
        while kind in kinds and (match := pattern.search(line, position)):
            start, end = match.span()
            position = start + 1
            if not any(matched_mask[start:end]) and (
                replacement := permute(cipher, match[0])
            ):
                valid_matches.append((start, end, kind, replacement))
                matched_mask[start:end], position = b"\1" * (end - start), end
    return sorted(valid_matches)
