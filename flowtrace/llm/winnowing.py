"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark expressions.

Every n-gram of ``gram`` words is hashed, and the minimum of every ``window`` consecutive hashes is
selected with its position, taking the rightmost on a tie. Two texts that share ``window + gram - 1``
consecutive words therefore share a selected hash within that passage, while shared passages shorter
than ``gram`` words never match. All work is row-local and linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from flowtrace.llm.frames import WHITE_SPACE, sanitised_text

GRAM_WORDS = 4
WINDOW_GRAMS = 8
# A hash uses 40 bits of a long. The remaining bits break ties between equal hashes in a window.
_POSITION_BITS = 24
_BLOCK_WINDOWS = 1 << 20


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "fingerprint",
    gram: int = GRAM_WORDS,
    window: int = WINDOW_GRAMS,
) -> DataFrame:
    """Add the fingerprint of ``text`` as ``output_col``: (``hash``, 0-based word ``position``) structs in text order.

    Null, empty and blank texts get an empty fingerprint. A text shorter than one n-gram gets a single hash
    of all its words, and one shorter than a window gets its minimum hash. Texts are never truncated.
    Rows are processed independently, so equal texts get equal fingerprints and duplicate rows are preserved.
    """
    if gram < 1 or not 1 <= window <= _BLOCK_WINDOWS:
        raise ValueError(
            f"gram must be positive, and window between 1 and {_BLOCK_WINDOWS}"
        )
    word_hashes = transform(
        array_remove(split(sanitised_text(text), WHITE_SPACE), ""),
        lambda word: xxhash64(word),
    )
    ngram_hashes = _let(word_hashes, lambda hashes: _gram_hashes(hashes, gram))
    return docs.withColumn(
        output_col, _let(ngram_hashes, lambda hashes: _winnow(hashes, window))
    )


def likeness(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes. Two empty fingerprints score 1."""
    left_hashes = col(left_col)["hash"]
    right_hashes = col(right_col)["hash"]
    similarity = try_divide(
        F.size(array_intersect(left_hashes, right_hashes)),
        F.size(array_union(left_hashes, right_hashes)),
    )
    return coalesce(similarity, lit(1.0))


def format_fingerprint(fingerprint_col: str) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs, with hashes in hexadecimal."""
    pairs = transform(
        fingerprint_col,
        lambda entry: concat(F.hex(entry["hash"]), lit(":"), entry["position"]),
    )
    return array_join(pairs, ",")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def _gram_hashes(word_hashes: Column, gram: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of every ``gram`` consecutive word hashes.

    The rolling update is ``hash = rotate(hash, 1) ^ entering ^ rotate(leaving, gram)``. Spark has no array
    scan, so the same values are built by combining shorter n-grams in a logarithmic number of passes.
    """

    def combine_hashes(
        prefixes: Column, suffixes: Column, prefix_len: int, suffix_len: int
    ) -> Column:
        count = F.size(suffixes) - prefix_len
        return zip_with(
            F.slice(prefixes, 1, count),
            F.slice(suffixes, prefix_len + 1, count),
            lambda prefix, suffix: _rotate_left(prefix, suffix_len).bitwiseXOR(suffix),
        )

    def hash_ngrams(size: int) -> Column:
        if size == 1:
            return word_hashes
        if size % 2:
            return combine_hashes(hash_ngrams(size - 1), word_hashes, size - 1, 1)
        return _let(
            hash_ngrams(size // 2),
            lambda halves: combine_hashes(halves, halves, size // 2, size // 2),
        )

    full_text_hash = aggregate(
        word_hashes,
        lit(0).cast("long"),
        lambda acc, word_hash: _rotate_left(acc, 1).bitwiseXOR(word_hash),
    )
    return (
        when(F.size(word_hashes) >= gram, hash_ngrams(gram))
        .when(F.size(word_hashes) > 0, array(full_text_hash))
        .otherwise(word_hashes)
    )


def _winnow(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash and its position, working in blocks so offsets fit in the low bits."""
    offset_mask = (1 << _POSITION_BITS) - 1
    last_window_start = greatest(F.size(hashes) - window, lit(0))

    def find_window_minima(sort_keys: Column) -> Column:
        window_starts = sequence(
            lit(1), greatest(F.size(sort_keys) - window + 1, lit(1))
        )
        return array_distinct(
            transform(
                window_starts,
                lambda start: array_min(F.slice(sort_keys, start, window)),
            )
        )

    def select_block_positions(block_start: Column) -> Column:
        block = F.slice(hashes, block_start + 1, _BLOCK_WINDOWS + window - 1)
        sort_keys = transform(
            block, lambda value, offset: value.bitwiseOR(offset_mask).bitwiseXOR(offset)
        )
        min_keys = _let(sort_keys, find_window_minima)
        return transform(
            min_keys,
            lambda key: block_start
            + bitwise_not(key).bitwiseAND(offset_mask).cast("int"),
        )

    def build_entry(position: Column) -> Column:
        # Adding half the range preserves the ordering of the signed values.
        value = shiftright(hashes[position], _POSITION_BITS) + (
            1 << (63 - _POSITION_BITS)
        )
        return struct(value.alias("hash"), position.alias("position"))

    block_starts = sequence(lit(0), last_window_start, lit(_BLOCK_WINDOWS))
    positions = array_distinct(flatten(transform(block_starts, select_block_positions)))
    return transform(
        when(F.size(hashes) > 0, positions).otherwise(array()), build_entry
    )
