"""Remove passages that occur more than once in a corpus.

Most word windows are unique, and shuffling all of them to confirm that would move many times the
corpus size. Instead, a count-min sketch gives an upper bound on each window's count, and only
windows whose bound exceeds one are grouped.

The sketch keys each window by its *anchor* (minimizer): the n-gram with the smallest hash among the
window's n-grams of a fixed, shorter length. Equal windows have equal anchors at equal offsets, so an
anchor occurs at least as often as any of its windows and no duplicate is missed. Adjacent windows
usually share an anchor, so one row represents a run of about eight windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    struct,
)

from flowtrace.llm import arrays, count_min
from flowtrace.llm.arrays import Words
from flowtrace.llm.frames import (
    prepare_for_udfs,
    with_rewritten_text,
    row_key,
    unique_column_name,
    sanitised_text,
    join_lookup,
)
from flowtrace.operators.materialise import materialise_with_count, stored

WINDOW_WORDS = 35
_ANCHORS_PER_WINDOW = 16
_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``n_words`` (before removal) and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere in the
    input, including in the same document. Every occurrence is removed, so duplicate rows all end up
    empty. Whitespace after a removed word is dropped too; everything else is preserved. Null, empty
    and short texts have no window and are returned unchanged. Long texts are scanned in full.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = (
        prepare_for_udfs(docs)
        .select(row_key().alias("row"), sanitised_text().alias("text"))
        .select("row.*", "text")
    )
    candidates = stored(find_candidate_windows(texts, window))
    lookup = stored(
        candidates.join(
            _find_false_positives(texts, candidates, window), _ROW_KEY_COLUMNS, "left"
        )
    )

    def remove_repeats(
        texts: pa.Array, runs: pa.Array, false_positives: pa.Array
    ) -> pa.Array:
        return _remove_windows(Words(texts), runs, false_positives, window)

    temp_column = unique_column_name(docs, "_repeats")
    repeats = col(temp_column)
    joined = join_lookup(
        docs,
        row_key(),
        lookup.select(struct(*_ROW_KEY_COLUMNS).alias("row"), "runs", "alone"),
        temp_column,
    )
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and evaluate it twice.
    remove_udf = arrow_udf(
        remove_repeats, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return with_rewritten_text(
        joined, remove_udf(sanitised_text(), repeats["runs"], repeats["alone"])
    ).drop(temp_column)


def find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``runs`` of windows that the sketch estimates to be repeated, for each document that has any."""
    schema = (
        "id_hash long, text_hash long, first int, windows int, key long, weight int"
    )
    runs, run_count = materialise_with_count(
        texts.mapInArrow(partial(_anchored_runs, window=window), schema), stored
    )
    candidates = count_min.with_count_estimates(runs, run_count).filter("estimate > 1")
    return candidates.groupBy(*_ROW_KEY_COLUMNS).agg(
        collect_set(struct("first", "windows")).alias("runs")
    )


def _find_false_positives(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Collect into ``alone`` the positions of each document's candidate windows whose 128-bit digest is unique.

    Finding the unique windows rather than the repeated ones takes one aggregation and no join back,
    so even a passage shared by a third of the corpus is pre-aggregated to one row per task.
    """
    schema = "id_hash long, text_hash long, position int, high long, low long"
    digests = texts.join(candidates, _ROW_KEY_COLUMNS).mapInArrow(
        partial(_window_digests, window=window), schema
    )
    location_aggs = [
        F.min(name).alias(name) for name in (*_ROW_KEY_COLUMNS, "position")
    ]
    unique_windows = (
        digests.groupBy("high", "low")
        .agg(count("*").alias("occurrences"), *location_aggs)
        .filter("occurrences = 1")
    )
    return unique_windows.groupBy(*_ROW_KEY_COLUMNS).agg(
        collect_list("position").alias("alone")
    )


def _anchored_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with equal anchors. ``weight`` counts the run's distinct anchor positions."""
    ngrams_per_window = min(_ANCHORS_PER_WINDOW, (window + 1) // 2)
    for batch in batches:
        words = Words(batch["text"])
        starts = words.window_starts(window)
        ngram_hashes = arrays.window_hashes(
            words.hashes(), window - ngrams_per_window + 1
        )
        anchors = _sliding_argmin(ngram_hashes, ngrams_per_window)[starts]
        keys, text_indices = ngram_hashes[anchors], words.text_of[starts]
        run_starts = np.flatnonzero(arrays.run_starts(keys, text_indices))
        offsets, text_indices = (
            np.append(run_starts, len(starts)),
            text_indices[run_starts],
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_indices) for name in _ROW_KEY_COLUMNS},
                "first": (starts[run_starts] - words.offsets[text_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(offsets).astype(np.int32),
                "key": keys[run_starts].view(np.int64),
                "weight": arrays.segment_sums(
                    arrays.run_starts(anchors), offsets
                ).astype(np.int32),
            }
        )


def _sliding_argmin(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``size`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & index_mask).view(np.int64)


def _window_starts(runs: pa.Array, words: Words) -> np.ndarray:
    """Return the index of the first word of every window in each text's runs."""
    flat_runs, counts = arrays.flatten_lists(runs)
    run_starts = (
        np.repeat(words.offsets[:-1], counts) + flat_runs.field("first").to_numpy()
    )
    return arrays.concat_ranges(run_starts, flat_runs.field("windows").to_numpy())


def _window_digests(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch["text"])
        starts = _window_starts(batch["runs"], words)
        text_indices = words.text_of[starts]
        high, low = (
            arrays.window_hashes(words.hashes(seed), window)[starts].view(np.int64)
            for seed in (1, 2)
        )
        row_keys = {name: batch[name].take(text_indices) for name in _ROW_KEY_COLUMNS}
        position = (starts - words.offsets[text_indices]).astype(np.int32)
        yield pa.record_batch(
            {**row_keys, "position": position, "high": high, "low": low}
        )


def _remove_windows(
    words: Words, runs: pa.Array, false_positives: pa.Array, window: int
) -> pa.Array:
    is_repeated = np.zeros(len(words), bool)
    is_repeated[_window_starts(runs, words)] = True
    positions, counts = arrays.flatten_lists(false_positives)
    is_repeated[np.repeat(words.offsets[:-1], counts) + positions.to_numpy()] = False
    is_removed = arrays.window_coverage_mask(is_repeated, window)

    next_starts = np.append(words.starts, len(words.data))[1:]
    lengths = (
        np.minimum(next_starts, words.text_offsets[words.text_of + 1]) - words.starts
    )
    remaining_bytes = np.delete(
        words.data, arrays.concat_ranges(words.starts[is_removed], lengths[is_removed])
    )
    offsets = words.text_offsets - arrays.lengths_to_offsets(
        arrays.segment_sums(lengths * is_removed, words.offsets)
    )
    return arrays.struct_array(
        text=arrays.binary_array(remaining_bytes, offsets).cast(pa.string()),
        n_words=words.counts,
        n_removed=arrays.segment_sums(is_removed, words.offsets),
    )
