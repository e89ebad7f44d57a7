"""Rule-based quality filtering at the document and host level.

A host with mostly low-quality documents is rejected entirely, including pages that pass the rules.
Its failure rate is first shrunk towards the mean across hosts (empirical Bayes), so a small host is
not rejected over a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    var_samp,
)

from flowtrace.llm.arrays import (
    Words,
    window_coverage_mask,
    struct_array,
    segment_sums,
    window_hashes,
)
from flowtrace.llm.frames import (
    prepare_for_udfs,
    unique_column_name,
    sanitised_text,
    with_struct_fields,
    join_lookup,
)
from flowtrace.operators.materialise import stored

REPEAT_WINDOW = 8
# Bounds on the prior's weight, in documents. The upper bound ensures a large host's data outweighs the prior.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate for a host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, parameterised by ``mean`` and ``weight`` (alpha plus beta)."""

    mean: float
    weight: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.weight) / (n_documents + self.weight)


def judge_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Add the ``apply_rules`` columns, the host-level results and a ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. ``source_col`` names a
    column of URLs or host names. Documents without a host are evaluated on the rules alone. Null and
    empty texts have no words and fail; long texts are not truncated; duplicate rows are all counted
    and returned. The texts are scanned twice, which is cheaper than materialising them.
    """
    checked_df = apply_rules(docs, rules)
    hosts_df = evaluate_hosts(
        checked_df.select(extract_host(source_col).alias("host"), "rules_failed"),
        rules.max_host_failure_rate,
    )
    temp_col = unique_column_name(checked_df, "_host")
    host_result = col(temp_col)
    is_rejected = coalesce(host_result["rejected"], lit(False))
    columns = {
        "host": host_result["host"],
        "host_failure_rate": host_result["failure_rate"],
        "host_rejected": is_rejected,
        "kept": ~col("rules_failed") & ~is_rejected,
    }
    lookup_df = hosts_df.select(
        col("host").alias("key"), "host", "failure_rate", "rejected"
    )
    return (
        join_lookup(checked_df, extract_host(source_col), lookup_df, temp_col)
        .withColumns(columns)
        .drop(temp_col)
    )


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add text metrics, ``base_failed`` (too short or too repetitive) and ``rules_failed`` (any rule failed).

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier non-blank line) and ``n_repeat_words``
    (words in eight-word windows that occur more than once in the text).
    """

    def exceeds(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > max_percent * col(total_col)

    base_failed = (col("n_words") < rules.min_words) | exceeds(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    symbols_failed = exceeds("n_symbols", rules.max_symbol_percent, "word_chars")
    lines_failed = exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    metrics_df = with_struct_fields(
        prepare_for_udfs(docs),
        arrow_udf(_compute_text_metrics, _METRICS_SCHEMA)(sanitised_text()),
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "rules_failed": base_failed | symbols_failed | lines_failed,
        }
    )


def extract_host(source_col: str) -> Column:
    """Extract the lowercase host from a URL or host name, stripping a leading ``www.``. Return null if absent."""
    source = lower(trim(col(source_col).cast("string")))
    host = regexp_extract(
        source,
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return nullif(host, lit(""))


def evaluate_hosts(results_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``rules_failed`` by ``host`` into counts, a smoothed failure rate and a ``rejected`` flag."""
    counts_df = results_df.groupBy("host").agg(
        count("*").alias("documents"), count_if("rules_failed").alias("failures")
    )
    hosts_df = stored(counts_df).filter("host IS NOT NULL")
    rate = fit_prior(hosts_df).shrink(col("failures"), col("documents"))
    return hosts_df.withColumns(
        {"failure_rate": rate, "rejected": rate > max_failure_rate}
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit the prior to per-host ``failures`` and ``documents`` using the beta-binomial method of moments.

    Hosts are weighted equally, so a host with much of the corpus does not dominate the prior.
    Sampling variance is subtracted to estimate the true between-host variance.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = hosts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if variance is None or mean in (0, 1) or noise == 1:
        return BetaPrior(mean or 0.0, MIN_PRIOR_WEIGHT)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    weight = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_WEIGHT
    return BetaPrior(mean, min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT))


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    continuation_bytes = segment_sums(words.data & 0xC0 == 0x80, words.text_offsets)
    lines_by_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        n_symbols=segment_sums(_IS_SYMBOL[words.data], words.text_offsets),
        n_dup_lines=pa.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text], pa.int64()
        ),
        n_repeat_words=segment_sums(_in_repeated_window(words), words.offsets),
        n_lines=pa.array(map(len, lines_by_text), pa.int64()),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within a text. Windows are sorted by hash, then compared word by word."""
    hashes = words.hashes()
    starts = words.window_starts(REPEAT_WINDOW)
    keys = window_hashes(hashes, REPEAT_WINDOW)[starts] + words.text_of[starts].view(
        np.uint64
    )
    order = np.argsort(keys)
    candidates = np.flatnonzero(np.diff(keys[order]) == 0)
    left_starts = starts[order[candidates]]
    right_starts = starts[order[candidates + 1]]
    is_match = words.text_of[left_starts] == words.text_of[right_starts]
    for shift in range(REPEAT_WINDOW):
        is_match &= hashes[left_starts + shift] == hashes[right_starts + shift]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[left_starts[is_match]] = is_repeated[right_starts[is_match]] = True
    return window_coverage_mask(is_repeated, REPEAT_WINDOW)
