from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from flowtrace.llm.count_min import SATURATED, with_count_estimates
from flowtrace.llm.queries import repeated_passage_report
from flowtrace.llm.repeated_passages import remove_repeated_passages
from flowtrace.operators.materialise import stored
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    run_reference_sql,
    random_words,
)
from tests.support.compare import bag, get_executed_plan


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_report_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert bag(repeated_passage_report(spark, data_dir)) == bag(
        run_reference_sql(repeated_passage_report, data_dir)
    )


@pytest.mark.parametrize("window", [1, 12])
def test_removal_matches_brute_force_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    alphabet = "ab" if window > 1 else list(map(str, range(3000)))
    texts = [tuple(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(60)]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )

    def drop_repeated_windows(text):
        starts = [
            start
            for start in range(len(text))
            if counts[text[start : start + window]] > 1
        ]
        return [
            word
            for i, word in enumerate(text)
            if not any(0 <= i - start < window for start in starts)
        ]

    cleaned = remove_repeated_passages(
        make_documents_df(spark, map(" ".join, texts)), window
    )
    assert [text.split() for text in collect_by_doc_id(cleaned, "text")] == list(
        map(drop_repeated_windows, texts)
    )


def test_removes_only_full_windows_and_preserves_whitespace(spark):
    full_window = random_words(35, 1)
    partial_window = random_words(34, 2)
    texts = [
        f" a\n\nb  {' '.join(full_window)}\nc\t",
        "\n".join(full_window),
        f"d {' '.join(partial_window)}",
        f"{' '.join(partial_window)} e",
        None,
    ]
    cleaned = remove_repeated_passages(make_documents_df(spark, texts))
    assert collect_by_doc_id(cleaned, "text") == [" a\n\nb  c\t", "", *texts[2:]]
    assert (
        get_executed_plan(cleaned.filter("n_removed = 0")).count("ArrowEvalPython") == 1
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(spark):
    row_id = col("id")
    item = (
        when(row_id < 10_000, -1).when(row_id < 12_000, row_id % 1000).otherwise(row_id)
    )
    df = spark.range(30_000).select(
        item.alias("item"), xxhash64(item).alias("key"), lit(1).alias("weight")
    )
    estimates = bag(with_count_estimates(stored(df), 30_000), "item", "estimate")
    assert estimates.total() == 30_000
    assert all(
        estimate >= min(count, SATURATED) for (_, estimate), count in estimates.items()
    )
    assert sum(
        estimate > count for (_, estimate), count in estimates.items()
    ) < 0.02 * len(estimates)
