from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flowtrace.llm.quality import apply_rules, fit_prior, judge_documents
from flowtrace.llm.queries import quality_verdicts
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    prose,
    run_reference_sql,
    make_documents_table,
    random_words,
)
from tests.support.compare import bag


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_verdicts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = quality_verdicts(spark, data_dir).toArrow()
    expected = run_reference_sql(quality_verdicts, data_dir)
    exact_columns = [
        name for name in expected.column_names if name != "host_failure_rate"
    ]
    assert actual.column_names == expected.column_names
    assert bag(actual, *exact_columns) == bag(expected, *exact_columns)
    rates = [
        dict(bag(table, "host", "host_failure_rate").keys())
        for table in (actual, expected)
    ]
    assert rates[0] == pytest.approx(rates[1])


def test_rules_at_threshold_boundaries(spark):
    repeated = random_words(12, 1)
    filler = random_words(56, 2)
    texts = [
        random_words(19, 0),
        random_words(20, 0),
        repeated + filler + repeated,
        repeated + filler[1:] + repeated,
    ]
    checked = apply_rules(make_documents_df(spark, map(" ".join, texts)))
    assert collect_by_doc_id(checked, "n_repeat_words") == [0, 0, 24, 24]
    assert collect_by_doc_id(checked, "base_failed") == [True, False, False, True]


def test_rejects_low_quality_host_but_keeps_host_with_small_sample(spark):
    hosts = {f"fine{i}.example": (i % 4, 20) for i in range(30)}
    hosts |= {"junk.example": (45, 50), "unlucky.example": (2, 3), None: (45, 50)}
    rows = [
        (
            0,
            "buy now" if i < failures else prose(40, i),
            "en",
            host and f"http://{host}:80/{i}",
        )
        for host, (failures, size) in hosts.items()
        for i in range(size)
    ]
    passing_docs = judge_documents(
        spark.createDataFrame(make_documents_table(rows))
    ).filter("NOT rules_failed")
    assert set(bag(passing_docs, "host", "kept")) == {
        (host, host != "junk.example") for host in hosts
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    hosts = pa.table(
        {
            "documents": sizes,
            "failures": rng.binomial(sizes, rng.beta(2, 8, len(sizes))),
        }
    )
    prior = fit_prior(spark.createDataFrame(hosts))
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.06)
