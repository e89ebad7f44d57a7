from __future__ import annotations

from collections import Counter

import pytest

from flowtrace.llm.token_totals import (
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from flowtrace.sources.files import HadoopFileSystem
from tests.llm.corpus import make_documents_df
from tests.support.compare import bag
from tests.support.tables import make_df


def counts(spark, *rows):
    schema = "source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"
    return make_df(spark, schema, rows)


def test_counts_include_tokenizer_version(spark, vocabulary):
    token_counts = count_tokens(
        make_documents_df(spark, ["the cat", None, "", "é"]), vocabulary
    )
    assert bag(token_counts, "n_tokens", "n_bytes") == Counter(
        [(2, 7), (0, 0), (0, 0), (1, 2)]
    )
    assert token_counts.first().tokenizer_version.startswith("word_bpe_49k@")


@pytest.mark.parametrize("order", ["abcd", "dcbab"])
def test_apply_is_order_independent_and_idempotent(spark, tmp_path, order):
    web = ("web", "en", "v1", 10, 40)
    unclassified = ("web", None, "v1", None, 8)
    books = ("books", "de", "v1", 7, 30)
    batches = {
        "a": insert_deltas(
            counts(spark, web, web, unclassified, books, (None, None, "v2", 3, 9))
        ),
        "b": delete_deltas(counts(spark, books, web)),
        "c": update_deltas(
            counts(spark, unclassified), counts(spark, ("web", "en", "v1", 2, 8))
        ),
        "d": insert_deltas(counts(spark)),
    }
    assert TokenTotals(spark, str(tmp_path)).read().collect() == []
    applied = [
        TokenTotals(spark, str(tmp_path)).apply(name, batches[name]) for name in order
    ]
    assert applied == [name not in order[:i] for i, name in enumerate(order)]

    totals = TokenTotals(spark, str(tmp_path))
    expected = Counter([("web", "en", "v1", 2, 12, 48), (None, None, "v2", 1, 3, 9)])
    assert bag(totals.read()) == expected
    totals.compact()
    assert not totals.apply("a", batches["a"]) and bag(totals.read()) == expected


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("the store is away")

    totals = TokenTotals(spark, str(tmp_path))
    deltas = insert_deltas(counts(spark, ("web", "en", "v1", 10, 40)))
    totals.apply("first", deltas)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "create_json", fail)
        totals.apply("second", deltas)
    assert totals.read().first().n_tokens == 10
    assert totals.apply("second", deltas) and totals.read().first().n_tokens == 20
