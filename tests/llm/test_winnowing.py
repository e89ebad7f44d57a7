from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, regexp_extract_all, transform, xxhash64

from flowtrace.llm import winnowing
from flowtrace.llm.winnowing import (
    GRAM_WORDS,
    WINDOW_GRAMS,
    format_fingerprint,
    likeness,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    random_words,
)
from tests.support.compare import get_executed_plan


def reference_fingerprints(word_hashes, gram, window):
    def rotate_left(value, bits):
        return (value << bits | value >> (64 - bits)) % 2**64

    values = [value % 2**64 for value in word_hashes]
    rolling_hash = 0
    gram_hashes = []
    for pos, word_hash in enumerate(values):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(values[pos - gram], gram) if pos >= gram else 0)
        )
        if pos >= min(gram, len(values)) - 1:
            gram_hashes.append((rolling_hash ^ 2**63) >> 24)
    windows = (
        range(len(gram_hashes))[start : start + window]
        for start in range(max(len(gram_hashes) - window, 0) + 1)
    )
    min_positions = {
        min(reversed(positions), key=gram_hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(gram_hashes[pos], pos) for pos in sorted(min_positions)]


@pytest.mark.parametrize(
    "gram, window, block", [(GRAM_WORDS, WINDOW_GRAMS, 1 << 20), (7, 5, 16), (1, 1, 3)]
)
def test_fingerprints_match_rolling_hash_reference(
    spark, monkeypatch, gram, window, block
):
    monkeypatch.setattr(winnowing, "_BLOCK_WINDOWS", block)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(500, 0),
        *(" ".join(rng.choices("ab", k=size)) for size in range(60)),
    ]
    hashes = transform(
        regexp_extract_all("text", lit(r"[^ \t-\r]+"), 0), lambda word: xxhash64(word)
    )
    fingerprinted_df = with_fingerprint(
        make_documents_df(spark, texts), gram=gram, window=window
    )
    for fingerprint, word_hashes in fingerprinted_df.select(
        "fingerprint", hashes
    ).collect():
        assert list(map(tuple, fingerprint)) == reference_fingerprints(
            word_hashes or [], gram, window
        )


def test_always_locates_shared_passage_of_guaranteed_length(spark):
    size = GRAM_WORDS + WINDOW_GRAMS - 1
    texts = [
        random_words(30 + side, 2 * n + side)
        + random_words(size, 1000 + n)
        + random_words(9, side)
        for n in range(100)
        for side in (0, 1)
    ]
    fingerprints = collect_by_doc_id(
        with_fingerprint(make_documents_df(spark, map(" ".join, texts))), "fingerprint"
    )
    for left, right in zip(fingerprints[::2], fingerprints[1::2], strict=True):
        assert any(
            (value, pos + 1) in right for value, pos in left if 30 <= pos < 30 + size
        )


def test_computes_similarity_without_python_udfs(spark):
    words = random_words(2000, 1)
    candidates = [words, words[:1500] + random_words(500, 2), random_words(2000, 3), []]
    pairs_df = (
        make_documents_df(spark, map(" ".join, candidates))
        .repartition(2)
        .withColumn("original", lit(" ".join(words)))
    )
    fingerprinted_df = with_fingerprint(with_fingerprint(pairs_df), "original", "other")
    scored_df = fingerprinted_df.withColumns(
        {
            "likeness": likeness("fingerprint", "other"),
            "shown": format_fingerprint("fingerprint"),
        }
    )
    assert collect_by_doc_id(scored_df, "likeness") == [
        1,
        pytest.approx(0.6, abs=0.03),
        0,
        0,
    ]
    assert collect_by_doc_id(scored_df, "shown")[-1] == ""
    assert "Python" not in get_executed_plan(scored_df)
