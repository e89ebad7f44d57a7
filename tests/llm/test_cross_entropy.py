from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from flowtrace.llm.cross_entropy import Smoothing, score_documents
from flowtrace.llm.queries import quality_likeness_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
)

END, UNKNOWN = object(), object()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(60, seed % 30) + " of the end" for seed in range(40)),
]
TARGET = [*TEXTS[-20:], *TEXTS[-3:], None, "never never seen"]


def reference_losses(texts, target, smoothing):
    """Return each text's loss under pure-Python target and background bigram models."""

    def extract_bigrams(text):
        return list(pairwise([END, *(text or "").encode().split(), END]))

    corpora = [
        [pair for text in corpus for pair in extract_bigrams(text)]
        for corpus in (target, texts)
    ]
    scales = [len(corpora[0]) / len(corpus) for corpus in corpora]

    def find_frequent_ngrams(key_fn):
        counters = zip(
            (Counter(map(key_fn, corpus)) for corpus in corpora), scales, strict=True
        )
        return {
            key
            for counts, scale in counters
            for key, count in counts.items()
            if count * scale >= smoothing.min_count
        }

    vocabulary = find_frequent_ngrams(lambda pair: pair[1])
    bigrams = find_frequent_ngrams(tuple)

    def replace_oov(word):
        return word if word in vocabulary else UNKNOWN

    def fit_model(corpus, scale):
        word_counts = Counter(replace_oov(word) for _, word in corpus)
        bigram_counts = Counter(pair for pair in corpus if pair in bigrams)
        context_counts = Counter(context for context, _ in bigram_counts.elements())

        def probability(context, word):
            context = replace_oov(context)
            word = replace_oov(word)
            total = scale * word_counts[context] + smoothing.unigram_weight
            unigram_prob = (scale * word_counts[word] + 1) / (
                scale * len(corpus) + len(vocabulary) + 1
            )
            return (
                scale * bigram_counts[context, word]
                + (total - scale * context_counts[context]) * unigram_prob
            ) / total

        for context in (END, UNKNOWN, b"the"):
            assert sum(
                probability(context, word) for word in vocabulary | {UNKNOWN}
            ) == pytest.approx(1)
        return probability

    models = list(map(fit_model, corpora, scales))
    return [
        [
            -sum(math.log2(probability(*pair)) for pair in pairs) / len(pairs)
            for probability in models
        ]
        for pairs in map(extract_bigrams, texts)
    ]


@pytest.mark.parametrize(
    "smoothing", [Smoothing(), Smoothing(min_count=1, unigram_weight=5)]
)
def test_losses_match_reference_regardless_of_broadcast_limit(spark, smoothing):
    docs = make_documents_df(spark, TEXTS)
    target = make_documents_df(spark, TARGET)
    scored = sorted(score_documents(docs, target, smoothing).collect())
    for row, (target_loss, background_loss) in zip(
        scored, reference_losses(TEXTS, TARGET, smoothing), strict=True
    ):
        expected = (target_loss, background_loss, target_loss - background_loss)
        assert (row.target_loss, row.background_loss, row.score) == pytest.approx(
            expected, abs=1e-6
        )
    assert (
        sorted(score_documents(docs, target, smoothing, max_broadcast=200).collect())
        == scored
    )


def test_word_order_alone_distinguishes_held_out_target_texts(spark):
    rng = random.Random(0)

    def random_walk(direction):
        position = rng.randrange(30)
        return " ".join(
            f"w{(position := position + direction * rng.randint(1, 3)) % 30}"
            for _ in range(50)
        )

    texts = [random_walk(1) for _ in range(20)] + [random_walk(-1) for _ in range(80)]
    target = [random_walk(1) for _ in range(40)]
    scores = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, texts), make_documents_df(spark, target)
        ),
        "score",
    )
    assert max(scores[:20]) < 0 < min(scores[20:])


def test_empty_target_gives_zero_scores(spark):
    assert collect_by_doc_id(
        score_documents(
            make_documents_df(spark, ["a a b", None]), make_documents_df(spark, [])
        ),
        "score",
    ) == [0, 0]


def test_high_quality_documents_score_lower(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled = quality_likeness_scores(spark, sample_dir).join(labels, "doc_id")
    means = dict(labelled.groupBy("quality").avg("score").collect())
    assert means[1] < 0 < means[0]
