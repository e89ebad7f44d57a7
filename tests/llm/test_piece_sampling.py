from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from flowtrace.llm.piece_sampling import decode_pieces, sample_pieces, sample_texts
from flowtrace.llm.queries import PIECE_MODEL, sampled_segmentations
from flowtrace.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
)
from tests.support.compare import bag


@pytest.mark.parametrize(
    "text, alpha", [("there é", 0.1), ("rating", 0.0), ("a🜁  b", 0.2)]
)
def test_samples_follow_exact_segmentation_distribution(piece_model, text, alpha):
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(piece_model.pieces)
        if piece_id > piece_model.byte_ids.max()
    }

    def enumerate_segmentations(suffix):
        if not suffix:
            return [()]
        heads = [
            ((ids[prefix],), end)
            for end in range(1, len(suffix) + 1)
            if (prefix := suffix[:end].encode()) in ids
        ]
        if suffix[0].encode() not in ids:
            heads.append((tuple(piece_model.byte_ids[list(suffix[0].encode())]), 1))
        return [
            head + tail
            for head, end in heads
            for tail in enumerate_segmentations(suffix[end:])
        ]

    scores = alpha * piece_model.log_probabilities
    weights = {
        segmentation: math.exp(scores[list(segmentation)].sum())
        for segmentation in enumerate_segmentations(f" {text}")
    }
    n_samples = 40_000
    total_weight = sum(weights.values())
    sampled = sample_texts(
        piece_model, pa.array([text] * n_samples), np.arange(n_samples), alpha
    )
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert observed.keys() <= weights.keys()
    for segmentation, weight in weights.items():
        expected = n_samples * weight / total_weight
        assert abs(observed[segmentation] - expected) <= 5 * math.sqrt(expected) + 1


def test_decode_pieces_and_sentencepiece_both_decode_losslessly(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, " ", prose(2000, 1)]
    sampled = sample_pieces(make_documents_df(spark, texts), piece_model, alpha=0.1)
    sampled = sampled.withColumn("decoded", decode_pieces("piece_ids", piece_model))
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    assert collect_by_doc_id(sampled, "decoded") == [text or "" for text in texts]
    assert list(map(processor.decode, collect_by_doc_id(sampled, "piece_ids"))) == [
        text or "" for text in texts
    ]


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, piece_model):
    docs = make_documents_df(spark, [prose(200, seed // 2) for seed in range(10)])
    coalesced, repartitioned, reseeded = (
        collect_by_doc_id(sample_pieces(df, piece_model, seed), "piece_ids")
        for df, seed in ((docs.coalesce(1), 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert coalesced == repartitioned
    assert len(set(map(tuple, coalesced + reseeded))) == 20


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_all_documents_round_trip(spark, request, folder):
    assert set(
        bag(sampled_segmentations(spark, request.getfixturevalue(folder)), "round_trip")
    ) == {(True,)}
