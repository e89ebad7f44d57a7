from __future__ import annotations

import random
import time
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flowtrace.llm import tokenizing
from flowtrace.llm.packing import OpenBins, assemble_sequences, pack_documents
from flowtrace.llm.queries import packing_plan
from flowtrace.llm.tokenizing import Encoder, Vocabulary, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support.compare import bag, get_executed_plan


def assert_encoding_matches_library(vocabulary):
    rng = random.Random(0)
    fragments = [*"ab .,\n\t'sé1 ́ 　\x85\x1c—!Σ東", "  ", "<|endoftext|>", "the"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(300, 0),
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]
    texts += ["a\n\n", "b\n\n<|endoftext|>"]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoder = Encoder(vocabulary)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 2000)
    assert_encoding_matches_library(Vocabulary.read(tokenizer_file(name)))


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    assert_encoding_matches_library(Vocabulary("prefixed", tokenizer.to_str()))


def test_cached_encoder_is_evicted_when_idle(vocabulary, monkeypatch):
    encoder_ref = weakref.ref(tokenizing.get_encoder(vocabulary))
    monkeypatch.setattr(tokenizing, "IDLE_SECONDS", 0.01)
    assert tokenizing.get_encoder(vocabulary) is encoder_ref()
    time.sleep(1)
    assert encoder_ref() is None


def test_bitset_best_fit_matches_linear_scan():
    rng = random.Random(0)
    bins = OpenBins(50, 4)
    free_space = {}
    n_opened = 0
    for size in (rng.randint(1, 50) for _ in range(5000)):
        best_bin = min(
            (bin_id for bin_id in free_space if free_space[bin_id] >= size),
            key=free_space.get,
            default=n_opened,
        )
        if best_bin == n_opened:
            n_opened += 1
            if len(free_space) == 4 and size < 50:
                del free_space[min(free_space, key=free_space.get)]
        available = free_space.pop(best_bin, 50)
        if available > size:
            free_space[best_bin] = available - size
        assert bins.place(size) == (best_bin, 50 - available)
        assert bins.open == len(free_space) <= 4


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_packs_all_tokens_into_nearly_full_contiguous_sequences(
    spark, vocabulary, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[
                row["doc_id"], piece, start, len(chunk), zlib.crc32(chunk.tobytes())
            ] += 1

    plan = packing_plan(spark, data_dir)
    assert "Exchange" not in get_executed_plan(plan)
    pieces = plan.toArrow()
    assert bag(pieces, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        bag(pieces, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 4096 + 1


def test_sequences_are_assembled_in_order(spark, vocabulary):
    pieces = pack_documents(
        make_documents_df(spark, ["a", "b c d e f g", None]).coalesce(1),
        vocabulary,
        1,
        capacity=5,
    )
    a, b, c, d, e, f, g = (
        Tokenizer.from_str(vocabulary.definition).encode("a b c d e f g").ids
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), *row[2:])
        for row in assemble_sequences(pieces).collect()
    ]
    assert sorted(actual) == [
        ([a, 1, g, 1, 1], [0, 1, 2], [0, 2, 4]),
        ([b, c, d, e, f], [1], [0]),
    ]
