from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowtrace.llm import near_duplicates
from flowtrace.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from flowtrace.llm.order_minhash import (
    OrderMinHash,
    banded_edit_distance,
    edit_distance_lower_bound,
)
from flowtrace.llm.queries import read_documents
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    random_words,
)
from tests.support.compare import bag

METHOD = OrderMinHash()


def reference_edit_distance(left, right):
    offsets = prev_row = np.arange(len(right) + 1)
    for i, item in enumerate(left, 1):
        mismatches = np.array([item != other for other in right], int)
        prev_row = (
            np.minimum.accumulate(
                np.r_[i, np.minimum(prev_row[:-1] + mismatches, prev_row[1:] + 1)]
                - offsets
            )
            + offsets
        )
    return prev_row[-1]


def compute_sketches(*texts):
    return np.array(
        METHOD.describe(pa.array(map(" ".join, texts))).field("sketches").to_pylist()
    )


def random_pairs(count, max_length):
    rng = random.Random(max_length)
    for _ in range(count):
        alphabet = random_words(rng.choice([2, 5, 200]), 0)
        original = rng.choices(alphabet, k=rng.randrange(max_length))
        edited = list(original)
        for _ in range(rng.randrange(6)):
            start = rng.randint(0, len(edited))
            inserted = rng.choices(alphabet, k=rng.randrange(max_length // 8))
            edited[start : start + rng.randrange(max_length // 8)] = inserted
        yield original, edited


@pytest.mark.parametrize("count, longest", [(400, 24), (40, 700)])
def test_banded_edit_distance_matches_reference(count, longest):
    for left, right in random_pairs(count, longest):
        distance = reference_edit_distance(left, right)
        for max_distance in {
            0,
            max(distance - 1, 0),
            distance,
            distance + 1,
            2 * longest,
        }:
            assert banded_edit_distance(left, right, int(max_distance)) == (
                distance if distance <= max_distance else None
            )


def test_lower_bound_never_exceeds_edit_distance():
    for left, right in random_pairs(150, 120):
        bitmaps = (
            METHOD.describe(pa.array([" ".join(left), " ".join(right)]))
            .field("bag")
            .to_pylist()
        )
        left_bitmap, right_bitmap = (
            np.frombuffer(bitmap, np.uint64)[None] for bitmap in bitmaps
        )
        assert edit_distance_lower_bound(
            left_bitmap, np.array([len(left)]), right_bitmap, np.array([len(right)])
        ) <= reference_edit_distance(left, right)


def test_sketches_are_sensitive_to_order_and_repetition():
    head = random_words(300, 1)
    tail = random_words(300, 2)
    original, edited, swapped, repeated = compute_sketches(
        head + tail,
        replace_words(head + tail, [7], "x"),
        tail + head,
        4 * (head + tail),
    )
    assert (original == edited).mean() > 0.85
    assert 0.3 < (original == swapped).mean() < 0.7
    assert (original == repeated).mean() < 0.2


def test_edit_distance_threshold_is_exact(spark):
    first = random_words(200, 1)
    second = random_words(200, 2)
    third = random_words(200, 3)
    texts = [
        first,
        replace_words(first, range(40), "x"),
        second,
        replace_words(second, range(41), "x"),
        third,
        third[100:] + third[:100],
    ]
    assert collect_by_doc_id(
        near_duplicate_classes(make_documents_df(spark, map(" ".join, texts))),
        "class_id",
    ) == [0, 0, 2, 3, 4, 5]


def test_classes_match_brute_force_with_scattered_edits(spark):
    # The texts and their edits are synthetic test data.
    rng, texts = random.Random(1), []
    for seed, length in enumerate(4 * [5, 6, 10, 15, 40, 150]):
        periodic_base, random_base, deletion_base, over_threshold_base = (
            random_words(length, 4 * seed + kind) for kind in range(4)
        )
        texts += [periodic_base, replace_words(periodic_base, range(2, length, 5), "x")]
        texts += [
            random_base,
            replace_words(random_base, rng.sample(range(length), length // 5), "x"),
        ]
        texts += [
            deletion_base,
            [word for position, word in enumerate(deletion_base) if position % 5 != 2],
        ]
        texts += [
            over_threshold_base,
            replace_words(over_threshold_base, [0, *range(2, length, 5)], "x"),
        ]

    classes = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        shorter, longer = sorted((texts[i], texts[j]), key=len)
        if reference_edit_distance(shorter, longer) <= len(longer) // 5:
            merged_labels = {classes[i], classes[j]}
            classes = [
                min(merged_labels) if label in merged_labels else label
                for label in classes
            ]
    assert len(set(classes)) == 5 * len(texts) // 8
    assert (
        collect_by_doc_id(
            near_duplicate_classes(make_documents_df(spark, map(" ".join, texts))),
            "class_id",
        )
        == classes
    )


def test_classes_match_brute_force_with_large_buckets(spark, monkeypatch):
    """Texts built from the same blocks share buckets and bags of words, but match only if the block order is the same."""
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 8)
    rng = random.Random(0)
    blocks = [random_words(25, seed) for seed in range(4)]
    texts = [
        replace_words(
            sum(rng.sample(blocks, 4), []), rng.sample(range(100), 2), f"x{n}"
        )
        for n in range(60)
    ]
    texts += [
        replace_words(random_words(100, 9), range(15 * step), "y") for step in range(7)
    ]

    sketches, classes = compute_sketches(*texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if banded_edit_distance(texts[i], texts[j], 20) is not None:
            assert (sketches[i] == sketches[j]).sum() >= METHOD.min_agreeing
            merged_labels = {classes[i], classes[j]}
            classes = [
                min(merged_labels) if label in merged_labels else label
                for label in classes
            ]
    assert len(set(classes)) > 15 and classes[-1] == 60
    assert (
        collect_by_doc_id(
            near_duplicate_classes(make_documents_df(spark, map(" ".join, texts))),
            "class_id",
        )
        == classes
    )


def test_large_class_needs_few_comparisons_and_boilerplate_does_not_match(
    spark, monkeypatch
):
    original_links = near_duplicates._links
    pair_counts = []

    def links_spy(entries, *args):
        pair_counts.append(entries.selectExpr("explode(partners)").count())
        return original_links(entries, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        replace_words(random_words(120, 0), [i % 120], f"x{i}") for i in range(900)
    ]
    texts += [random_words(120, 0)] * 300 + [
        random_words(60, 1) + random_words(60, seed) for seed in range(2, 302)
    ]
    sizes = collect_by_doc_id(
        near_duplicate_classes(make_documents_df(spark, map(" ".join, texts))),
        "class_size",
    )
    assert sizes == [1200] * 1200 + [1] * 300
    assert sum(pair_counts) < 3 * 900


def test_near_misses_of_large_class_do_not_cause_row_explosion(spark, monkeypatch):
    original_links = near_duplicates._links
    row_counts = []

    def links_spy(entries, *args):
        row_counts.append(entries.count())
        return original_links(entries, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    # The texts and their edits are synthetic test data.
    texts = [
        replace_words(random_words(120, 0), [i % 120], f"x{i}") for i in range(400)
    ]
    texts += [
        replace_words(random_words(120, 0), range(24), f"y{i}")[:-1] + ["z"] * 2
        for i in range(20)
    ]
    texts += [
        random_words(120, 0)[shift:] + random_words(120, 0)[:shift]
        for shift in range(30, 70)
    ]
    sizes = collect_by_doc_id(
        near_duplicate_classes(make_documents_df(spark, map(" ".join, texts))),
        "class_size",
    )
    assert sizes == [400] * 400 + [20] * 20 + [40] * 40
    assert sum(row_counts) < 8 * len(texts)


def test_deduplication_keeps_one_row_per_class(spark, odd_dir):
    dropped_ids = bag(make_edge_case_documents(), "doc_id") - bag(
        drop_near_duplicates(read_documents(spark, odd_dir)), "doc_id"
    )
    assert dropped_ids == Counter(
        {(1,): 1, (2,): 1, (None,): 1, (40,): 2, (2**63 - 1,): 1}
    )
