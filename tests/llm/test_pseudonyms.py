"""Tests for pseudonymisation. All personal data and keys are synthetic."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from flowtrace.llm.feistel import FeistelCipher
from flowtrace.llm.personal_formats import FORMATS
from flowtrace.llm.pseudonyms import pseudonymise, replace_values, restore
from flowtrace.llm.queries import TRIAL_KEY, pseudonymised_documents, read_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tests.support.compare import bag

KEY = b"first key"
VALUES = [
    ("email", "Zoé.Miller+7@mail3.example.com"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("mistyped_card", "4111111111111112"),
    ("ssn", "123-45-6789"),
    ("ip", "192.0.21.144"),
    ("date", "2024-02-29"),
    ("date", "25/12/1999"),
    ("date", "March 15, 1990"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0958"),
]


def shape(text):
    return re.sub(r"\d", "9", re.sub(r"[^\W\d]", "a", text))


def pseudonymise_text(text, key=KEY, inverse=False):
    return replace_values(text, FeistelCipher(key, inverse), FORMATS)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 17, 256, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize("kind, value", VALUES)
def test_pseudonyms_are_valid_and_format_preserving(kind, value):
    text, outputs = f"Écrire: {value}.\nFin", set()
    for key in (bytes([i]) for i in range(30)):
        output, spans = pseudonymise_text(text, key)
        assert spans == [(kind, 8, len(output) - 5)] and value not in output
        assert pseudonymise_text(output, key, inverse=True) == (
            text,
            [(kind, 8, 8 + len(value))],
        )
        if "March" not in value:
            assert shape(output) == shape(text)
        outputs.add(output)
    assert len(outputs) == 30


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29",
        "DE88 3704 0044",
        "000-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "3.4111111111111111",
        "1234567890123",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonymise_text(text) == (text, [])


def test_format_variants_map_to_same_pseudonym():
    for variants in (
        ["4111111111111111", "4111-1111-1111-1111"],
        ["+1 (202) 555-0143", "202.555.0143", "+12025550143"],
        ["ann@example.org", "Ann@Example.ORG"],
    ):
        assert (
            len(
                {
                    re.sub(r"\W", "", pseudonymise_text(text)[0]).lower()[-10:]
                    for text in variants
                }
            )
            == 1
        )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d %B %Y", "%Y-%m-%dT00:00"]
    day = datetime(1987, 6, 15)
    assert (
        len(
            {
                datetime.strptime(pseudonymise_text(day.strftime(fmt))[0], fmt)
                for fmt in date_formats
            }
            - {day}
        )
        == 1
    )


def test_pseudonyms_are_consistent_across_partitions_and_other_text_is_unchanged(spark):
    texts = 8 * ["call 202-555-0143"] + EDGE_CASE_TEXTS
    result = collect_by_doc_id(
        pseudonymise(make_documents_df(spark, texts).repartition(4), KEY), "text"
    )
    assert (
        result == 8 * [pseudonymise_text(texts[0])[0]] + EDGE_CASE_TEXTS
        and result != texts
    )


def test_sample_corpus_can_be_restored_with_key(spark, sample_dir):
    pseudonymised = pseudonymised_documents(spark, sample_dir)
    original = bag(read_documents(spark, sample_dir), "doc_id", "text")
    assert (
        (bag(pseudonymised, "doc_id", "text") - original).total()
        == pseudonymised.filter("n_replaced > 0").count()
        > 0
    )
    assert bag(restore(pseudonymised, TRIAL_KEY.encode()), "doc_id", "text") == original
