"""Contract tests for how every operator handles nulls, duplicates, empty tables and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from flowtrace.llm.cross_entropy import score_documents
from flowtrace.llm.near_duplicates import near_duplicate_classes
from flowtrace.llm.packing import pack_documents
from flowtrace.llm.piece_sampling import sample_pieces
from flowtrace.llm.pseudonyms import pseudonymise
from flowtrace.llm.quality import judge_documents
from flowtrace.llm.queries import read_documents
from flowtrace.llm.repeated_passages import remove_repeated_passages
from flowtrace.llm.secret_scan import find_secrets, redact_secrets
from flowtrace.llm.token_totals import count_tokens
from flowtrace.llm.winnowing import with_fingerprint
from tests.llm.corpus import SCHEMA, make_edge_case_documents, write_documents
from tests.support.compare import bag

INTERNAL_COLUMNS = (
    "_fields _REWRITTEN _repeats _repeats_key _host _identity _rank".split()
)
INTERNAL_COLUMNS += "key row node label digest count a.b".split()
OUTPUT_COLUMNS = "n_words kept host secrets pseudonyms fingerprint piece_ids n_tokens score class_id length ids".split()
OPERATORS = {
    "find_secrets": lambda docs, get_fixture: find_secrets(docs, get_fixture("tagger")),
    "redact_secrets": lambda docs, get_fixture: redact_secrets(
        docs, get_fixture("tagger")
    ),
    "score_documents": lambda docs, get_fixture: score_documents(docs, docs),
    "near_duplicate_classes": lambda docs, get_fixture: near_duplicate_classes(docs),
    "pack_documents": lambda docs, get_fixture: pack_documents(
        docs, get_fixture("vocabulary"), 1
    ).filter("piece = 0"),
    "count_tokens": lambda docs, get_fixture: count_tokens(
        docs, get_fixture("vocabulary")
    ),
    "remove_repeated_passages": lambda docs, get_fixture: remove_repeated_passages(
        docs
    ),
    "pseudonymise": lambda docs, get_fixture: pseudonymise(
        docs, b"made up for the test"
    ),
    "judge_documents": lambda docs, get_fixture: judge_documents(docs),
    "with_fingerprint": lambda docs, get_fixture: with_fingerprint(docs),
    "sample_pieces": lambda docs, get_fixture: sample_pieces(
        docs, get_fixture("piece_model")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(
    spark, odd_dir, request, name
):
    invalid_utf8 = spark.sql(
        "SELECT 99L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text"
    )
    docs = read_documents(spark, odd_dir).unionByName(
        invalid_utf8, allowMissingColumns=True
    )
    docs = docs.withColumns(
        dict.fromkeys(
            INTERNAL_COLUMNS + OUTPUT_COLUMNS, create_map(lit("mine"), lit(1))
        )
    )
    result = OPERATORS[name](docs, request.getfixturevalue).toArrow()
    assert bag(result, "doc_id") == bag(make_edge_case_documents(), "doc_id") + Counter(
        [(99,)]
    )
    assert len(set(result.column_names)) == len(result.column_names)
    if "text" in result.column_names:
        assert all(
            result[column].to_pylist() == [[("mine", 1)]] * len(result)
            for column in INTERNAL_COLUMNS
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, tmp_path, request, name):
    docs = read_documents(spark, write_documents(tmp_path, SCHEMA.empty_table()))
    assert OPERATORS[name](docs, request.getfixturevalue).collect() == []
