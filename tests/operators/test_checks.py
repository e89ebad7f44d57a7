from __future__ import annotations

import pytest

from flowtrace.operators.checks import (
    NON_NEGATIVE,
    NOT_NULL,
    UNIQUE,
    ColumnSpec,
    SchemaMismatch,
    enforce_schema,
    failing_rows,
    run_checks,
)
from tests.support.compare import bag
from tests.support.tables import make_df

DECLARED_COLUMNS = (
    ColumnSpec("name", "string", (NOT_NULL, UNIQUE), "What it is called"),
    ColumnSpec("amount", "double", (NON_NEGATIVE,)),
)


@pytest.fixture
def rows(spark):
    values = [
        ("a", 0.0),
        ("a", None),
        ("a", 1.0),
        ("", -1.0),
        (None, -2.0),
        (None, 3.0),
    ]
    return make_df(spark, "name string, amount double", values)


def test_violations_are_counted_per_check(rows):
    assert set(bag(run_checks(rows, DECLARED_COLUMNS))) == {
        ("name", NOT_NULL, 6, 2, False),
        ("name", UNIQUE, 6, 1, False),
        ("amount", NON_NEGATIVE, 6, 2, False),
    }


def test_row_is_reported_once_per_failed_check(rows):
    assert sorted(
        bag(failing_rows(rows, DECLARED_COLUMNS), "amount", "check_name").elements()
    ) == [
        (-2.0, NON_NEGATIVE),
        (-2.0, NOT_NULL),
        (-1.0, NON_NEGATIVE),
        (3.0, NOT_NULL),
    ]


def test_declared_types_are_enforced(rows):
    with pytest.raises(
        SchemaMismatch, match="name .* is missing; amount should be double but is int"
    ):
        enforce_schema(rows.selectExpr("int(amount) AS amount"), DECLARED_COLUMNS)


def test_column_spec_rejects_unknown_check():
    with pytest.raises(ValueError, match="positive"):
        ColumnSpec("amount", "double", ("positive",))
