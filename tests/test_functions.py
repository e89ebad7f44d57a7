"""Tests for parsing and normalizing raw values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from flowtrace.functions.keys import (
    account_key,
    bank,
    extract_bank,
    extract_account_number,
)
from flowtrace.functions.money import (
    format_amount,
    finite_or_null,
    is_pass_through,
    total,
)
from flowtrace.functions.records import is_well_quoted, split_quoted
from flowtrace.functions.text import (
    is_bad_decimal,
    is_bad_integer,
    is_blank,
    parse_decimal,
    parse_time,
    trimmed,
)
from tests.support.compare import bag
from tests.support.tables import make_df

INVALID_INTEGERS = (
    "7.0",
    "7.",
    "1e3",
    "7L",
    "0x7",
    "1 2",
    "+",
    "--7",
    "٧",
    "\x017",
    "7\x7f",
    "9223372036854775808",
)
INVALID_DECIMALS = (
    "NaN",
    "Infinity",
    "1d",
    "1f",
    "0x1p3",
    "1,5",
    ".",
    "e5",
    "1e",
    "ten",
)
INVALID_TIMESTAMPS = (
    "2025/02/29 10:00",
    "2025/13/01 10:00",
    "2025/01/05 24:00",
    "2025/01/05 03:07:00",
    "2025/01/05",
    "2025-01-05 03:07",
    "25/01/05 03:07",
    "2025/01/05  03:07",
    "",
    None,
)

PARSING_CASES = {
    trimmed: {
        "A1": "A1",
        " a b\t": "a b",
        "  x　\r\n": "x",
        "x\u0085": "x",
        "​x": "​x",
        "~é": "~é",
        " a\nb ": "a\nb",
        "  ": "",
        "": "",
        None: None,
    },
    is_blank: {"": True, "  \t": True, None: True, "a": False, " é": False},
    bank: {
        "007": "7",
        " +7\t": "7",
        " 12": "12",
        "-03": "-3",
        "-0": "0",
        "0" * 40 + "5": "5",
        " ": None,
        None: None,
    }
    | dict.fromkeys(INVALID_INTEGERS),
    is_bad_integer: dict.fromkeys(INVALID_INTEGERS, True)
    | dict.fromkeys(("-9223372036854775808", " ", "", None), False),
    parse_decimal: {"1.5": 1.5, " -2e3 ": -2000.0, ".5": 0.5, "+5.": 5.0, " ": None}
    | dict.fromkeys(INVALID_DECIMALS),
    is_bad_decimal: dict.fromkeys(INVALID_DECIMALS, True)
    | dict.fromkeys(("1E-2", " ", "", None), False),
    parse_time: {
        "2025/01/05 03:07": datetime(2025, 1, 5, 3, 7),
        " 2025/1/5 3:7 ": datetime(2025, 1, 5, 3, 7),
        "2024/02/29 23:59": datetime(2024, 2, 29, 23, 59),
    }
    | dict.fromkeys(INVALID_TIMESTAMPS),
    is_well_quoted: dict.fromkeys(
        ("a,b", '"a,b",c', '"a""b",""', '"' + 'x""' * 20_000 + '"'), True
    )
    | dict.fromkeys(('"a,b', 'a"b', '"a"b', ' "a"', '"a" ,b'), False),
    split_quoted: {
        "a,,b,": ("a", "", "b", ""),
        '"a,b", c': ("a,b", " c"),
        '"a""b","",': ('a"b', "", ""),
    },
}


@pytest.mark.parametrize("function", PARSING_CASES)
def test_text_parsing(spark, function):
    input_df = make_df(
        spark, "text string", [(text,) for text in PARSING_CASES[function]]
    )
    assert (
        dict(bag(input_df.withColumn("read", function("text"))).keys())
        == PARSING_CASES[function]
    )


def test_account_keys_sort_lexicographically_by_bank_then_number_and_round_trip(spark):
    accounts = [
        ("-3", "z"),
        ("1", ""),
        ("1", "9/x"),
        ("1", "z"),
        ("10", "0"),
        ("2", "A"),
    ]
    keys_df = make_df(spark, "bank string, number string", accounts[::-1]).select(
        account_key("bank", "number").alias("key")
    )
    assert (
        keys_df.orderBy("key")
        .select(extract_bank("key"), extract_account_number("key"))
        .collect()
        == accounts
    )


def test_amounts_are_formatted_to_six_decimals_and_non_finite_values_are_null(spark):
    amounts_df = make_df(
        spark,
        "amount double",
        [(1e7,), (-0.0,), (0.1,), (1e40,), (math.nan,), (-math.inf,)],
    )
    formatted = [
        text
        for (text,) in amounts_df.select(
            format_amount(finite_or_null("amount"))
        ).collect()
    ]
    assert formatted == [
        "10000000.000000",
        "0.000000",
        "0.100000",
        "1" + "0" * 40 + ".000000",
        None,
        None,
    ]


def test_totals_are_exact(spark):
    amounts_df = make_df(
        spark, "amount double", [(0.1,), (1e15,), (0.2,), (-1e15,), (None,)]
    )
    assert amounts_df.agg(total("amount"), total("amount", lit(False))).first() == (
        0.3,
        0.0,
    )


def test_pass_through_bounds_are_inclusive(spark):
    cases = {
        (0.27, 0.3, True),
        (0.3, 0.3, True),
        (0.269999, 0.3, False),
        (0.300001, 0.3, False),
    }
    amounts_df = make_df(
        spark, "paid double, received double", [case[:2] for case in cases]
    )
    assert (
        set(bag(amounts_df.withColumn("fits", is_pass_through("paid", "received", 90))))
        == cases
    )
