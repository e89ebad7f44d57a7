"""Temporary views for analysts who query in SQL. The views are not materialised."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, count, lit, sort_array

from flowtrace.model.labels import MATCH_KEY
from flowtrace.model.pattern_log import normalise_entries, load_entries
from flowtrace.model.payments import load_payments, build_payments
from flowtrace.operators.joins import lookup
from flowtrace.plans.warehouse.raw_tables import union_raw_tables
from flowtrace.schemas import DEDUP_ORDER
from flowtrace.sources.inputs import FLAT_LOGS, LEDGERS

PAYMENT_ATTACKS_VIEW = "payment_attacks"
SMOKE_TEST_VIEW = "smoke_test"


def payments_with_attacks(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Return exactly one row per payment, with its attack numbers and typologies as sorted arrays."""
    attacks = entries.groupBy(*MATCH_KEY).agg(
        count("*").alias("entry_count"),
        sort_array(collect_set("attack_n")).alias("attack_ns"),
        sort_array(collect_set("pattern_name")).alias("pattern_names"),
    )
    attack_numbers = coalesce("attack_ns", array())
    return lookup(payments, attacks, MATCH_KEY).select(
        "raw.*",
        "risk_type",
        coalesce("entry_count", lit(0)).alias("entry_count"),
        F.size(attack_numbers).cast("bigint").alias("attack_count"),
        attack_numbers.alias("attack_ns"),
        coalesce("pattern_names", array()).alias("pattern_names"),
    )


def create_views(payments: DataFrame, entries: DataFrame) -> dict[str, DataFrame]:
    views = {
        PAYMENT_ATTACKS_VIEW: payments_with_attacks(payments, entries),
        SMOKE_TEST_VIEW: payments.sparkSession.sql("SELECT 1 AS test_col"),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def create_views_from_raw_tables(
    raw_tables: Mapping[str, DataFrame], size: str
) -> dict[str, DataFrame]:
    """Create both views over a warehouse's registered raw tables."""
    entries = normalise_entries(union_raw_tables(raw_tables, FLAT_LOGS, size), size)
    ledger = union_raw_tables(raw_tables, LEDGERS, size)
    # Deduplication orders by risk group first. The view omits the other tie-breakers, so null them to shrink the shuffle.
    nulled_cols = {
        name: lit(None).cast(ledger.schema[name].dataType) for name in DEDUP_ORDER[1:]
    }
    return create_views(build_payments(ledger.withColumns(nulled_cols)), entries)


def payment_attacks_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``payment_attacks`` view, with one row per payment even if it matches several attacks.

    Also creates ``smoke_test``, a one-row view that clients can use to test their connection.
    """
    return create_views(load_payments(spark, data_dir), load_entries(spark, data_dir))[
        PAYMENT_ATTACKS_VIEW
    ]
