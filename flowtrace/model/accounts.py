"""Accounts from the master data and investigators' case leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import every, isnotnull, when

from flowtrace.functions.keys import account_key, bank
from flowtrace.functions.text import trimmed
from flowtrace.schemas import CASE_LEADS
from flowtrace.sources.inputs import read_masters, read_table


def normalise_accounts(df: DataFrame, strict: bool = False) -> DataFrame:
    """Normalise ``bank_id`` and ``account_number`` and add their account key as ``holder``."""
    normalised = df.withColumns(
        {
            "bank_id": bank("bank_id", strict),
            "account_number": trimmed("account_number"),
        }
    )
    return normalised.withColumn("holder", account_key("bank_id", "account_number"))


def owned_accounts(masters: DataFrame) -> DataFrame:
    """Return the normalised master rows that have both an owner and an account key."""
    return masters.filter("entity_id IS NOT NULL AND holder IS NOT NULL")


def deduplicate_leads(raw_leads: DataFrame) -> DataFrame:
    """Return one row per ``case_id`` and ``holder`` with the earliest ``follow_from``; null means unbounded."""
    earliest = when(every(isnotnull("follow_from")), F.min("follow_from"))
    leads = normalise_accounts(raw_leads).filter("holder IS NOT NULL")
    return leads.groupBy("case_id", "holder").agg(earliest.alias("follow_from"))


def load_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_accounts(read_masters(spark, data_dir))


def load_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_leads(read_table(spark, data_dir, "case_leads", CASE_LEADS))
