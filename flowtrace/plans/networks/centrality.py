"""Account centrality in the payment network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtrace.functions.keys import split_account_key
from flowtrace.model.payments import build_links, load_payments
from flowtrace.operators.graph.diffusion import page_rank


def rank_accounts(payments: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute PageRank over the links, weighted by payment count."""
    links = build_links(payments).withColumnRenamed("payments", "weight")
    return page_rank(links, steps, damping).select(*split_account_key("node"), "score")


def account_flow_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by centrality in the payment network to help prioritise investigations.

    The score is PageRank over all links, weighted by payment count. Scores sum to 1.
    """
    return rank_accounts(load_payments(spark, data_dir), steps, damping)
