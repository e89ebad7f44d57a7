"""Score payments for laundering risk."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_timestamp

from flowtrace.model.payments import (
    filter_between_accounts,
    load_payments,
    filter_valid_time,
)
from flowtrace.operators.graph.edges import degrees
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.plans.learning.forest import train_forest
from flowtrace.session import resolve_output_folder

_PARTIES = ("sender", "receiver")
_CATEGORICAL_FEATURES = ("risk_type", "payment_format")
_PAYMENT_FEATURES = {
    "log_amount": "log1p(greatest(amount_paid, 0))",
    "whole_amount": "amount_paid % 10 = 0",
    "hour": "hour(txn_time)",
    "to_itself": "sender = receiver",
    "within_bank": "from_bank = to_bank",
    "exchanged": "payment_currency != receiving_currency",
}
_NETWORK_FEATURES = [
    "link_payments",
    "sender_fan_out",
    "sender_fan_in",
    "receiver_fan_out",
    "receiver_fan_in",
]


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Build features from each payment's attributes, its link's payment count and both accounts' degrees.

    No feature is derived from a label. To score a new batch, pass it together with the historical payments.
    """
    numeric_exprs = (
        f"coalesce(double({expr}), 0) AS {name}"
        for name, expr in _PAYMENT_FEATURES.items()
    )
    base_features = stored(
        payments.selectExpr(
            "raw",
            "txn_time",
            "is_laundering",
            *_CATEGORICAL_FEATURES,
            *_PARTIES,
            *numeric_exprs,
        )
    )
    # Join the network features onto the narrow pairs table first, so the payments are shuffled only once.
    pairs = checkpointed(
        base_features.groupBy(*_PARTIES).agg(count("*").alias("link_payments"))
    )
    account_degrees = degrees(
        filter_between_accounts(pairs).selectExpr("sender AS src", "receiver AS dst")
    )
    for party in _PARTIES:
        pairs = lookup(
            pairs,
            account_degrees.toDF(party, f"{party}_fan_out", f"{party}_fan_in"),
            [party],
        )
    return (
        lookup(base_features, pairs, _PARTIES)
        .fillna(0, _NETWORK_FEATURES)
        .drop(*_PARTIES)
    )


def train_payment_model(features: DataFrame, path: str) -> PipelineModel | None:
    """Train on the payments labelled 0 or 1, and save the model at ``path``."""
    label = col("is_laundering").cast("double").alias("label")
    examples = features.filter("is_laundering IN (0, 1)").select(
        *_CATEGORICAL_FEATURES, *_PAYMENT_FEATURES, *_NETWORK_FEATURES, label
    )
    # Feature hashing needs no vocabulary, so it handles payment formats not seen in training.
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES), outputCol="categories", numFeatures=32
    )
    hyperparameters = {
        "numTrees": 20,
        "maxDepth": 7,
        "featureSubsetStrategy": "onethird",
    }
    return train_forest(
        examples,
        [*_PAYMENT_FEATURES, *_NETWORK_FEATURES, "categories"],
        2,
        path,
        [hasher],
        **hyperparameters,
    )


def score_payments(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Return each payment's raw values with a ``score`` from 0 to 1. Without a model, all scores are 0."""
    if model is None:
        scored = features.withColumn("score", lit(0.0))
    else:
        scored = model.transform(features).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("raw.*", "risk_type", "is_laundering", "score")


def laundering_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: str = "2025-03-01",
) -> DataFrame:
    """Train on the labelled payments before ``score_from``, and score all payments from then on for laundering.

    The model is saved as ``payment_model``; load it with ``PipelineModel.load`` to use with ``score_payments``.
    """
    features = stored(
        build_payment_features(filter_valid_time(load_payments(spark, data_dir)))
    )
    in_scoring_period = col("txn_time") >= to_timestamp(lit(score_from))
    model = train_payment_model(
        features.filter(~in_scoring_period),
        f"{resolve_output_folder(spark, out_dir)}/payment_model",
    )
    return score_payments(model, features.filter(in_scoring_period))
