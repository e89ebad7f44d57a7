"""Classify groups of payments into typologies by their graph shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, get, lit

from flowtrace.model.pattern_log import ATTACK_KEY, TYPOLOGIES, load_entries
from flowtrace.model.payments import build_links
from flowtrace.operators.graph.edges import degrees
from flowtrace.operators.materialise import checkpointed
from flowtrace.plans.learning.forest import train_forest
from flowtrace.session import resolve_output_folder

# Aggregates over a group's accounts. The ratios normalise for size, so small and large fans are comparable.
_FEATURES = {
    "links": "sum(fan_out)",
    "links_per_account": "avg(fan_out)",
    "sources": "count_if(fan_in = 0)",
    "sinks": "count_if(fan_out = 0)",
    "splitters": "count_if(fan_out > 1)",
    "mergers": "count_if(fan_in > 1)",
    "source_share": "count_if(fan_in = 0) / count(*)",
    "sink_share": "count_if(fan_out = 0) / count(*)",
    "relay_share": "count_if(fan_in > 0 AND fan_out > 0) / count(*)",
    "fan_out_share": "max(fan_out) / sum(fan_out)",
    "fan_in_share": "max(fan_in) / sum(fan_in)",
    "lesser_fan": "least(max(fan_in), max(fan_out))",
    "widest_turn": "max(least(fan_in, fan_out))",
}


def build_shape_features(payments: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row of graph features per payment group, using only the links within that group."""
    payments = checkpointed(payments.select(*group_keys, "sender", "receiver"))
    account_degrees = degrees(build_links(payments, within=group_keys), group_keys)
    features = account_degrees.groupBy(*group_keys).agg(
        *(F.expr(f"double({expr}) AS {name}") for name, expr in _FEATURES.items())
    )
    return (
        payments.select(*group_keys)
        .distinct()
        .join(features, list(group_keys), "left")
        .fillna(0, list(_FEATURES))
    )


def train_typology_model(features: DataFrame, path: str) -> PipelineModel | None:
    """Train on the rows whose ``pattern_name`` is a known typology, and save the model at ``path``."""
    label = array_position(lit(list(TYPOLOGIES)), col("pattern_name")) - 1
    examples = features.withColumn("label", label.cast("double")).filter("label >= 0")
    return train_forest(
        examples, list(_FEATURES), len(TYPOLOGIES), path, numTrees=40, maxDepth=7
    )


def predict_typologies(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``predicted_name`` and ``confidence`` columns. Without a model, they default to 'RANDOM' and 0."""
    if model is None:
        return features.withColumns(
            {"predicted_name": lit("RANDOM"), "confidence": lit(0.0)}
        )
    name = get(lit(list(TYPOLOGIES)), col("prediction").cast("int"))
    confidence = array_max(vector_to_array("probability"))
    return model.transform(features).select(
        *features.columns, name.alias("predicted_name"), confidence.alias("confidence")
    )


def build_attack_features(entries: DataFrame) -> DataFrame:
    """Build shape features for the attacks logged under a known typology."""
    known_entries = entries.filter(col("pattern_name").isin(*TYPOLOGIES))
    return checkpointed(
        build_shape_features(known_entries, [*ATTACK_KEY, "pattern_name"])
    )


def typology_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a classifier for the eight typologies on logged attacks, and return predictions for the holdout set.

    The model is saved as ``typology_model``. Use it with ``build_shape_features`` and ``predict_typologies``
    to classify any group of payments, logged or not.
    """
    features = build_attack_features(load_entries(spark, data_dir))
    is_holdout = col("attack_n") % hold_out_every == 0
    model = train_typology_model(
        features.filter(~is_holdout),
        f"{resolve_output_folder(spark, out_dir)}/typology_model",
    )
    return predict_typologies(model, features.filter(is_holdout)).select(
        *ATTACK_KEY, "pattern_name", "predicted_name"
    )
