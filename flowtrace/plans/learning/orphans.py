"""Cluster and classify orphan payments by graph shape. A *ring* is a connected component of the orphan graph."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, ln

from flowtrace.functions.keys import IDENTITY_HASHES, split_account_key
from flowtrace.model.labels import load_orphans, find_orphans
from flowtrace.model.pattern_log import ATTACK_KEY, load_entries
from flowtrace.model.payments import build_links, load_flagged_payments
from flowtrace.operators.graph.components import connected_components
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed, materialise_with_count
from flowtrace.plans.learning.typologies import (
    build_attack_features,
    predict_typologies,
    build_shape_features,
    train_typology_model,
)
from flowtrace.plans.networks.groups import find_ring_members
from flowtrace.session import resolve_output_folder
from flowtrace.sources.tables import Table

_COUNTS = ("account_count", "link_count", "max_fan_out", "max_fan_in")
_STARTS = 3


def compute_ring_metrics(orphans: DataFrame) -> DataFrame:
    """Return the account count, link count, and maximum fan-out and fan-in per ``ring``."""
    members = find_ring_members(checkpointed(build_links(orphans)))
    metrics = members.groupBy("ring").agg(
        count("*"), F.sum("fan_out"), F.max("fan_out"), F.max("fan_in")
    )
    return metrics.toDF("ring", *_COUNTS)


def categorise_rings(rings: DataFrame, categories: int) -> DataFrame:
    """Add a ``category`` to materialised rings using k-means on their four log-transformed counts.

    Most rings are small and share the same counts, so points are deduplicated and weighted by frequency.
    The model with the lowest training cost across several random initialisations is used.
    """
    points, point_count = materialise_with_count(rings.groupBy(*_COUNTS).count())
    if not point_count:
        return rings.withColumn("category", lit(0).cast("bigint"))
    points = points.withColumn("features", array_to_vector(array(*map(ln, _COUNTS))))
    # The block solver fails when there are fewer distinct points than categories.
    models = (
        KMeans(k=categories, weightCol="count", solver="row", seed=seed).fit(points)
        for seed in range(_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(points).selectExpr(
        *_COUNTS, "bigint(prediction) AS category"
    )
    return lookup(rings, checkpointed(assignments), _COUNTS)


def orphan_typology_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, categories: int = 8
) -> DataFrame:
    """Cluster rings of orphan payments by shape to identify candidates for new typologies.

    Each category's size and centroid are written to the ``ring_categories`` table.
    """
    rings = categorise_rings(
        checkpointed(compute_ring_metrics(load_orphans(spark, data_dir))), categories
    )
    means = (avg(ln(name)).alias(f"mean_ln_{name}") for name in _COUNTS)
    summary = rings.groupBy("category").agg(count("*").alias("rings"), *means)
    Table(spark, f"{resolve_output_folder(spark, out_dir)}/ring_categories").replace(
        summary
    )
    return rings.select(
        *split_account_key("ring", "ring_bank", "ring_account"), *_COUNTS, "category"
    )


def build_ring_features(orphans: DataFrame) -> DataFrame:
    """Build the typology model's features for each ``ring``, identified by its minimum account key."""
    links = checkpointed(build_links(orphans))
    rings = connected_components(links).select("node", "least").toDF("src", "ring")
    return build_shape_features(
        links.join(rings, "src").selectExpr("ring", "src AS sender", "dst AS receiver"),
        ["ring"],
    )


def orphan_ring_typologies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the closest known typology for each orphan ring, to find attacks missing from the logs.

    The model is trained on all logged attacks and saved as ``ring_typology_model``. A low
    ``confidence`` indicates a ring that resembles none of them.
    """
    entries = checkpointed(
        load_entries(spark, data_dir).select(
            *IDENTITY_HASHES, *ATTACK_KEY, "pattern_name", "sender", "receiver"
        )
    )
    model = train_typology_model(
        build_attack_features(entries),
        f"{resolve_output_folder(spark, out_dir)}/ring_typology_model",
    )
    rings = predict_typologies(
        model,
        build_ring_features(
            find_orphans(load_flagged_payments(spark, data_dir), entries)
        ),
    )
    link_count = col("links").cast("bigint").alias("link_count")
    return rings.select(
        *split_account_key("ring", "ring_bank", "ring_account"),
        link_count,
        "predicted_name",
        "confidence",
    )
