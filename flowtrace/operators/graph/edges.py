"""Edge and node set helpers shared by the graph algorithms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    posexplode,
)

from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed, stored


def degrees(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``fan_out`` and ``fan_in`` for each ``node``. The ``within`` columns identify separate graphs."""
    endpoints = edges.select(
        *within, posexplode(array("src", "dst")).alias("end", "node")
    )
    return endpoints.groupBy(*within, "node").agg(
        count_if(col("end") == 0).alias("fan_out"),
        count_if(col("end") == 1).alias("fan_in"),
    )


def index_nodes(edges: DataFrame) -> DataFrame:
    """Materialise ``degrees`` with a numeric node ID, ``number``. IDs preserve node order but are not consecutive.

    Numeric IDs are much cheaper than strings to shuffle, sort and hash in iterative algorithms.
    """
    return stored(
        degrees(edges)
        .orderBy("node")
        .withColumn("number", monotonically_increasing_id())
    )


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` from a materialised two-column DataFrame of (node, value)."""
    return edges.join(node_values.toDF("src", "src_value"), "src").join(
        node_values.toDF("dst", "dst_value"), "dst"
    )


def resolve_labels(contractions: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final label through a sequence of contractions, each mapping ``node`` to ``label``.

    Each DataFrame is smaller than the previous one, so they are joined in reverse order.
    """
    labels = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        joined = contraction.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Replace each node's arbitrary ``label`` with its component's minimum node (``least``) and ``size``."""
    labels = checkpointed(labels.select("node", "label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return lookup(labels, components, ["label"]).drop("label")
