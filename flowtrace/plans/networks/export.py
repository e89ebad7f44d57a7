"""Export the network as files for bulk loading into a graph database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_if,
    explode,
    lit,
    substring_index,
)

from flowtrace.functions.keys import account_label, extract_bank
from flowtrace.functions.text import ColumnOrName
from flowtrace.model.accounts import load_masters, owned_accounts
from flowtrace.model.payments import load_payments
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.session import resolve_output_folder
from flowtrace.sources.csv_files import csv_writer
from flowtrace.sources.files import HadoopFileSystem


def _node_id(node_type: str, name: ColumnOrName) -> Column:
    return concat(lit(f"{node_type}:"), name)


def _account_node_id(key: str) -> Column:
    return _node_id("account", account_label(key))


def _edge_columns(edge_type: str, source: Column, target: Column) -> list[Column]:
    return [
        lit(edge_type).alias("edge_type"),
        source.alias("source_node"),
        target.alias("target_node"),
    ]


def build_graph_edges(payments: DataFrame, masters: DataFrame) -> DataFrame:
    """Build distinct edges: 'pays' (account to account), 'held_at' (account to bank) and 'owns' (entity to account)."""
    pairs = checkpointed(
        payments.groupBy("sender", "receiver").agg(
            count("*").alias("payments"), count_if("flagged").alias("flagged_payments")
        )
    )
    endpoints = pairs.select(explode(array("sender", "receiver")))
    accounts = masters.select("holder").unionAll(endpoints).dropna().distinct()
    ownership = owned_accounts(masters).select("entity_id", "holder").distinct()

    pays = pairs.dropna().select(
        *_edge_columns(
            "pays", _account_node_id("sender"), _account_node_id("receiver")
        ),
        *pairs.columns[2:],
    )
    held_at = accounts.select(
        _edge_columns(
            "held_at",
            _account_node_id("holder"),
            _node_id("bank", extract_bank("holder")),
        )
    )
    owns = ownership.select(
        _edge_columns(
            "owns", _node_id("entity", "entity_id"), _account_node_id("holder")
        )
    )
    return pays.unionByName(held_at.unionByName(owns), allowMissingColumns=True)


def write_graph(edges: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files under ``edges`` and ``nodes``, each partitioned by type.

    Nodes are derived from the edge endpoints, so no edge can reference a missing node.
    """
    nodes = (
        edges.select(explode(array("source_node", "target_node")).alias("node"))
        .distinct()
        .withColumn("node_type", substring_index("node", ":", 1))
    )

    def write(staging_path: str) -> None:
        csv_writer(edges).partitionBy("edge_type").save(f"{staging_path}/edges")
        csv_writer(nodes).partitionBy("node_type").save(f"{staging_path}/nodes")

    HadoopFileSystem(edges.sparkSession).replace_folder(folder, write)


def export_account_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export accounts, banks, owners and their relationships as node and edge files, and return the edges."""
    edges = stored(
        build_graph_edges(load_payments(spark, data_dir), load_masters(spark, data_dir))
    )
    write_graph(edges, f"{resolve_output_folder(spark, out_dir)}/account_graph")
    return edges
