"""Value propagation along timestamped edges, across many graphs in parallel.

An edge's value depends on the earlier edges into and out of its source, so these must be processed in order.
Each graph is split into time-ordered slices of bounded size. Each iteration processes the next slice of
every graph, and Spark carries the node values over to the next iteration. The number of iterations scales
with the size of the largest graph, not the length of its chains.

Only edges that depend on each other must share a task. Edges whose source has no earlier incoming edge are
processed in one pass before the first iteration. The rest of each slice is partitioned by connected component.

Values are arbitrary-precision integers, so they are serialised as strings.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, struct, xxhash64

from flowtrace.operators.graph import in_task
from flowtrace.operators.graph.components import component_labels
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import (
    materialise_with_count,
    materialise_with_metrics,
    make_rolling_materialiser,
    stored,
)
from flowtrace.operators.running import running
from flowtrace.session import get_shuffle_partitions

EDGES_PER_SLICE = 500_000
EDGE_COLUMNS = ["graph", "src", "dst", "time"]
_NODE_KEY = ["graph", "dst"]
_TIMESTAMPS_PER_CHUNK = 60


@dataclass(frozen=True)
class PropagationRule:
    """Defines how values propagate along edges. Every node starts at 0.

    ``move`` maps an edge and its source's value to (message to send, amount to deduct from the source).
    ``fold`` merges the message into the destination's value after all edges with that timestamp are processed.
    """

    move: Callable[[dict, int], tuple[int, int]]
    fold: Callable[[int, int], int]


LONGEST_CHAIN_RULE = PropagationRule(in_task.go_one_deeper, max)
# Edges have ``paid`` and ``received`` in integer millionths. A ``from_lead`` edge is traced in full.
FUND_TRACING_RULE = PropagationRule(in_task.pass_money_on, operator.add)


def compute_chain_layers(
    edges: DataFrame, slice_edges: int = EDGES_PER_SLICE
) -> DataFrame:
    """Return each distinct edge (``graph``, ``src``, ``dst``, ``time``) with its ``layer``.

    ``layer`` is the length of the longest chain ending in that edge. A chain's edges belong to one
    graph, and each leaves the previous edge's destination at a strictly later time.
    """
    propagated, _ = propagate_values(
        edges.select(*EDGE_COLUMNS).distinct(),
        LONGEST_CHAIN_RULE,
        slice_edges=slice_edges,
    )
    return propagated.select(*EDGE_COLUMNS, col("gives").cast("bigint").alias("layer"))


def propagate_values(
    edges: DataFrame,
    rule: PropagationRule,
    tiebreakers: Sequence[Column | str] = (),
    slice_edges: int = EDGES_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``rule`` to the edges, ordered by ``time`` and then ``tiebreakers``.

    Returns the edges with their messages in ``gives``, and the final node values. These are partial
    values (``graph``, ``dst``, ``holds``) that the caller must still aggregate per node.
    """
    order = ["time", *tiebreakers, "src", "dst"]
    chunk = floor(col("time") / _TIMESTAMPS_PER_CHUNK)
    numbered = running(
        _flag_dependent_edges(stored(edges)),
        ["graph"],
        struct(*order),
        chunk,
        {"slice": lit(1)},
    )
    sliced, last_slice = materialise_with_metrics(
        numbered.withColumn("slice", floor((col("slice") - 1) / slice_edges)),
        F.max("slice"),
        keep=partial(stored, partition_by="slice"),
    )
    sliced = sliced.withColumn("gives", lit(None).cast("string"))
    num_partitions = get_shuffle_partitions(edges.sparkSession)

    def run_sweep(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition(
            num_partitions, *in_task.PIECE_KEY
        ).sortWithinPartitions(*in_task.PIECE_KEY, *order)
        return stored(
            sorted_df.mapInArrow(
                partial(in_task.sweep_slices, move=rule.move, fold=rule.fold), df.schema
            )
        )

    # Messages with the same destination and time are pre-aggregated into at most one per task.
    salted_key = xxhash64("dst", "time", pmod(xxhash64("src"), num_partitions))
    initial_pass = run_sweep(
        sliced.filter("NOT depends").withColumn("piece", salted_key)
    )
    dependent = sliced.filter("depends")
    senders = _find_sender_components(dependent)
    slice_results = []
    state = _select_node_values(initial_pass).limit(0)
    materialise = make_rolling_materialiser()
    for slice_id in range((last_slice or 0) + 1):
        in_slice = col("slice") == slice_id
        graphs = sliced.filter(in_slice).select("graph").distinct()
        components = senders.filter(in_slice)
        values = materialise(
            lookup(
                state.unionByName(_select_node_values(initial_pass.filter(in_slice))),
                graphs,
                ["graph"],
                "left_semi",
            )
        )
        rows = lookup(
            dependent.filter(in_slice),
            components.selectExpr("graph", "dst AS src", "piece"),
            ["graph", "src"],
        )
        slice_results.append(
            run_sweep(
                rows.unionByName(
                    lookup(values, components, _NODE_KEY, "inner"),
                    allowMissingColumns=True,
                )
            )
        )
        state = lookup(values, components, _NODE_KEY, "left_anti").unionByName(
            _select_node_values(slice_results[-1])
        )
    # Values from the initial pass are inputs to their own slice, so assign them to the previous one.
    rows = reduce(
        DataFrame.unionByName,
        slice_results,
        initial_pass.withColumn("slice", col("slice") - 1),
    )
    return rows.filter("src IS NOT NULL").drop(
        "slice", "piece", "depends"
    ), _get_final_values(rows, senders)


def _flag_dependent_edges(edges: DataFrame) -> DataFrame:
    """Add ``depends``, which is true if the edge's source has a strictly earlier incoming edge."""
    first_arrivals = edges.groupBy("graph", col("dst").alias("src")).agg(
        F.min("time").alias("entered")
    )
    flagged = lookup(edges, first_arrivals, ["graph", "src"]).withColumn(
        "depends", expr("(entered < time) IS TRUE")
    )
    return stored(flagged.drop("entered"))


def _find_sender_components(edges: DataFrame) -> DataFrame:
    """Return the connected component (``piece``) of each sender (as ``dst``), per ``graph`` and ``slice``.

    Nodes that only receive within a slice do not connect components. Hash collisions are harmless:
    they only cause two components to be processed together.
    """
    src, dst = (xxhash64("graph", "slice", endpoint) for endpoint in ("src", "dst"))
    senders = edges.select(
        "graph", "slice", col("src").alias("dst"), src.alias("node")
    ).distinct()
    links = edges.select(src.alias("src"), dst.alias("dst")).distinct()
    links = lookup(links, senders.selectExpr("node AS dst"), ["dst"], "left_semi")
    components = senders.join(
        component_labels(*materialise_with_count(links, stored)), "node", "left"
    )
    return stored(
        components.selectExpr(*_NODE_KEY, "coalesce(label, node) AS piece", "slice"),
        partition_by="slice",
    )


def _select_node_values(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.filter("src IS NULL").select(*_NODE_KEY, "time", "gives", *extra_cols)


def _get_final_values(results: DataFrame, senders: DataFrame) -> DataFrame:
    """Return the partial values that no later slice consumed. A slice consumes all earlier values of its senders."""
    partial_values = lookup(
        _select_node_values(results, "slice"),
        senders.groupBy(*_NODE_KEY).agg(F.max("slice").alias("taken_in")),
        _NODE_KEY,
    )
    return partial_values.filter("taken_in IS NULL OR taken_in <= slice").selectExpr(
        *_NODE_KEY, "gives AS holds"
    )
