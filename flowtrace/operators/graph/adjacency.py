"""Pre-partitioned, cached edges for iterative graph algorithms."""

from __future__ import annotations

import math
from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowtrace.operators.materialise import materialise_with_count
from flowtrace.session import get_shuffle_partitions

MIN_EDGES_PER_SLICE = 2000


class Adjacency:
    """Edges partitioned by source and cached, so that each iteration shuffles only the node values.

    A hub's edges are salted into slices across partitions, and its value is replicated to each
    slice. The cache is backed by a reliable checkpoint and is unpersisted on leaving the ``with``
    block, so materialise results inside it.
    """

    def __init__(
        self, edges: DataFrame, min_edges_per_slice: int = MIN_EDGES_PER_SLICE
    ) -> None:
        edges, edge_count = materialise_with_count(
            edges.withColumnRenamed("src", "node")
        )
        self.edge_count = edge_count
        num_partitions = min(
            get_shuffle_partitions(edges.sparkSession),
            edge_count // min_edges_per_slice + 1,
        )
        edges_per_slice = max(
            min_edges_per_slice, math.ceil(edge_count / num_partitions / 4)
        )

        self._hubs, self._key = None, ["node"]
        if edge_count > edges_per_slice:
            slice_counts = edges.groupBy("node").agg(
                ceil(count("*") / edges_per_slice).alias("_slices")
            )
            hubs, hub_count = materialise_with_count(slice_counts.filter("_slices > 1"))
            if hub_count:
                # Safe to broadcast: a hub fills over a quarter of a partition, so there are under four per partition.
                self._hubs = broadcast(hubs)
                self._key = ["node", "_slice"]
                salt = pmod(xxhash64(*edges.columns), col("_slices"))
                edges = (
                    self._with_slice_count(edges)
                    .withColumn("_slice", salt)
                    .drop("_slices")
                )
        self._edges = (
            edges.repartition(num_partitions, *self._key)
            .sortWithinPartitions(*self._key)
            .persist()
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._edges.unpersist()

    @property
    def edges(self) -> DataFrame:
        return self._edges.withColumnRenamed("node", "src").drop("_slice")

    def follow(self, node_values: DataFrame) -> DataFrame:
        """Propagate rows along the outgoing edges of their ``node``.

        Each row is returned once per edge, with the edge's destination as ``node`` and its other columns.
        """
        if self._hubs is not None:
            all_salts = explode(sequence(lit(0), col("_slices") - 1))
            node_values = (
                self._with_slice_count(node_values)
                .withColumn("_slice", all_salts)
                .drop("_slices")
            )
        # Force a sort-merge join: broadcasting the edges would fan out a hub's rows within a single task.
        return (
            node_values.join(self._edges.hint("merge"), self._key)
            .drop(*self._key)
            .withColumnRenamed("dst", "node")
        )

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        return df.join(self._hubs, "node", "left").fillna({"_slices": 1})
