"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

A sketch small enough to broadcast would saturate on a large corpus and report every key as frequent.
This one is split into shards of bounded size, and the shard count scales with the input, so the error
rate is independent of the corpus size. All counters for a key are in the same shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from flowtrace.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    mix64,
    rebatch,
    run_starts,
)
from flowtrace.operators.materialise import materialise_with_count, stored
from flowtrace.session import get_shuffle_partitions

DEPTH = 3
# With four counters per key in each row, about 1% of the keys that occur once are overestimated.
COUNTERS_PER_KEY = 4
MAX_KEYS_PER_SHARD = 1 << 18
# Counters are single bytes that saturate at this value.
SATURATED = 255
_KEYS_PER_PARTIAL_SKETCH = 1 << 19


def with_count_estimates(df: DataFrame, row_count: int) -> DataFrame:
    """Add ``estimate`` to a materialised DataFrame with a 64-bit hash ``key`` and a positive ``weight``.

    The estimate is at least the total weight of the row's key, capped at ``SATURATED``.
    Partial sketches are built per partition and merged by shard, then rows are cogrouped with
    their key's shard. Shards skewed by a hot key are replicated across several tasks.
    """
    num_shards = max(
        4 * get_shuffle_partitions(df.sparkSession),
        math.ceil(row_count / MAX_KEYS_PER_SHARD),
    )
    keys_per_shard = max(math.ceil(row_count / num_shards), 64)
    sketch = _CountMinSketch(num_shards, COUNTERS_PER_KEY * keys_per_shard)

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "counters": [sketch.add_up(batches)]}
        )

    def estimate_counts(probes: pa.Table, shard: pa.Table) -> pa.Table:
        estimates = sketch.estimate(
            shard["counters"][0].as_py(), probes["key"].to_numpy()
        )
        return probes.drop_columns(["shard", "copy"]).append_column(
            "estimate", pa.array(estimates, pa.int32())
        )

    partial_sketches = df.select("key", "weight").mapInArrow(
        sketch.of_partition, "shard long, cells binary, counts binary"
    )
    merged_shards = partial_sketches.groupBy("shard").applyInArrow(
        merge_shard, "shard long, counters binary"
    )

    probes = df.withColumn("shard", pmod("key", lit(num_shards)))
    probes, merged_shards = _salt_skewed_shards(
        probes, merged_shards, 2 * keys_per_shard
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        merged_shards.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        estimate_counts, StructType(list(df.schema)).add("estimate", "integer")
    )


def _salt_skewed_shards(
    probes: DataFrame, merged_shards: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column ``copy`` to both DataFrames, limiting each shard replica to about ``max_rows`` probe rows."""
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / max_rows).alias("copies")
    )
    skewed_shards, num_skewed = materialise_with_count(
        replica_counts.filter("copies > 1"), stored
    )
    if not num_skewed:
        return probes.withColumn("copy", lit(0)), merged_shards.withColumn(
            "copy", lit(0)
        )
    num_replicas = coalesce("copies", lit(1))
    # Materialised rows keep their positions when reread, so the salt is stable across task retries.
    probes = probes.withColumn("copy", monotonically_increasing_id()).join(
        skewed_shards, "shard", "left"
    )
    merged_shards = merged_shards.join(skewed_shards, "shard", "left")
    return (
        probes.withColumn("copy", pmod(xxhash64("copy"), num_replicas)).drop("copies"),
        merged_shards.withColumn(
            "copy", explode(sequence(lit(0), num_replicas - 1))
        ).drop("copies"),
    )


@dataclass(frozen=True)
class _CountMinSketch:
    """Executor-side operations on a sketch of ``shards`` shards, each with ``DEPTH`` rows of ``width`` counters."""

    shards: int
    width: int

    def of_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build a sparse sketch of one partition, yielding the non-zero cells of each shard."""
        shard_size = DEPTH * self.width
        pairs = (np.column_stack([batch["key"], batch["weight"]]) for batch in batches)
        for chunk in rebatch(pairs, _KEYS_PER_PARTIAL_SKETCH):
            keys, weights = chunk.T
            global_cells, inverse = np.unique(
                keys % self.shards * shard_size + self._cells(keys), return_inverse=True
            )
            counts = np.minimum(
                np.bincount(inverse.ravel(), np.tile(weights, DEPTH)), SATURATED
            ).astype(np.uint8)
            shard_ids, cells = np.divmod(global_cells, shard_size)
            offsets = np.append(np.flatnonzero(run_starts(shard_ids)), len(shard_ids))
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "cells": binary_array(cells.astype("<u4"), 4 * offsets),
                    "counts": binary_array(counts, offsets),
                }
            )

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> bytes:
        """Merge one shard's partial sketches from all partitions into dense counters."""
        totals = np.zeros(DEPTH * self.width, np.int64)
        for batch in batches:
            (cells, _), (counts, _) = flatten_bytes(batch["cells"]), flatten_bytes(
                batch["counts"]
            )
            np.add.at(totals, cells.view("<u4"), counts.astype(np.int64))
        return np.minimum(totals, SATURATED).astype(np.uint8).tobytes()

    def estimate(self, counters: bytes, keys: np.ndarray) -> np.ndarray:
        return np.frombuffer(counters, np.uint8)[self._cells(keys)].min(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the counter index within the key's shard, for each sketch row and key."""
        row = np.arange(DEPTH, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return (
            row * width + mix64(keys.view(np.uint64) + row * GOLDEN_GAMMA) % width
        ).view(np.int64)
