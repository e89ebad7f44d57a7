"""Helpers that materialise DataFrames to avoid recomputation.

Results are written to the cluster's shared folder, so they survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, struct

from flowtrace.session import (
    RollingScratch,
    defaults_in_force,
    new_scratch_folder,
    scratch_scope,
    get_shared_folder,
)

WRITE_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Snappy compresses account numbers and IDs poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpointed(frame: DataFrame) -> DataFrame:
    """Materialise the DataFrame with a reliable checkpoint, the cheapest way to reuse a narrow result."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size statistics.
    Iterative self-joins need those statistics, or the size estimates grow without bound.
    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    return _write_and_reload(
        frame, new_scratch_folder(frame.sparkSession), partition_by
    )


def make_rolling_materialiser() -> Callable[[DataFrame], DataFrame]:
    """Return a ``stored`` variant for loops. Each call deletes the previous result, which must not be read again."""
    scratch = RollingScratch()

    def materialise(frame: DataFrame) -> DataFrame:
        with scratch.next_folder(frame.sparkSession) as path:
            return _write_and_reload(frame, path)

    return materialise


@contextmanager
def result_only(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` and yield a function that materialises the one result that outlives it."""
    path = new_scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda frame: _write_and_reload(frame, path)


def _write_and_reload(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    spark = frame.sparkSession
    with defaults_in_force(spark, WRITE_DEFAULTS):
        frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def materialise_with_metrics(
    frame: DataFrame,
    *metrics: Column,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[Any, ...]:
    """Materialise the DataFrame with ``keep`` and return it, followed by the ``metrics`` computed in the same pass.

    The metrics may be None if Spark determines that the DataFrame is empty without executing it.
    """
    observation = Observation()
    names = [f"metric_{index}" for index in range(len(metrics))]
    materialised = keep(
        frame.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return materialised, *map(observation.get.get, names)


def materialise_with_count(
    frame: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, int]:
    """Materialise the DataFrame with ``keep`` and count its rows in the same pass."""
    materialised, num_rows = materialise_with_metrics(frame, count("*"), keep=keep)
    return materialised, num_rows or 0


def add_pushdown_barrier(frame: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown on ``cols`` so they are evaluated once per row. They become the last columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference, regardless of cost. It does not inline through a generator, even a single-row one.
    A generator also starts a new codegen method, which keeps long parsing steps small enough for the JIT.
    """
    other_cols = [name for name in frame.columns if name not in cols]
    return frame.select(*other_cols, inline(array(struct(*cols))))
