"""Stream files from a directory and commit each micro-batch to a table exactly once."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowtrace.session import (
    configure,
    defaults_in_force,
    local_defaults,
    scratch_scope,
)
from flowtrace.sources.files import HadoopFileSystem
from flowtrace.sources.tables import Batch, Table

_STREAM_SOURCE = "stream"
_QUERY_START_LOCK = threading.Lock()
_STREAMING_DEFAULTS = {
    # State can outgrow the heap, so it is kept on disk and only its changes are checkpointed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for the watermark to advance, so a no-data micro-batch has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for ingesting new files.

    By default a single micro-batch processes all available files, so their order does not matter.
    ``files_per_batch`` limits the batch size; files must then have been written in the order of their
    rows. With an ``interval`` such as "1 minute", the job keeps running until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = TriggerConfig()


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame (``rows``) and the function that commits each micro-batch to ``table``."""

    rows: DataFrame
    table: Table
    commit: Callable[[DataFrame, Batch], None]
    output_mode: str = "append"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a streaming DataFrame."""
    reader = configure(spark).readStream.schema(schema)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    if not HadoopFileSystem(spark).is_folder(path):
        # The file source only accepts a single file when it is given as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run(trigger: TriggerConfig, *sinks: Sink) -> None:
    """Run one query per sink concurrently until all terminate. If one fails, stop the others."""
    queries = []
    try:
        queries.extend(_start_query(sink, trigger) for sink in sinks)
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
    for sink in sinks:
        if not sink.table.exists:
            # No data has arrived yet. Create an empty table so readers do not fail on a missing one.
            sink.commit(
                sink.table.spark.createDataFrame([], sink.rows.schema),
                (_STREAM_SOURCE, -1),
            )


def _fail_on_dropped_rows(query: StreamingQuery) -> None:
    """Raise if the watermark silently dropped late rows, which only happens with out-of-order files.

    Progress reports are only available after a batch commits, so read the executed plan's metrics.
    Raising leaves the batch uncommitted in the checkpoint, so every restart replays it and fails again.
    """
    nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    for node in nodes:
        dropped_metric = node.metrics().get("numRowsDroppedByWatermark")
        children = node.children()
        if dropped_metric.isDefined() and dropped_metric.get().value():
            raise RuntimeError(
                "on-time messages were lost because files came out of order; rebuild in a new folder"
            )
        nodes.extend(map(children.apply, range(children.size())))


def _start_query(sink: Sink, trigger: TriggerConfig) -> StreamingQuery:
    spark = sink.table.spark
    name = f"flowtrace_{uuid.uuid4().hex}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = (_STREAM_SOURCE, batch_id)
        if sink.table.has_applied(batch):
            # The last run stopped between the table commit and the checkpoint commit. Only recompute the state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            # Use the caller's session, since the streaming session disables AQE and its skew handling.
            batch_df.createGlobalTempView(name)
            try:
                with scratch_scope(spark):
                    sink.commit(spark.table(f"global_temp.{name}"), batch)
            finally:
                spark.catalog.dropGlobalTempView(name)
        _fail_on_dropped_rows(
            next(query for query in spark.streams.active if query.name == name)
        )

    writer = (
        sink.rows.writeStream.foreachBatch(commit_batch)
        .queryName(name)
        .outputMode(sink.output_mode)
        .option("checkpointLocation", f"{sink.table.folder}/stream")
        .trigger(
            **(
                {"processingTime": trigger.interval}
                if trigger.interval
                else {"availableNow": True}
            )
        )
    )
    # A query copies the session config when it starts, so the caller's config can be restored afterwards.
    with _QUERY_START_LOCK, defaults_in_force(
        spark, _STREAMING_DEFAULTS | local_defaults(spark)
    ):
        return writer.start()
