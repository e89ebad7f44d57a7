"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

REQUIRED_SETTINGS = {
    # Ledger timestamps have no time zone and are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A hub account can hold a third of a join's rows; splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, but the default cache of 100 classes evicts it between jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for flowtrace. Under spark-submit, leave ``master`` to the launcher."""
    builder = SparkSession.builder.appName("flowtrace").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark, local_defaults(spark))
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs depend on. Every reader calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, since Spark's default of 200 only adds overhead."""
    return (
        {SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism)}
        if _is_local_mode(spark)
        else {}
    )


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_in_force(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults as in ``apply_defaults``, and unset them on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="flowtrace-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    path = f"{get_shared_folder(spark)}/flowtrace/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that this thread created inside the block.

    A job's result may be backed by these folders, so consume or save it inside the block.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        _remove_scratch(spark, scoped_paths)


class RollingScratch:
    """Scratch storage for loops in which each iteration's result replaces the previous one."""

    def __init__(self) -> None:
        self._made: list[str] = []

    @contextmanager
    def next_folder(self, spark: SparkSession) -> Iterator[str]:
        """Yield a new scratch folder, and delete this instance's previous folder once the block succeeds."""
        path = new_scratch_folder(spark)
        yield path
        _remove_scratch(spark, self._made)
        self._made = [path]


def _remove_scratch(spark: SparkSession, paths: list[str]) -> None:
    for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder for a one-off run."""
    return out_dir.rstrip("/") if out_dir else new_scratch_folder(spark)
