"""Parquet tables with atomic commits and tracking of applied batches.

Plain Parquet has no transactions, but restartable jobs need a batch's rows and the record that it
was applied to become visible atomically. Each write therefore goes to its own directory, and a
small commit file, created last, lists the directories that make up the table::

    <table>/data/write_id=00000002-1f3a.../[<partition>=<value>/]part-*.parquet
    <table>/commits/00000002.json

Uncommitted files left by an interrupted job are never read. A table supports one writer
at a time. Files are never modified or deleted, and existing rows are rewritten only by ``compact``.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from flowtrace.operators.joins import MAX_BROADCAST_KEYS, lookup, prefilter_by_key_hash
from flowtrace.operators.materialise import WRITE_DEFAULTS, checkpointed
from flowtrace.session import defaults_in_force
from flowtrace.sources.catalog import create_external_table
from flowtrace.sources.files import HadoopFileSystem

# A (source, offset) pair identifying a batch, such as ("stream", 17) or a file name and delivery id.
Batch = tuple[str, int]

MAX_BROADCAST_BYTES = 64 << 20
# Estimated overhead per hash table entry, excluding its values.
_BYTES_PER_ENTRY = 128
_WRITE_ID, _DELETED = "write_id", "is_deleted"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version, including its write ids and the last applied offset per source."""

    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    partition_by: str | None = None
    base: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    last_append: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table in ``folder``. Upserts require a ``key``, matched with null-safe equality.

    For an existing table, the key and partition column default to those of the latest commit.
    ``lookup_columns`` are written with Parquet Bloom filters so that point lookups skip most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        lookup_columns: Sequence[str] = (),
    ) -> None:
        self.spark, self.folder = spark, folder
        self._write_options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in lookup_columns
        }
        self._files = HadoopFileSystem(spark)
        latest_commit_path = self._files.last_match(f"{folder}/commits", "*.json")
        self.commit = (
            Commit(**self._files.read_json(latest_commit_path))
            if latest_commit_path
            else Commit()
        )
        self.key, self.partition_by = (
            list(key or self.commit.key),
            partition_by or self.commit.partition_by,
        )

    @property
    def exists(self) -> bool:
        return self.commit.version > 0

    def has_applied(self, batch: Batch) -> bool:
        source, offset = batch
        return source in self.commit.applied and self.commit.applied[source] >= offset

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot. ``predicate`` may reference key and partition columns, and prunes every scan."""
        return self._current(
            lambda df: df if predicate is None else df.filter(predicate)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return existing rows whose key is in the materialised ``df``, scanning only the affected partitions.

        The join strategy depends on the estimated key size. Small key sets are broadcast to avoid shuffling the table.
        For larger ones, key hashes are broadcast if they fit, and only rows with a matching hash are shuffled.
        The partition column must be determined by the key and have low cardinality (a day or a month).
        """
        keys = df.select(*self.key)
        # Cast to string because some very old dates do not round-trip through Python.
        partition_col = (
            col(self.partition_by) if self.partition_by else lit(None)
        ).cast("string")
        key_bytes = octet_length(struct(*self.key).cast("string")) + _BYTES_PER_ENTRY
        stats = (
            df.groupBy(partition_col)
            .agg(F.sum(key_bytes).alias("bytes"), count("*").alias("rows"))
            .collect()
        )
        can_broadcast = sum(stat.bytes for stat in stats) <= MAX_BROADCAST_BYTES
        use_hash_prefilter = (
            not can_broadcast and sum(stat.rows for stat in stats) <= MAX_BROADCAST_KEYS
        )
        partition_values = [stat[0] for stat in stats]
        partition_filter = partition_col.isin(partition_values) | (
            partition_col.isNull() & lit(None in partition_values)
        )

        def filter_by_keys(existing: DataFrame) -> DataFrame:
            existing = existing.filter(partition_filter)
            if use_hash_prefilter:
                existing = prefilter_by_key_hash(
                    existing, keys.to(existing.select(*self.key).schema), self.key
                )
            return lookup(
                existing,
                broadcast(keys) if can_broadcast else keys,
                self.key,
                "left_semi",
            )

        return self._current(filter_by_keys)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists:
            return df
        df = checkpointed(df)
        return lookup(df, self.matching(df).select(*self.key), self.key, "left_anti")

    def read_last_append(self) -> DataFrame:
        """Read the rows written by the latest append."""
        return self._scan(self.commit.last_append).drop(_WRITE_ID, _DELETED)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with ``df``."""
        self._commit(
            batch,
            notes,
            base=[self._write(df)],
            upserts=[],
            schema=df.schema.jsonValue(),
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without rewriting existing files."""
        write_ids = [self._write(self._rebalanced(df))]
        self._commit(
            batch,
            base=self.commit.base + write_ids,
            last_append=write_ids,
            schema=df.schema.jsonValue(),
        )

    def append_missing(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append the rows of ``df`` whose key is not in the table."""
        self.append(self.missing(df), batch)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Union ``df`` (one row per key) with the matching existing rows, apply ``combine`` and upsert the result."""
        if self.exists:
            df = checkpointed(df)
            df = combine(self.matching(df).unionByName(df))
        self.upsert(df, batch)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key, and remove the keys in ``delete``.

        Keys must be unique across ``df`` and ``delete``. Only the changes are written; they are
        merged on read until the table is compacted.
        """
        if not self.exists:
            self.replace(self._rebalanced(df), batch, notes)
            return
        changes = df.withColumn(_DELETED, lit(False))
        if delete is not None:
            changes = changes.unionByName(
                delete.withColumn(_DELETED, lit(True)), allowMissingColumns=True
            )
        write_id = self._write(self._rebalanced(changes))
        self._commit(batch, notes, upserts=[*self.commit.upserts, write_id])

    def compact(self) -> None:
        """Rewrite the table into a single directory, rebalancing file sizes."""
        self.replace(self._rebalanced(self.read()))

    def declare(self, name: str) -> None:
        """Create or replace the external catalog table ``name`` over the current snapshot."""
        if self.commit.upserts or len(self.commit.base) > 1:
            self.compact()
        path = self._path(self.commit.base[0])
        create_external_table(
            self.spark, name, path, self.read().schema, partition_by=self.partition_by
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from earlier versions and interrupted jobs, for retention cleanup."""
        referenced_paths = set(
            map(
                self._path,
                self.commit.base + self.commit.upserts + self.commit.last_append,
            )
        )
        all_paths = (
            f"{self.folder}/data/{name}"
            for name in self._files.names_in(f"{self.folder}/data")
        )
        # A write for the next version may still be in progress.
        next_version_prefix = self._path(f"{self.commit.version + 1:08d}")
        return [
            path
            for path in all_paths
            if path not in referenced_paths and path < next_version_prefix
        ]

    def _current(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge the base rows with the uncompacted upserts, applying ``key_filter`` to both first."""
        if not self.exists:
            raise FileNotFoundError(f"no complete table in {self.folder}")
        base = key_filter(self._scan(self.commit.base)).drop(_WRITE_ID, _DELETED)
        if not self.commit.upserts:
            return base
        changes = self._latest(key_filter(self._scan(self.commit.upserts)))
        unchanged = lookup(base, changes.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(changes.filter(~col(_DELETED)).drop(_DELETED))

    def _latest(self, changes: DataFrame) -> DataFrame:
        if len(self.commit.upserts) == 1:
            return changes.drop(_WRITE_ID)
        value_columns = [
            name for name in changes.columns if name not in (*self.key, _WRITE_ID)
        ]
        latest = changes.groupBy(*self.key).agg(
            max_by(struct(*value_columns), _WRITE_ID).alias("latest")
        )
        return latest.select(*self.key, "latest.*")

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def _path(self, write_id: str) -> str:
        return f"{self.folder}/data/{_WRITE_ID}={write_id}"

    def _scan(self, write_ids: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(self.commit.schema)
            .add(_WRITE_ID, "string")
            .add(_DELETED, "boolean")
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/data"
        )
        return reader.parquet(*map(self._path, write_ids)).select(*schema.names)

    def _write(self, df: DataFrame) -> str:
        write_id = f"{self.commit.version + 1:08d}-{uuid.uuid4().hex}"
        with defaults_in_force(df.sparkSession, WRITE_DEFAULTS):
            df.write.options(**self._write_options).parquet(
                self._path(write_id), partitionBy=self.partition_by
            )
        return write_id

    def _commit(
        self,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        **changes: Any,
    ) -> None:
        commit = dataclasses.replace(
            self.commit,
            version=self.commit.version + 1,
            key=self.key,
            partition_by=self.partition_by,
            applied=self.commit.applied | dict([batch] if batch else []),
            notes=self.commit.notes | dict(notes or {}),
            **changes,
        )
        self._files.create_json(
            f"{self.folder}/commits/{commit.version:08d}.json", asdict(commit)
        )
        self.commit = commit
