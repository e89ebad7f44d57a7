"""Register files as external tables in the session catalog."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowtrace.sources.files import HadoopFileSystem

# The session catalog cannot replace a table atomically, and jobs may run in multiple threads.
_REPLACE_TABLE_LOCK = threading.Lock()


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Create or replace an external table and return it, without moving or reading its files."""
    table = _quote_identifier(name)
    table_options = {**(options or {}), "path": HadoopFileSystem(spark).absolute(path)}
    options_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in table_options.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_by)})" if partition_by else ""
    )
    with _REPLACE_TABLE_LOCK:
        spark.catalog.dropTempView(name)
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not an external table, and replacing it would delete its data"
                )
            spark.sql(f"DROP TABLE {table}")
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
        )
        if partition_by:
            spark.catalog.recoverPartitions(table)
        return spark.table(table)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
