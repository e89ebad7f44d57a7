"""Open a published warehouse in a new session. Its folder holds all the metadata, so no metastore is required."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from flowtrace.plans.dashboard.views import create_views_from_raw_tables
from flowtrace.plans.warehouse.published import Warehouse
from flowtrace.plans.warehouse.raw_tables import create_raw_tables
from flowtrace.plans.warehouse.refresh import OPEN_WAREHOUSE_CONF, refresh
from flowtrace.schemas import DEFAULT_SIZE
from flowtrace.session import new_scratch_folder

logger = logging.getLogger(__name__)


def open_warehouse(
    spark: SparkSession, folder: str, size: str | None = None
) -> dict[str, str]:
    """Register a warehouse's raw tables, published tables and views in the session. Returns a name-to-kind mapping.

    No rows are read or written. Later refreshes in this session keep all tables and views up to date.
    """
    warehouse = Warehouse.existing(spark, folder, size)
    warehouse.declare_all()
    table_kinds = dict.fromkeys(warehouse.published(), "published")
    if inputs := warehouse.remembered_inputs():
        try:
            raw_tables = create_raw_tables(
                spark, inputs["folder"], inputs["size"], warehouse.flat_log_folder
            )
        except FileNotFoundError as error:
            logger.warning("only the published tables can be queried: %s", error)
        else:
            table_kinds |= dict.fromkeys(raw_tables, "raw")
            table_kinds |= dict.fromkeys(
                create_views_from_raw_tables(raw_tables, inputs["size"]), "view"
            )
    spark.conf.set(OPEN_WAREHOUSE_CONF, warehouse.folder)
    return table_kinds


def count_table_rows(spark: SparkSession, table_kinds: dict[str, str]) -> DataFrame:
    """Return the kind, row count and flagged row count (null without ``is_laundering``) of each table or view."""

    def count_rows(name: str, kind: str) -> DataFrame:
        table = spark.table(name)
        flagged_count = (
            count_if(col("is_laundering") == 1)
            if "is_laundering" in table.columns
            else lit(None)
        )
        counts = table.agg(
            count("*").alias("row_count"),
            flagged_count.cast("bigint").alias("flagged_rows"),
        )
        return counts.select(
            lit(name).alias("table_name"), lit(kind).alias("kind"), "*"
        )

    return reduce(
        DataFrame.unionByName, map(count_rows, table_kinds, table_kinds.values())
    )


def reopen_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Publish the warehouse, reopen it from its folder in a new session, and count rows in all 14 tables and views."""
    warehouse = Warehouse(spark, out_dir, size)
    refresh(warehouse, data_dir)
    # Sessions in the same application share a catalog, so isolate the new session in an empty database.
    new_session = spark.newSession()
    database = f"reopened_{uuid.uuid4().hex}"
    new_session.sql(
        f"CREATE DATABASE {database} LOCATION {{place}}",
        place=new_scratch_folder(spark),
    )
    try:
        new_session.catalog.setCurrentDatabase(database)
        counts = count_table_rows(
            new_session, open_warehouse(new_session, warehouse.folder)
        )
        return spark.createDataFrame(counts.toArrow())
    finally:
        new_session.sql(f"DROP DATABASE {database} CASCADE")
