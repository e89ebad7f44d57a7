"""Change detection for refreshes of a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from flowtrace.model.pattern_log import HEADER_COLUMNS
from flowtrace.plans.warehouse.published import REPORT, Warehouse
from flowtrace.plans.warehouse.refresh import refresh
from flowtrace.schemas import PAYMENT_COLUMNS

_COMPARED_COLUMNS = (
    "risk_type",
    "transaction_timestamp",
    *PAYMENT_COLUMNS,
    *HEADER_COLUMNS,
)


def refresh_and_compare(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Refresh a published warehouse from new input and show which report rows were inserted, deleted or updated.

    Returns each combination of values whose row count differs, with ``rows_before`` and
    ``rows_after``; an updated payment appears with both its old and new values. The previous input
    is not needed, since a refresh leaves the previous report's files in place.
    """
    before = warehouse.read(REPORT).select(
        *_COMPARED_COLUMNS, lit(False).alias("is_new")
    )
    refresh(warehouse, data_dir)
    return (
        before.unionAll(warehouse.read(REPORT).select(*_COMPARED_COLUMNS, lit(True)))
        .groupBy(*_COMPARED_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("rows_before"),
            count_if("is_new").alias("rows_after"),
        )
        .filter("rows_before != rows_after")
    )
