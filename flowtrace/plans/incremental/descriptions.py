"""Manually maintained typology descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from flowtrace.operators.materialise import stored
from flowtrace.plans.warehouse.published import (
    ATTACKS,
    REPORT,
    TRANS,
    TYPOLOGIES,
    TableSpec,
    Warehouse,
    report_checks,
)
from flowtrace.plans.warehouse.report import build_report
from flowtrace.plans.warehouse.staging import (
    load_patterns,
    stage_attacks,
    stage_ledger,
    stage_typologies,
)
from flowtrace.schemas import DEFAULT_SIZE, TYPOLOGY_NOTES
from flowtrace.sources.inputs import read_ledger, read_table

LATEST_EDITS = TableSpec("typology_edits_{size}")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per typology by ``edited_at`` (null is oldest), breaking ties by the highest ``edit_id``."""
    latest_edit = F.max(struct("edited_at", "edit_id", "pattern_description")).alias(
        "winner"
    )
    valid_edits = edits.filter("pattern_name IS NOT NULL")
    return (
        valid_edits.groupBy("pattern_name")
        .agg(latest_edit)
        .select("pattern_name", "winner.*")
    )


def apply_edits(warehouse: Warehouse, edits: DataFrame) -> None:
    """Upsert edits into the typology table, and publish the report with the new descriptions.

    The latest edits are stored in a separate table, so a late-arriving edit cannot overwrite a newer one
    and descriptions can be restored after a refresh has cleared them.
    """
    latest_edits = warehouse.table(LATEST_EDITS)
    latest_edits.replace(
        get_latest_edits(
            edits.unionByName(latest_edits.read()) if latest_edits.exists else edits
        )
    )

    typologies = warehouse.table(TYPOLOGIES)
    typologies.upsert(latest_edits.read().select("pattern_name", "pattern_description"))
    typologies.declare(TYPOLOGIES.name(warehouse.size))
    report_checks(warehouse.check([TYPOLOGIES]))

    warehouse.publish(
        REPORT,
        build_report(warehouse.read(TRANS), warehouse.read(ATTACKS), typologies.read()),
    )


def _stage_report_inputs(warehouse: Warehouse, data_dir: str) -> None:
    spark, size = warehouse.spark, warehouse.size
    patterns = stored(load_patterns(spark, data_dir, size, strict=False))
    attacks = warehouse.publish(ATTACKS, stage_attacks(patterns))
    warehouse.publish(TYPOLOGIES, stage_typologies(attacks))
    warehouse.publish(
        TRANS,
        stage_ledger(read_ledger(spark, data_dir, size), patterns, size, strict=False),
    )


def typology_description_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Upsert the latest manual edits into the typology table, and propagate the descriptions to the report.

    Uses the staged tables in ``out_dir``, staging them first if any are missing. Returns each
    typology with its latest edit, whether any logged attack uses it, and its report row count.
    """
    warehouse = Warehouse(spark, out_dir, size)
    if not all(warehouse.table(spec).exists for spec in (ATTACKS, TYPOLOGIES, TRANS)):
        _stage_report_inputs(warehouse, data_dir)
    apply_edits(
        warehouse, read_table(spark, data_dir, "typology_notes", TYPOLOGY_NOTES)
    )

    logged_typologies = (
        warehouse.read(ATTACKS)
        .select("pattern_name", lit(True).alias("in_logs"))
        .distinct()
    )
    report_counts = (
        warehouse.read(REPORT)
        .groupBy("pattern_name")
        .agg(count("*").alias("report_rows"))
    )
    return (
        warehouse.read(TYPOLOGIES)
        .join(
            warehouse.read(LATEST_EDITS).select("pattern_name", "edit_id"),
            "pattern_name",
            "left",
        )
        .join(logged_typologies, "pattern_name", "left")
        .join(report_counts, "pattern_name", "left")
        .fillna({"in_logs": False, "report_rows": 0})
    )
