"""Incrementally update the attack table as lines are appended to the pattern logs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_and,
    bool_or,
    col,
    count_if,
    create_map,
    expr,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from flowtrace.model.pattern_log import ATTACK_KEY, HEADER_COLUMNS, scan_lines
from flowtrace.operators.materialise import checkpointed
from flowtrace.schemas import GROUPS, LOG_LINES
from flowtrace.session import resolve_output_folder
from flowtrace.sources.inputs import LOGS, union_groups
from flowtrace.sources.tables import Batch, Table
from flowtrace.streaming.runner import CATCH_UP, TriggerConfig, Sink, read_stream, run

# A cursor tracks a log's latest block and the last line read. This is its state before any line is read.
_INITIAL_CURSOR = {
    "attack_n": 0,
    "pattern_name": "",
    "attack_details": "",
    "entry_count": 0,
    "last_line_no": None,
    "is_open": False,
    "read_to": None,
}


def stream_attacks(
    lines: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP
) -> Table:
    """Parse each micro-batch in parallel as a standalone log, then offset its attack numbers by the log cursors.

    Cursors are committed atomically with the table, so a mid-block restart preserves the block's header and number.
    """
    table = Table(lines.sparkSession, f"{out_dir}/live_attacks", key=ATTACK_KEY)

    def process_batch(new_lines: DataFrame, batch: Batch) -> None:
        cursors = {
            group: table.commit.notes.get(group, _INITIAL_CURSOR) for group in GROUPS
        }
        blocks = checkpointed(_continue_blocks(new_lines, cursors))
        latest_blocks = blocks.groupBy("risk_type").agg(F.max(struct(*_INITIAL_CURSOR)))
        updated_cursors = {
            group: cursor.asDict() for group, cursor in latest_blocks.collect()
        }
        table.upsert(
            blocks.filter("entry_count > 0").drop("read_to"),
            batch,
            notes=updated_cursors,
        )

    run(pace, Sink(lines, table, process_batch))
    return table


def _continue_blocks(lines: DataFrame, cursors: dict[str, dict[str, Any]]) -> DataFrame:
    """Return the blocks created or updated by ``lines``, continuing the numbering from the cursors.

    Lines before the batch's first marker belong to the cursor's block if it is still open.
    """
    map_args = (
        arg
        for group, cursor in cursors.items()
        for arg in (lit(group), _cursor_to_struct(cursor))
    )
    parsed_lines = scan_lines(lines).withColumn(
        "cursor", create_map(*map_args)[col("risk_type")]
    )

    is_entry = expr(
        "well_formed AND (in_block OR (cursor.is_open AND NOT after_marker))"
    )
    segments = parsed_lines.groupBy(*ATTACK_KEY, *HEADER_COLUMNS, "cursor").agg(
        count_if(is_entry).alias("entries"),
        F.max(when(is_entry, col("line_no"))).alias("last_entry"),
        bool_or("is_end").alias("ended"),
        F.min("line_no").alias("read_from"),
        F.max("line_no").alias("read_to"),
    )
    order_check = assert_true(
        isnull("cursor.read_to") | (col("read_from") > col("cursor.read_to")),
        format_string(
            "line %d of the %s log arrived after a later one", "read_from", "risk_type"
        ),
    )
    # Emit three rows per segment: update its block, close the previous block, and carry forward the cursor's state.
    block_updates = segments.filter(order_check.isNull()).selectExpr(
        "risk_type",
        """stack(3,
            cursor.attack_n + attack_n, pattern_name, attack_details, entries, 0L, last_entry, NOT ended, read_to,
            IF(attack_n > 0, cursor.attack_n + attack_n - 1, NULL), NULL, NULL, 0L, 0L, NULL, false, NULL,
            cursor.attack_n, cursor.pattern_name, cursor.attack_details, 0L, cursor.entry_count,
                cursor.last_line_no, cursor.is_open, cursor.read_to
        ) AS (attack_n, pattern_name, attack_details, entries, earlier_entries, last_line_no, is_open, read_to)""",
    )
    return (
        block_updates.filter("attack_n IS NOT NULL")
        .groupBy(*ATTACK_KEY)
        .agg(
            *(F.max(name).alias(name) for name in HEADER_COLUMNS),
            (F.sum("entries") + F.max("earlier_entries")).alias("entry_count"),
            F.max("last_line_no").alias("last_line_no"),
            bool_and("is_open").alias("is_open"),
            F.max("read_to").alias("read_to"),
        )
    )


def _cursor_to_struct(cursor: dict[str, Any]) -> Column:
    bigint_fields = ("attack_n", "entry_count", "last_line_no", "read_to")
    values = {
        name: (
            lit(cursor[name]).cast("bigint")
            if name in bigint_fields
            else lit(cursor[name])
        )
        for name in _INITIAL_CURSOR
    }
    return struct(*(value.alias(name) for name, value in values.items()))


def stream_pattern_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream the pattern logs into the attack table, handling blocks that span micro-batches.

    ``is_open`` is true until an END line or the next opening line closes the attack.
    """
    paths = {group: f"{data_dir}/{LOGS.table_name(group)}" for group in GROUPS}
    lines = union_groups(
        {
            group: read_stream(spark, path, LOG_LINES, pace)
            for group, path in paths.items()
        }
    )
    return stream_attacks(lines, resolve_output_folder(spark, out_dir), pace).read()
