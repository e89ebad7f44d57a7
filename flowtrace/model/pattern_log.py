"""Parse the text logs of known laundering attempts.

A log is a sequence of blocks like this one; lines outside blocks are ignored::

    BEGIN LAUNDERING ATTEMPT - <typology>: <details>
    <one ledger row per line>
    END LAUNDERING ATTEMPT

Parsing a line depends on the preceding markers. That state is computed as two running aggregates,
so logs are parsed in parallel regardless of log or block length.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    raise_error,
    split,
    struct,
    when,
)

from flowtrace.functions.keys import attack_id
from flowtrace.functions.records import (
    fields_by_position,
    has_invalid_number,
    parse_numeric_columns,
)
from flowtrace.functions.text import is_blank, trimmed
from flowtrace.model.payments import normalise
from flowtrace.operators.materialise import (
    add_pushdown_barrier,
    materialise_with_metrics,
    stored,
)
from flowtrace.operators.running import running
from flowtrace.operators.slicing import key_sketch, compute_slice_bounds, with_slice
from flowtrace.schemas import DEFAULT_SIZE, FLAT_LOG, LEDGER
from flowtrace.sources.inputs import read_log_lines

# Block markers, and default values for parts missing from a header line.
BEGIN_MARKER = "BEGIN LAUNDERING ATTEMPT"
END_MARKER = "END LAUNDERING ATTEMPT"
NAME_WITHOUT_DASH = "Unknown Pattern"
DETAILS_WITHOUT_DASH = "N/A"
DETAILS_WITHOUT_COLON = "No details provided"

# Typologies known to appear in the logs.
TYPOLOGIES = (
    "FAN-OUT",
    "FAN-IN",
    "CYCLE",
    "BIPARTITE",
    "SCATTER-GATHER",
    "GATHER-SCATTER",
    "RANDOM",
    "SINGLE",
)

ATTACK_KEY = ("risk_type", "attack_n")
HEADER_COLUMNS = ("pattern_name", "attack_details")
LINES_PER_CHUNK = 1 << 16


def scan_lines(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Annotate each non-blank log line with its block context.

    Adds ``attack_n``, ``pattern_name`` and ``attack_details`` from the most recent header line (0 and
    nulls before the first), ``is_begin``, ``is_end``, ``in_block`` (false for markers),
    ``after_marker``, the line's ledger fields as strings, ``field_count`` and ``well_formed``.

    Lines are read and tagged once. Chunk bounds are quantiles of ``line_no``, so gaps do not cause skew.
    """
    text = col("text")
    is_begin = col("is_begin")
    is_end = col("is_end")
    tagged = (
        lines.filter(~is_blank("line_text"))
        .select("risk_type", "line_no", trimmed("line_text").alias("text"))
        .withColumns(
            {
                "is_begin": text.startswith(BEGIN_MARKER),
                "is_end": text.startswith(END_MARKER),
            }
        )
        .withColumn("opening", when(is_begin, struct("line_no", *_parse_header())))
    )
    tagged, sketch = materialise_with_metrics(
        tagged, key_sketch(lines.sparkSession, col("line_no")), keep=stored
    )
    scanned = running(
        with_slice(
            tagged, col("line_no"), compute_slice_bounds(sketch, lines_per_chunk)
        ),
        ["risk_type"],
        "line_no",
        col("slice"),
        sums={"attack_n": is_begin.cast("bigint")},
        maxima={
            "opening": col("opening"),
            "marker": when(is_begin | is_end, struct("line_no", "is_begin")),
        },
    ).drop("slice")
    annotated = scanned.withColumns(
        {
            "pattern_name": col("opening.pattern_name"),
            "attack_details": col("opening.attack_details"),
            "in_block": col("marker.is_begin").eqNullSafe(True) & ~is_begin,
            "after_marker": isnotnull("marker"),
            "fields": split(text, ","),
        }
    )
    parsed = (
        add_pushdown_barrier(annotated, "fields")
        .withColumns(_text_fields())
        .drop("opening", "marker", "fields")
    )
    return add_pushdown_barrier(
        parsed.withColumn("well_formed", _is_well_formed()), "well_formed"
    )


def extract_block_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the lines inside blocks, with fields as strings. With ``strict``, a malformed line fails the job."""
    predicate = col("in_block")
    if strict:
        error_message = format_string(
            "malformed line %d in the %s pattern log: %s",
            "line_no",
            "risk_type",
            "text",
        )
        predicate = when(
            predicate & ~col("well_formed"), raise_error(error_message)
        ).otherwise(predicate)
    return scan_lines(lines).filter(predicate)


def parse_raw_entries(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the well-formed lines inside blocks, with numeric fields parsed and text fields unchanged."""
    entries = extract_block_lines(lines, strict)
    if not strict:
        entries = entries.filter("well_formed")
    typed = entries.select("risk_type", "line_no", *FLAT_LOG.names).withColumns(
        _numeric_fields()
    )
    return add_pushdown_barrier(typed, "amount_paid")


def normalise_entries(
    entries: DataFrame, size: str = DEFAULT_SIZE, strict: bool = False
) -> DataFrame:
    """Normalise raw entries the same way as payments and add ``attack_id``."""
    return normalise(entries, strict).withColumn("attack_id", attack_id(size))


def parse_entries(lines: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    return normalise_entries(parse_raw_entries(lines), size)


def attack_members(entries: DataFrame) -> DataFrame:
    """Return one row per attack and account (``holder``) that is a sender or receiver in its entries."""
    parties = entries.select(
        *ATTACK_KEY,
        "pattern_name",
        explode(array("sender", "receiver")).alias("holder"),
    )
    return parties.filter("holder IS NOT NULL").distinct()


def load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_entries(read_log_lines(spark, data_dir))


@cache
def _parse_header() -> list[Column]:
    """Parse the typology and details by splitting the text after a header's first dash on its first colon."""
    parts = split(get(split("text", "-", 2), 1), ":", 2)
    default_details = when(parts.isNull(), DETAILS_WITHOUT_DASH).otherwise(
        DETAILS_WITHOUT_COLON
    )
    return [
        coalesce(trimmed(get(parts, 0)), lit(NAME_WITHOUT_DASH)).alias("pattern_name"),
        coalesce(trimmed(get(parts, 1)), default_details).alias("attack_details"),
    ]


@cache
def _text_fields() -> dict[str, Column]:
    return fields_by_position("fields", LEDGER) | {
        "field_count": F.size("fields").cast("bigint")
    }


@cache
def _is_well_formed() -> Column:
    return (col("field_count") == len(LEDGER)) & ~has_invalid_number(LEDGER)


@cache
def _numeric_fields() -> dict[str, Column]:
    return parse_numeric_columns(LEDGER)
