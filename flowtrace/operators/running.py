"""Running aggregates over window partitions that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    rank,
    struct,
    to_date,
    when,
)

from flowtrace.operators.joins import lookup, split_hot_keys
from flowtrace.operators.materialise import checkpointed

MAX_ROWS_IN_WINDOW = 100_000


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    chunk: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, up to and including the current row.

    A plain window would sort all of a key's rows in one task. Instead ``chunk``, which must be
    non-decreasing along ``order``, splits them into chunks that are scanned in parallel. The per-key
    window only scans one aggregate per chunk, which is carried forward into later chunks.

    Rows that tie in ``order`` get the same results. Keys, chunks and summed values must not be null.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    chunk_key = [*keys, "_chunk"]
    chunked = rows.withColumns({"_chunk": chunk, **sums, **maxima})

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        chunked.groupBy(*chunk_key)
        .agg(*(agg(name).alias(name) for name, agg in agg_funcs.items()))
        .select(
            *chunk_key,
            *(
                agg(name).over(preceding_window).alias(f"_carried_{name}")
                for name, agg in agg_funcs.items()
            ),
        )
    )

    chunk_window = Window.partitionBy(*chunk_key).orderBy(order)
    return (
        chunked.withColumns(
            {name: agg(name).over(chunk_window) for name, agg in agg_funcs.items()}
        )
        .join(prefix_aggs, chunk_key)
        .withColumns(
            {name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in sums}
            | {name: greatest(name, f"_carried_{name}") for name in maxima}
        )
        .drop("_chunk", *(f"_carried_{name}" for name in agg_funcs))
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, Column] | None = None,
    sums_by: Sequence[str] = (),
    max_rows_in_window: int = MAX_ROWS_IN_WINDOW,
) -> DataFrame:
    """Add ``step``, each row's SQL ``RANK`` by time within its key, to materialised rows.

    Also adds the running ``sums`` up to and including each row's time, further partitioned by ``sums_by``.
    Rows with a null time are not counted and get null results. Keys and summed values must not be null.

    Regular keys need one shuffle and a window. Hot keys are aggregated to one row per timestamp
    and scanned in parallel by day, and the results are joined back to their rows.
    """
    sums = dict(sums or {})
    regular_rows, hot_rows = split_hot_keys(rows, keys, max_rows_in_window)
    window = Window.orderBy(asc_nulls_last(time_col))
    metrics = {"step": rank().over(window.partitionBy(*keys)).cast("bigint")} | {
        name: F.sum(expr).over(window.partitionBy(*keys, *sums_by))
        for name, expr in sums.items()
    }
    metrics = {
        name: when(isnotnull(time_col), metric) for name, metric in metrics.items()
    }
    # Add the step separately so the summed expressions are evaluated after the shuffle instead of being shuffled.
    ranked = regular_rows.withColumn("step", metrics.pop("step")).withColumns(metrics)
    if hot_rows is None:
        return ranked
    timeline = _aggregate_timeline(
        hot_rows.filter(isnotnull(time_col)), keys, time_col, sums, sums_by
    )
    return ranked.unionByName(lookup(hot_rows, timeline, [*keys, *sums_by, time_col]))


def _aggregate_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, Column],
    sums_by: Sequence[str],
) -> DataFrame:
    """Compute the ``add_running_totals`` columns once per key, ``sums_by`` group and timestamp."""
    day = to_date(time_col)
    tie_count = col("_tied")
    sum_exprs = (F.sum(expr).alias(name) for name, expr in sums.items())
    per_timestamp = checkpointed(
        rows.groupBy(*keys, *sums_by, time_col).agg(
            count("*").alias("_tied"), *sum_exprs
        )
    )

    row_counts = per_timestamp.groupBy(*keys, time_col).agg(
        F.sum(tie_count).alias("_tied")
    )
    step = (col("_upto") - tie_count + 1).alias("step")
    steps = running(row_counts, keys, time_col, day, {"_upto": tie_count}).select(
        *keys, time_col, step
    )
    if not sums:
        return steps
    # Wrap the keys in a struct, where null fields compare as equal.
    series = per_timestamp.withColumn("_series", struct(*keys, *sums_by))
    totals = running(
        series, ["_series"], time_col, day, {name: col(name) for name in sums}
    )
    return totals.drop("_series", "_tied").join(steps, [*keys, time_col])
