"""Top-N rows, ranks and exact quantiles per key, without sorting a key's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import stored
from flowtrace.operators.running import running

_NUM_SLICES = 1024
_SKETCH_ACCURACY = 2000


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies a row number limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def rank_by_share(
    df: DataFrame, keys: Sequence[str], share_col: str, rank_col: str
) -> DataFrame:
    """Rank each key's rows by descending ``share_col``, a value from 0 to 1. Ties behave as in SQL ``RANK``."""
    tie_counts = df.groupBy(*keys, share_col).agg(count("*").alias("_ties"))
    cumulative = running(
        tie_counts,
        keys,
        desc(share_col),
        floor(col(share_col) * -_NUM_SLICES),
        sums={"_upto": col("_ties")},
    )
    ranks = cumulative.select(
        *keys, share_col, (col("_upto") - col("_ties") + 1).alias(rank_col)
    )
    return lookup(df, ranks, [*keys, share_col])


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: Fraction
) -> DataFrame:
    """Return each key's value count n (``size``) and the two values adjacent to the quantile q.

    In ascending order, ``lower`` is the value at position ceil(qn) and ``upper`` the one at
    floor(qn) + 1, for 0 < q < 1. Keys and values must not be null.

    A quantile sketch with a guaranteed rank error first bounds the result. A second pass counts the
    values below the lower bound and sorts only those within the bounds, in slices.
    """
    margin = 4 / _SKETCH_ACCURACY
    probabilities = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    bounds = (
        df.groupBy(*keys)
        .agg(
            count("*").alias("size"),
            F.max(value_col).alias("_max"),
            percentile_approx(value_col, probabilities, _SKETCH_ACCURACY).alias(
                "_probes"
            ),
        )
        .select(
            *keys,
            "size",
            col("_probes")[0].alias("_from"),
            # Use the maximum for small groups, where the margin is narrower than the gap from `lower` to `upper`.
            when(col("size") > _SKETCH_ACCURACY, col("_probes")[1])
            .otherwise(col("_max"))
            .alias("_to"),
        )
    )
    # Values below the lower bound only need to be counted, so clamp them to it.
    counts = (
        lookup(df.select(*keys, value_col), stored(bounds), keys, "inner")
        .filter(col(value_col) <= col("_to"))
        .groupBy(
            *keys, "size", "_from", "_to", greatest(value_col, "_from").alias("_value")
        )
        .agg(count("*").alias("_ties"))
    )
    normalised_value = try_divide(
        col("_value") - col("_from"), col("_to") - col("_from")
    )
    slice_id = coalesce(floor(normalised_value * _NUM_SLICES), lit(0))
    positions = running(
        stored(counts), keys, "_value", slice_id, sums={"_position": col("_ties")}
    )

    scaled_position = col("_position") * quantile.denominator
    scaled_target = col("size") * quantile.numerator
    return positions.groupBy(*keys, "size").agg(
        F.min(when(scaled_position >= scaled_target, col("_value"))).alias("lower"),
        F.min(when(scaled_position > scaled_target, col("_value"))).alias("upper"),
    )
