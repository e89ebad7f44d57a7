"""Range partitioning into slices of similar size, without sorting or sampling.

``repartitionByRange`` evaluates its whole input an extra time to sample it. Here the bounds come from
a quantile sketch of the key alone, which can be computed while the rows are being materialised.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, from_json, lit, percentile_approx, struct

from flowtrace.session import get_shuffle_partitions


def key_sketch(spark: SparkSession, key: Column) -> Column:
    """Build an aggregate of the row count and a numeric key's approximate quantiles, one per shuffle partition."""
    num_slices = get_shuffle_partitions(spark)
    probabilities = from_json(
        lit(str([index / num_slices for index in range(num_slices)])), "array<double>"
    )
    quantiles = percentile_approx(
        key.cast("double"), probabilities, max(1000, 4 * num_slices)
    )
    return struct(count("*").alias("rows"), quantiles.alias("quantiles"))


def compute_slice_bounds(sketch: Row | None, min_rows: int) -> list[float]:
    """Return the lower bound of every slice but the first, for slices of about ``min_rows`` rows or more."""
    if not sketch or not sketch.rows:
        return []
    step = math.ceil(min_rows * len(sketch.quantiles) / sketch.rows)
    return sorted(set(sketch.quantiles[step::step]))


def with_slice(df: DataFrame, key: Column, bounds: list[float]) -> DataFrame:
    """Add the ``slice`` index: the number of bounds less than or equal to the key."""
    if not bounds:
        return df.withColumn("slice", lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_slice_key", outputCol="slice"
    )
    sliced = bucketizer.transform(df.withColumn("_slice_key", key))
    return sliced.withColumn("slice", col("slice").cast("int")).drop("_slice_key")
