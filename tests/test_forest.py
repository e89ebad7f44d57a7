"""Tests for partitioning random forest training data."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql.functions import spark_partition_id

from flowtrace.plans.learning import forest
from tests.support.compare import bag


def test_training_uses_all_examples_and_limits_partition_size(
    spark, tmp_path, monkeypatch
):
    partition_sizes, original_fit = [], Pipeline.fit

    def spy_on_fit(pipeline, train_df):
        partition_sizes.extend(bag(train_df.select(spark_partition_id())).values())
        return original_fit(pipeline, train_df)

    monkeypatch.setattr(Pipeline, "fit", spy_on_fit)
    monkeypatch.setattr(forest, "EXAMPLES_PER_TASK", 100)
    train_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "double(id < 500) AS label"
    )
    assert forest.train_forest(
        train_df, ["id"], 2, str(tmp_path / "model"), numTrees=1, maxDepth=1
    )
    assert partition_sizes == [100] * 10
