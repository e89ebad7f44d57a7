from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from flowtrace.operators.materialise import make_rolling_materialiser, stored
from flowtrace.session import CHECKPOINT_DIR_CONF, scratch_scope, get_shared_folder


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert all(checkpoint_dir in file for file in stored(spark.range(3)).inputFiles())
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_cleans_up_only_its_own_dirs(spark):
    def list_scratch_dirs() -> set[Path]:
        return set(Path(spark.conf.get(CHECKPOINT_DIR_CONF), "flowtrace").glob("*/*"))

    stored(spark.range(3))
    dirs_before = list_scratch_dirs()
    with scratch_scope(spark):
        stored(spark.range(3))
        assert list_scratch_dirs() > dirs_before
    assert list_scratch_dirs() == dirs_before


def test_rolling_materialiser_retains_input_and_latest_successful_result(spark):
    def is_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    step_dfs = [stored(spark.range(3))]
    materialise = make_rolling_materialiser()
    for _ in range(3):
        step_dfs.append(materialise(step_dfs[-1].selectExpr("id + 1 AS id")))
    with pytest.raises(Exception, match="stopped"):
        materialise(
            step_dfs[-1].filter("raise_error(concat('stopped at ', id)) IS NULL")
        )
    assert list(map(is_on_disk, step_dfs)) == [True, False, False, True]
    assert sorted(row.id for row in step_dfs[-1].collect()) == [3, 4, 5]


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(mock_spark)
