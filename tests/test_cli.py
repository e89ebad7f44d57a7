from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from flowtrace import jobs
from flowtrace.cli import main


def test_every_job_has_a_subcommand_with_help(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name in jobs.__all__:
        assert name in help_text
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])


def test_streaming_job_processes_available_data_and_exits(
    spark, messy_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "stream_feed_lateness",
                "--input",
                messy_dir,
                "--output",
                str(tmp_path),
                "--files-per-batch=1",
            ]
        )
        == 0
    )
    assert "max_delay_seconds" in capsys.readouterr().out


def test_missing_input_exits_nonzero_and_logs_the_file_name(spark, tmp_path, caplog):
    assert main(["flow_edges", "--input", str(tmp_path)]) == 1
    assert "HI-Small_Trans.csv" in caplog.text
