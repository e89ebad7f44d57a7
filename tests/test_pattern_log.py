"""Tests for parsing block-structured pattern logs. The log lines are synthetic."""

from __future__ import annotations

import csv
from collections import Counter

import pytest

from flowtrace import jobs
from flowtrace.model import pattern_log
from flowtrace.model.pattern_log import BEGIN_MARKER, END_MARKER
from flowtrace.schemas import FLAT_LOG
from flowtrace.sources import csv_files
from flowtrace.sources.inputs import read_log_lines
from tests.support.compare import bag, session_settings
from tests.support.tables import (
    as_line,
    make_log_block,
    number_lines,
    make_payment,
    write_inputs,
)

ENTRY = as_line(make_payment())


def read_csv_parts(directory) -> list[dict[str, str]]:
    return [
        row
        for part in sorted(directory.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_headers_split_at_the_first_dash_and_the_first_colon_after_it(spark, tmp_path):
    headers = {
        " - FAN-OUT:  x-y: z ": ("FAN-OUT", "x-y: z"),
        " FAN-OUT: x": ("OUT", "x"),
        " - CYCLE": ("CYCLE", "No details provided"),
        " - CYCLE:": ("CYCLE", ""),
        " -": ("", "No details provided"),
        ": early - late": ("late", "No details provided"),
        "": ("Unknown Pattern", "N/A"),
    }
    data_dir = write_inputs(
        tmp_path,
        li_pattern_log=number_lines(BEGIN_MARKER + header for header in headers),
    )
    blocks = bag(
        jobs.pattern_log_blocks(spark, data_dir),
        "attack_n",
        "pattern_name",
        "attack_details",
    )
    assert sorted(blocks) == [
        (attack_n, *fields) for attack_n, fields in enumerate(headers.values(), start=1)
    ]


def test_blocks_close_at_end_marker_next_begin_marker_or_eof(spark, tmp_path):
    lines = [
        *(f"see {BEGIN_MARKER}", ENTRY),
        *(
            f"\t{BEGIN_MARKER}\r",
            ENTRY,
            "",
            ENTRY,
            END_MARKER.lower(),
            END_MARKER,
            ENTRY,
            END_MARKER,
        ),
        BEGIN_MARKER,
        *(BEGIN_MARKER, ENTRY),
    ]
    blocks_df = jobs.pattern_log_blocks(
        spark, write_inputs(tmp_path, hi_pattern_log=number_lines(lines))
    )
    assert sorted(
        bag(
            blocks_df,
            "attack_n",
            "entry_count",
            "malformed_count",
            "closed_by",
            "stray_count",
        )
    ) == [
        (1, 2, 1, "end", 2),
        (2, 0, 0, "begin", 0),
        (3, 1, 0, "eof", 0),
    ]


def test_line_and_block_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines, expected = ["preamble"], Counter()
    for attack_n in range(1, 120):
        entries = [make_payment(f"Ü{attack_n}")] * (attack_n % 4)
        expected.update(
            (len(lines) + 2 + offset, attack_n, f"T{attack_n}", f"Ü{attack_n}")
            for offset in range(len(entries))
        )
        lines += [*make_log_block(f"T{attack_n}", *entries), ""]
    (tmp_path / "HI-Medium_Patterns.txt").write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        flattened_df = jobs.flatten_pattern_logs(spark, str(tmp_path), size="medium")
    assert (
        bag(flattened_df, "line_no", "attack_n", "pattern_name", "account") == expected
    )


def test_flatten_overwrites_previous_output_and_skips_missing_logs(
    spark, tmp_path, caplog
):
    output_dir = tmp_path / "out"
    for header in ("OLD", 'CYCLE: "two", hops'):
        (tmp_path / "LI-Small_Patterns.txt").write_text(
            "\n".join(make_log_block(header, make_payment(" A", from_bank="007")))
        )
        jobs.flatten_pattern_logs(spark, str(tmp_path), str(output_dir))

    (row,) = read_csv_parts(output_dir / "LI-Small_Patterns.csv")
    assert list(row) == FLAT_LOG.names
    assert (row["from_bank"], row["account"], row["attack_details"]) == (
        "007",
        " A",
        '"two", hops',
    )
    assert not (output_dir / "HI-Small_Patterns.csv").exists()
    assert "no pattern log for group HI" in caplog.text


@pytest.mark.parametrize("line", [f"{ENTRY},x,y", 'just,"three, fields'])
def test_line_with_wrong_field_count_is_written_intact_and_fails_on_read(
    spark, tmp_path, monkeypatch, line
):
    monkeypatch.setattr(csv_files, "_ROWS_PER_FILE", 1)
    data_dir = write_inputs(
        tmp_path / "in",
        hi_pattern_log=number_lines([f"{BEGIN_MARKER} - CYCLE: d", ENTRY, line]),
    )
    jobs.flatten_pattern_logs(spark, data_dir, str(tmp_path))

    def read_rows_by_part(name: str) -> list:
        return [
            list(csv.reader(part.read_text().splitlines()))
            for part in sorted(tmp_path.glob(f"{name}/part-*"))
        ]

    records = [[*text.split(","), "1", "CYCLE", "d"] for text in (ENTRY, line)]
    assert read_rows_by_part("HI-Small_Patterns.csv") == [
        [FLAT_LOG.names, record] for record in records
    ]
    assert read_rows_by_part("LI-Small_Patterns.csv") == [[FLAT_LOG.names]]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        csv_files.read_csv(
            spark, str(tmp_path / "HI-Small_Patterns.csv"), FLAT_LOG
        ).collect()


def test_log_is_read_once_and_chunked_evenly_despite_line_number_gaps(
    spark, tmp_path, monkeypatch
):
    original_running = pattern_log.running
    chunk_sizes = []

    def spy_on_running(df, keys, order, chunk, **aggregations):
        chunk_sizes.extend(bag(df.select(chunk)).values())
        return original_running(df, keys, order, chunk, **aggregations)

    monkeypatch.setattr(pattern_log, "running", spy_on_running)
    lines = [
        line for name in "AB" for line in make_log_block(name, *[make_payment()] * 28)
    ]
    data_dir = write_inputs(
        tmp_path, hi_pattern_log=[(2**index, line) for index, line in enumerate(lines)]
    )
    scanned_df = pattern_log.scan_lines(
        read_log_lines(spark, data_dir), lines_per_chunk=10
    )
    assert len(chunk_sizes) == 3 and max(chunk_sizes) <= 22
    assert not any(data_dir in file for file in scanned_df.inputFiles())
    assert bag(scanned_df.filter("in_block"), "attack_n", "pattern_name") == {
        (1, "A"): 28,
        (2, "B"): 28,
    }
