"""Tests for atomic table commits and tracking of applied batches."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, struct, when

from flowtrace.cli import main
from flowtrace.sources import tables
from flowtrace.sources.files import HadoopFileSystem
from flowtrace.sources.tables import Table
from tests.support.compare import bag
from tests.support.tables import make_df


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, value bigint", values)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "table"), key=["key"])


def test_upsert_replaces_all_rows_for_key_and_supports_deletes(open_table, rows):
    open_table().replace(
        rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("c", 5))
    )
    open_table().upsert(rows(("a", 6), (None, 7), ("d", 8)))
    open_table().upsert(
        rows(("a", None)), delete=rows(("c", 0), ("d", 0)).select("key")
    )
    expected = Counter([("a", None), ("b", 3), ("b", 3), (None, 7)])
    assert bag(open_table().read()) == expected
    open_table().compact()
    assert bag(open_table().read()) == expected


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().replace(rows(("a", 1)), ("source", 1))
    failing_df = rows(("b", 2), ("c", 3)).withColumn(
        "value", when(col("key") == "c", raise_error(lit("stop")))
    )
    with pytest.raises(Exception, match="stop"):
        open_table().append(
            failing_df.withColumn("value", col("value").cast("bigint")), ("source", 2)
        )
    table = open_table()
    assert bag(table.read()) == {("a", 1): 1}
    assert table.has_applied(("source", 1)) and not table.has_applied(("source", 2))


def test_reading_table_without_commit_raises(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_commit_from_stale_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.replace(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(rows(("b", 2)))
    assert bag(open_table().read()) == {("a", 1): 1}


def test_repeated_appends_to_one_partition_do_not_rewrite_other_partitions(
    spark, tmp_path, rows
):
    def list_other_partition_files() -> set[str]:
        return {file for file in table.read().inputFiles() if "key=may" not in file}

    table = Table(spark, str(tmp_path), partition_by="key")
    table.append(rows(("april", -1), ("october", -2)))
    files_before = list_other_partition_files()
    for i in range(30):
        table.append(rows(("may", i)))
    assert list_other_partition_files() == files_before and table.read().count() == 32


def test_only_missing_keys_are_appended(open_table, rows):
    for i in range(3):
        open_table().append_missing(rows(("first", i), (f"k{i}", i)))
    assert bag(open_table().read()) == Counter(
        [("first", 0), ("k0", 0), ("k1", 1), ("k2", 2)]
    )
    assert bag(open_table().read_last_append()) == {("k2", 2): 1}


def test_compact_command_requires_only_table_path(open_table, rows):
    for batch_id in range(5):
        open_table().upsert(rows((f"k{batch_id % 3}", batch_id)), ("source", batch_id))
    assert main(["compact", open_table().folder]) == 0
    table = open_table()
    assert len(table.read().inputFiles()) == 1 and table.has_applied(("source", 4))
    assert bag(table.read()) == Counter([("k0", 3), ("k1", 4), ("k2", 2)])


def test_replaced_data_is_listed_as_unused_but_not_deleted(open_table, rows):
    open_table().replace(rows(("a", 1)))
    assert open_table().unused_folders() == []
    open_table().replace(rows(("b", 2)))
    (unused_dir,) = open_table().unused_folders()
    assert Path(unused_dir).is_dir()
    assert not any(unused_dir in file for file in open_table().read().inputFiles())


def test_declare_does_not_overwrite_managed_table_with_same_name(
    spark, open_table, rows
):
    rows(("theirs", 1)).write.saveAsTable("taken")
    open_table().replace(rows(("ours", 2)))
    with pytest.raises(ValueError, match="not an external table"):
        open_table().declare("taken")
    assert bag(spark.table("taken")) == {("theirs", 1): 1}


def test_replace_folder_preserves_contents_until_write_succeeds(spark, tmp_path):
    def replace_export(name: str, fail: bool = False):
        def write_contents(staging_dir: str) -> None:
            Path(staging_dir, name).mkdir(parents=True)
            if fail:
                raise OSError("stop")

        HadoopFileSystem(spark).replace_folder(str(tmp_path / "export"), write_contents)

    replace_export("old")
    with pytest.raises(OSError, match="stop"):
        replace_export("broken", fail=True)
    assert HadoopFileSystem(spark).names_in(str(tmp_path / "export")) == ["old"]
    replace_export("new")
    assert HadoopFileSystem(spark).names_in(str(tmp_path / "export")) == ["new"]


def test_stored_rows_are_prefiltered_when_batch_exceeds_broadcast_limit(
    spark, tmp_path, rows, monkeypatch
):
    join_input_counts = []
    original_lookup = tables.lookup

    def lookup_spy(stored_df, *args):
        join_input_counts.append(stored_df.count())
        return original_lookup(stored_df, *args)

    def make_keyed_df(*values):
        return rows(*values).select("key", struct("value").alias("raw"))

    table = Table(spark, str(tmp_path / "table"), key=["key", "raw"])
    table.replace(make_keyed_df((None, None), *((f"k{i}", i) for i in range(100))))
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "lookup", lookup_spy)
    matched_df = table.matching(
        make_keyed_df(("k7", 7), ("k7", 7), ("k8", 9), (None, None))
    )
    assert bag(matched_df.select("key", "raw.value")) == {("k7", 7): 1, (None, None): 1}
    assert join_input_counts == [2]
