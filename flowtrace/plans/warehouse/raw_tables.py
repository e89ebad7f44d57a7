"""The first steps of a refresh: flatten the pattern logs to CSV and register the raw files as tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField

from flowtrace.functions.text import trimmed
from flowtrace.model.pattern_log import HEADER_COLUMNS, extract_block_lines
from flowtrace.operators.materialise import stored
from flowtrace.plans.warehouse.published import Warehouse
from flowtrace.schemas import DEFAULT_SIZE, FLAT_LOG, GROUPS, LEDGER, TEXT
from flowtrace.session import configure, resolve_output_folder
from flowtrace.sources.catalog import create_external_table
from flowtrace.sources.csv_files import (
    is_landed,
    ragged_csv_writer,
    read_csv,
    read_options,
)
from flowtrace.sources.files import HadoopFileSystem
from flowtrace.sources.inputs import (
    FLAT_LOGS,
    LEDGERS,
    LOGS,
    MASTERS,
    RawInput,
    is_parquet,
    read_log_lines,
    union_groups,
    with_finite_amounts,
)


def flatten_pattern_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Flatten pattern log blocks into CSV rows tagged with the block number, typology and details.

    Overwrites ``HI-Small_Patterns.csv`` and its LI counterpart, and returns the rows with their first
    eleven fields. All fields are written to the files, so lines with the wrong field count remain
    detectable. A missing log is skipped with a warning. With ``strict``, a malformed line fails the
    job before anything is overwritten.
    """
    lines = extract_block_lines(read_log_lines(spark, data_dir, size), strict)
    malformed_fields = when(
        col("field_count") != len(LEDGER), split("text", ",")
    ).alias("odd_fields")
    flat_df = stored(
        lines.select(
            "risk_type",
            "line_no",
            *LEDGER.names,
            "field_count",
            "attack_n",
            *HEADER_COLUMNS,
            malformed_fields,
        )
    )

    # Trim numeric fields: the logs may pad them, which typed CSV columns reject.
    ledger_fields = array(
        *(
            field.name if field.dataType == TEXT else trimmed(field.name)
            for field in LEDGER
        )
    )
    fields = concat(
        coalesce("odd_fields", ledger_fields),
        array(col("attack_n").cast("string"), *HEADER_COLUMNS),
    )
    folder = resolve_output_folder(spark, out_dir)
    fs = HadoopFileSystem(spark)
    for group in LOGS.find(spark, data_dir, size):
        group_df = flat_df.filter(col("risk_type") == group).sortWithinPartitions(
            "line_no"
        )
        writer = ragged_csv_writer(group_df, fields, FLAT_LOG.names)
        fs.replace_folder(f"{folder}/{FLAT_LOGS.file_name(group, size)}", writer.save)
    return flat_df.drop("odd_fields")


def raw_table_name(kind: RawInput, group: str, size: str) -> str:
    return f"ext_{group}_{size}_{kind.table_suffix}".lower()


def create_raw_tables(
    spark: SparkSession,
    folder: str,
    size: str = DEFAULT_SIZE,
    flat_log_folder: str | None = None,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Create or replace the six raw tables over the files in ``folder``, and return them by name.

    No data is loaded. CSV columns are mapped by position, and a record with the wrong field count or
    type fails the query that reads it. Set ``multiline`` if ledgers or masters have line breaks inside
    quoted fields; such files are not splittable, so they should be supplied as part files. Raw-zone
    files are registered as views, because a table would skip a header line in every part file.
    """

    def register_table(name: str, kind: RawInput, path: str) -> DataFrame:
        if is_parquet(path):
            return create_external_table(spark, name, path, kind.schema)
        if not is_landed(spark, path):
            return create_external_table(
                spark,
                name,
                path,
                kind.schema,
                "csv",
                read_options(multiline or kind is FLAT_LOGS),
            )
        view = read_csv(spark, path, kind.schema)
        view.createOrReplaceTempView(name)
        return view

    tables = {}
    for kind, source_folder in (
        (LEDGERS, folder),
        (MASTERS, folder),
        (FLAT_LOGS, flat_log_folder or folder),
    ):
        for group, path in kind.require(configure(spark), source_folder, size).items():
            name = raw_table_name(kind, group, size)
            tables[name] = register_table(name, kind, path)
    return tables


def register_inputs(
    warehouse: Warehouse, data_dir: str, flatten: bool = True
) -> dict[str, DataFrame]:
    """Flatten the logs into the warehouse, register the six raw tables, and record them for later sessions.

    A group without a log gets an empty table, replacing any flattened output from a previous run.
    """
    spark = warehouse.spark
    size = warehouse.size
    fs = HadoopFileSystem(warehouse.spark)
    if flatten:
        flatten_pattern_logs(
            spark, data_dir, warehouse.flat_log_folder, size, strict=True
        )
        for group in set(GROUPS) - LOGS.find(spark, data_dir, size).keys():
            fs.replace_folder(
                f"{warehouse.flat_log_folder}/{FLAT_LOGS.file_name(group, size)}",
                fs.make_folder,
            )
    tables = create_raw_tables(spark, data_dir, size, warehouse.flat_log_folder)
    warehouse.remember_inputs(data_dir)
    return tables


def union_raw_tables(
    tables: Mapping[str, DataFrame], kind: RawInput, size: str
) -> DataFrame:
    """Union the HI and LI raw tables for one kind of input."""
    df = union_groups(
        {group: tables[raw_table_name(kind, group, size)] for group in GROUPS}
    )
    if kind is FLAT_LOGS:
        # The CSV reader returns null for an empty typology or details field.
        df = df.fillna("", list(HEADER_COLUMNS))
    return df if kind is MASTERS else with_finite_amounts(df)


def declare_raw_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Register a warehouse's six raw tables over the input files in place, and profile every column.

    The definitions are saved in ``out_dir``, so the ``sql`` command can query the tables later.
    """
    return profile_tables(register_inputs(Warehouse(spark, out_dir, size), data_dir))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, populated values (neither null nor empty) and string characters per table and column.

    Scans each table once. Reconcile these counts with the source's to verify that the files are complete.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_df = df.agg(array(*map(_column_stats, df.schema)).alias("columns"))
        return stats_df.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def _column_stats(field: StructField) -> Column:
    if field.dataType == TEXT:
        filled_count = count_if(col(field.name) != "")
        char_count = coalesce(F.sum(length(field.name)), lit(0))
    else:
        filled_count = count(field.name)
        char_count = lit(None).cast("bigint")
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        filled_count.alias("filled_count"),
        char_count.alias("char_count"),
    )
