"""The CSV dialect for raw files and exports: a header line, with embedded quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from flowtrace.sources.files import HadoopFileSystem

# Marks a folder as a single landed file split into part files.
RECEIPT_FILE = "_receipt.json"
# Keeps each part file small enough for one task, even if it is not splittable.
_ROWS_PER_FILE = 2_000_000


def read_options(multiline: bool = False) -> dict[str, str]:
    """Return reader options that map columns by position and fail on a wrong field count or type.

    ``multiline`` allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    return {
        "header": "true",
        "enforceSchema": "true",
        "mode": "FAILFAST",
        "escape": '"',
        # With column pruning, a query on a subset of columns would not detect truncated records.
        "columnPruning": "false",
        "multiLine": str(multiline).lower(),
    }


def is_landed(spark: SparkSession, path: str) -> bool:
    return HadoopFileSystem(spark).exists(f"{path}/{RECEIPT_FILE}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, a folder of CSV files, or a landed file (where only the first part has a header)."""
    with_header_df = spark.read.schema(schema).options(**read_options()).csv(path)
    if not is_landed(spark, path):
        return with_header_df
    headerless_df = (
        spark.read.schema(schema)
        .options(**read_options())
        .option("header", False)
        .csv(path)
    )
    is_first_part = col("_metadata.file_name").startswith("part-00000-")
    return with_header_df.filter(is_first_part).unionAll(
        headerless_df.filter(~is_first_part)
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips, including leading and trailing whitespace."""
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def ragged_csv_writer(
    df: DataFrame, fields: Column, header: Sequence[str]
) -> DataFrameWriter:
    """Like ``csv_writer``, but for a materialised DataFrame with a variable-length ``fields`` array."""
    if df.isEmpty():
        return csv_writer(df.select(*(lit("").alias(name) for name in header)))

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    line = array_join(transform(fields, quote_if_needed), ",", "")
    # The lower 33 bits of the id are the row index within the partition.
    is_first_row_in_file = (
        monotonically_increasing_id() % (1 << 33) % _ROWS_PER_FILE == 0
    )
    lines = df.select(
        concat_ws("\n", when(is_first_row_in_file, ",".join(header)), line)
    )
    return lines.write.format("text").option("maxRecordsPerFile", _ROWS_PER_FILE)
