"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

import flowtrace
from flowtrace.session import apply_defaults, configure, get_shared_folder
from flowtrace.sources.files import HadoopFileSystem

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Tasks use tens of bytes of memory per byte of text, so limit Arrow batches by size as well as row count.
_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
_PACKAGE_ARCHIVE = "flowtrace-tasks.zip"


def prepare_for_udfs(docs: DataFrame) -> DataFrame:
    """Set up the session to run this package's Python UDFs on the executors, and return ``docs`` unchanged."""
    spark = configure(docs.sparkSession)
    apply_defaults(spark, _ARROW_BATCH_CONFIG)
    if not any(
        path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
    ):
        _ship_package(spark)
    return docs


def _ship_package(spark: SparkSession) -> None:
    root = Path(flowtrace.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/flowtrace/{spark.sparkContext.applicationId}/{_PACKAGE_ARCHIVE}"
    HadoopFileSystem(spark).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def sanitised_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_rewritten_text(docs: DataFrame, struct: Column) -> DataFrame:
    """Like ``with_struct_fields`` for a struct with a new ``text``, except that null texts stay null."""
    temp_col = unique_column_name(docs, "_rewritten")
    new_text = when(isnotnull("text"), col(temp_col)["text"])
    return with_struct_fields(
        docs.withColumn(temp_col, struct), col(temp_col).withField("text", new_text)
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``lookup_df`` on its first column, adding the others as the struct ``output_col`` (null if unmatched).

    The join is null-safe, and adaptive query execution can split its skewed partitions.
    """
    lookup_key = unique_column_name(df, f"{output_col}_key")
    lookup_df = lookup_df.select(
        col(lookup_df.columns[0]).alias(lookup_key),
        F.struct(*lookup_df.columns[1:]).alias(output_col),
    )
    return df.join(lookup_df, join_key.eqNullSafe(col(lookup_key)), "left").drop(
        lookup_key
    )


def sample_by_hash(df: DataFrame, size: int) -> list[Row]:
    """Collect a deterministic sample of up to ``size`` distinct rows. Only about twice that many are shuffled."""
    row_hash = xxhash64(*df.columns)
    modulus = max(df.count() // (2 * size), 1)
    return (
        df.filter(pmod(row_hash, modulus) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
        .collect()
    )
