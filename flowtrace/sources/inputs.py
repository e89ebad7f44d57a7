"""Readers for the raw inputs in a data directory.

Each group's ledger, account master and pattern log may be a Parquet table (``hi_trans.parquet``) or a raw
source file (``HI-Small_Trans.csv``). Either may be a single file or a directory of part files. If no
dataset size is given, readers infer it from the file names.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from flowtrace import schemas
from flowtrace.functions.money import finite_or_null
from flowtrace.operators.materialise import stored
from flowtrace.operators.running import running
from flowtrace.schemas import DEFAULT_SIZE, GROUPS
from flowtrace.session import configure
from flowtrace.sources.csv_files import read_csv
from flowtrace.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawInput:
    """The file naming convention and schema of a per-group input."""

    table_suffix: str
    file_suffix: str
    schema: StructType

    def table_name(self, group: str) -> str:
        return f"{group.lower()}_{self.table_suffix}.parquet"

    def file_name(self, group: str, size: str) -> str:
        return f"{group}-{size.capitalize()}_{self.file_suffix}"

    def size_in(self, spark: SparkSession, data_dir: str) -> str:
        """Infer the dataset size from this input's file names, using the default unless exactly one is found."""
        pattern = re.compile(
            rf"(?:{'|'.join(GROUPS)})-(\w+)_{re.escape(self.file_suffix)}"
        )
        sizes = {
            match[1].lower()
            for match in map(
                pattern.fullmatch, HadoopFileSystem(spark).names_in(data_dir)
            )
            if match
        }
        return sizes.pop() if len(sizes) == 1 else DEFAULT_SIZE

    def find(
        self, spark: SparkSession, data_dir: str, size: str | None
    ) -> dict[str, str]:
        """Return the path of this input for each group that has it."""
        fs, paths = HadoopFileSystem(spark), {}
        for group in GROUPS:
            path = f"{data_dir}/{self.table_name(group)}"
            if not fs.exists(path):
                path = f"{data_dir}/{self.file_name(group, size or self.size_in(spark, data_dir))}"
            if fs.exists(path):
                paths[group] = path
        return paths

    def require(
        self, spark: SparkSession, data_dir: str, size: str | None
    ) -> dict[str, str]:
        """Like ``find``, but raise ``FileNotFoundError`` if the input is missing for any group."""
        paths = self.find(spark, data_dir, size)
        for group in GROUPS:
            if group not in paths:
                expected_names = self.table_name(group), self.file_name(
                    group, size or DEFAULT_SIZE
                )
                raise FileNotFoundError(
                    f"no {' or '.join(expected_names)} in {data_dir}"
                )
        return paths


LEDGERS = RawInput("trans", "Trans.csv", schemas.LEDGER)
MASTERS = RawInput("accounts", "accounts.csv", schemas.MASTER)
LOGS = RawInput("pattern_log", "Patterns.txt", schemas.LOG_LINES)
FLAT_LOGS = RawInput("patterns", "Patterns.csv", schemas.FLAT_LOG)


def is_parquet(path: str) -> bool:
    return path.endswith(".parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table shared by both groups, such as ``case_leads``."""
    return configure(spark).read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def union_groups(dfs_by_group: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-group DataFrames, adding the group as ``risk_type``."""
    tagged_dfs = (
        df.select(lit(group).alias("risk_type"), "*")
        for group, df in dfs_by_group.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def with_finite_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(name) for name in ("amount_received", "amount_paid")}
    )


def read_ledger(
    spark: SparkSession, data_dir: str, size: str | None = None
) -> DataFrame:
    """Read the raw rows of both ledgers, including duplicates."""
    return with_finite_amounts(_read_groups(spark, LEDGERS, data_dir, size))


def read_masters(
    spark: SparkSession, data_dir: str, size: str | None = None
) -> DataFrame:
    """Read the raw rows of both account masters."""
    return _read_groups(spark, MASTERS, data_dir, size)


def _read_groups(
    spark: SparkSession, raw_input: RawInput, data_dir: str, size: str | None
) -> DataFrame:
    def read_path(path: str) -> DataFrame:
        return (
            spark.read.schema(raw_input.schema).parquet(path)
            if is_parquet(path)
            else read_csv(spark, path, raw_input.schema)
        )

    paths = raw_input.require(configure(spark), data_dir, size)
    return union_groups({group: read_path(path) for group, path in paths.items()})


def read_log_lines(
    spark: SparkSession, data_dir: str, size: str | None = None
) -> DataFrame:
    """Read both pattern logs with line numbers. A missing log is skipped with a warning."""
    paths = LOGS.find(configure(spark), data_dir, size)

    def read_group_log(group: str) -> DataFrame:
        if group not in paths:
            logger.warning(
                "%s has no pattern log for group %s; skipping it", data_dir, group
            )
            return spark.createDataFrame([], LOGS.schema)
        path = paths[group]
        return (
            spark.read.schema(LOGS.schema).parquet(path)
            if is_parquet(path)
            else read_numbered_text(spark, path)
        )

    return union_groups({group: read_group_log(group) for group in GROUPS})


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory of part files in name order, as ``line_no`` (1-based) and ``line_text``.

    Input splits are read in parallel. Lines are numbered within each split, then offset by the
    total line count of the preceding splits.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line_text"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
    )
    numbered_lines = running(
        stored(lines), [], "position", col("split"), sums={"line_no": lit(1)}
    )
    return numbered_lines.select("line_no", "line_text")
