"""The published tables: their names, declared columns and checks, and the folder that holds them."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowtrace.operators.checks import (
    NON_NEGATIVE,
    NOT_NULL,
    UNIQUE,
    ColumnSpec,
    enforce_schema,
    run_checks,
)
from flowtrace.schemas import DEFAULT_SIZE
from flowtrace.session import configure, resolve_output_folder
from flowtrace.sources.files import HadoopFileSystem
from flowtrace.sources.tables import Batch, Table

logger = logging.getLogger(__name__)


class ChecksFailedError(RuntimeError):
    """Raised when at least one declared check has violations."""


@dataclass(frozen=True)
class TableSpec:
    """Specification of a published table. Its name may contain the dataset size."""

    name_pattern: str
    columns: tuple[ColumnSpec, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    lookup_columns: tuple[str, ...] = ()

    def name(self, size: str) -> str:
        return self.name_pattern.format(size=size)

    @property
    def short_name(self) -> str:
        """The table name without the dataset size."""
        return self.name_pattern.replace("_{size}", "")


_TRANSACTION_ID_COLUMN = ColumnSpec(
    "transaction_id",
    "bigint",
    (NOT_NULL,),
    "Hash of raw time, both accounts and amount paid; ties ledger to logs",
)
_AMOUNT_COLUMNS = (
    ColumnSpec(
        "amount_received",
        "double",
        (NON_NEGATIVE,),
        "What the receiver got, in receiving_currency",
    ),
    ColumnSpec(
        "amount_paid",
        "double",
        (NON_NEGATIVE,),
        "What the sender paid, in payment_currency",
    ),
)
_ATTACK_ID_DESCRIPTION = "Identifies one logged attack across groups and data set sizes"
_TYPOLOGY_DESCRIPTION = "Typology, as the attack's opening line names it"

PATTERNS = TableSpec(
    "stg_{size}_patterns",
    (
        _TRANSACTION_ID_COLUMN,
        *_AMOUNT_COLUMNS,
        ColumnSpec("attack_id", "bigint", (), _ATTACK_ID_DESCRIPTION),
    ),
)
ATTACKS = TableSpec(
    "stg_{size}_attacks",
    (
        ColumnSpec("attack_id", "bigint", (NOT_NULL, UNIQUE), _ATTACK_ID_DESCRIPTION),
        ColumnSpec("pattern_name", "string", (NOT_NULL,), _TYPOLOGY_DESCRIPTION),
    ),
)
TYPOLOGIES = TableSpec(
    "ref_{size}_attack_patterns",
    (ColumnSpec("pattern_name", "string", (NOT_NULL, UNIQUE), _TYPOLOGY_DESCRIPTION),),
    key=("pattern_name",),
)
TRANS = TableSpec(
    "stg_{size}_trans",
    (
        _TRANSACTION_ID_COLUMN,
        *_AMOUNT_COLUMNS,
        ColumnSpec(
            "is_laundering",
            "bigint",
            (NOT_NULL,),
            "The source's label: 1 for laundering, else 0",
        ),
    ),
)
ACCOUNTS = TableSpec(
    "stg_{size}_accounts",
    (
        ColumnSpec(
            "account_number",
            "string",
            (NOT_NULL,),
            "Trimmed; unique only within its bank",
        ),
        ColumnSpec(
            "used_in_attacks",
            "bigint",
            (NON_NEGATIVE,),
            "Attacks in which it sent plus attacks in which it received",
        ),
        ColumnSpec(
            "total_transactions",
            "bigint",
            (NON_NEGATIVE,),
            "Staged rows sent plus staged rows received",
        ),
    ),
)
REPORT = TableSpec(
    "all_transactions",
    partition_by="txn_month",
    lookup_columns=("account", "account_4", "transaction_id"),
)

CHECKED_TABLES = (PATTERNS, ATTACKS, TYPOLOGIES, TRANS, ACCOUNTS)
# In dependency order: each table follows its upstream tables.
ALL_TABLES = (*CHECKED_TABLES, REPORT)


class Warehouse:
    """The published tables for one dataset size, stored in a single folder."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, size: str = DEFAULT_SIZE
    ) -> None:
        self.spark = configure(spark)
        self.folder = resolve_output_folder(spark, folder)
        self.size = size.lower()
        self.flat_log_folder = f"{self.folder}/flat_logs"

    @classmethod
    def existing(
        cls, spark: SparkSession, folder: str, size: str | None = None
    ) -> Warehouse:
        """Return the warehouse in ``folder``, defaulting to the dataset size of its last refresh."""
        return cls(
            spark,
            folder,
            size or cls(spark, folder).remembered_inputs().get("size", DEFAULT_SIZE),
        )

    def remember_inputs(self, data_dir: str) -> None:
        """Record the raw input location so that a later session can re-register the raw tables."""
        fs = HadoopFileSystem(self.spark)
        previous_inputs = self.remembered_inputs()
        inputs = {"folder": fs.absolute(data_dir), "size": self.size}
        if not inputs.items() <= previous_inputs.items():
            version = previous_inputs.get("version", 0) + 1
            fs.create_json(
                f"{self.folder}/inputs/{version:08d}.json",
                inputs | {"version": version},
            )

    def remembered_inputs(self) -> dict[str, Any]:
        fs = HadoopFileSystem(self.spark)
        latest_path = fs.last_match(f"{self.folder}/inputs", "*.json")
        return fs.read_json(latest_path) if latest_path else {}

    def table(self, spec: TableSpec) -> Table:
        folder = f"{self.folder}/{spec.name(self.size)}"
        return Table(
            self.spark, folder, spec.key, spec.partition_by, spec.lookup_columns
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def publish(
        self,
        spec: TableSpec,
        df: DataFrame,
        batch: Batch | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Create or replace a table, on disk and in the catalog, and return the stored data."""
        table = self.table(spec)
        table.replace(enforce_schema(df, spec.columns), batch, metadata)
        table.declare(spec.name(self.size))
        logger.info("published %s", spec.name(self.size))
        return table.read()

    def publish_checked(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Publish a table and log its check results. Rows that fail a check are not removed."""
        published = self.publish(spec, df)
        report_checks(self.check([spec]))
        return published

    def check(self, specs: Iterable[TableSpec] = CHECKED_TABLES) -> DataFrame:
        """Validate the stored tables against their declared types and return one row per declared check."""
        results = (
            run_checks(
                enforce_schema(self.read(spec), spec.columns), spec.columns
            ).select(lit(spec.short_name).alias("table_name"), "*")
            for spec in specs
        )
        return reduce(DataFrame.unionByName, results)

    def published(self) -> dict[str, Table]:
        """Return the tables published so far, keyed by name."""
        tables = {spec.name(self.size): self.table(spec) for spec in ALL_TABLES}
        return {name: table for name, table in tables.items() if table.exists}

    def declare_all(self) -> None:
        """Register every published table in this session's catalog."""
        for name, table in self.published().items():
            table.declare(name)


def report_checks(results: DataFrame, must_pass: bool = False) -> None:
    """Log each row of ``Warehouse.check``. Failures are warnings, and raise ``ChecksFailedError`` if ``must_pass``."""
    checks = results.collect()
    for check in checks:
        logger.log(
            logging.INFO if check.passed else logging.WARNING,
            "%(table_name)s.%(column_name)s %(check_name)s: %(violations)d violations in %(row_count)d rows",
            check.asDict(),
        )
    failed_count = sum(not check.passed for check in checks)
    if failed_count and must_pass:
        raise ChecksFailedError(
            f"{failed_count} of {len(checks)} declared checks have violations"
        )
