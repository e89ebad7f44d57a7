"""Raw landing zone that stores each selected file exactly as it was first delivered.

A landed file is a folder of text part files ordered by name, which allows parallel reads and writes,
plus a receipt recording its source and size. The zone can be used as the input folder for a refresh.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, when

from flowtrace.session import resolve_output_folder
from flowtrace.sources.csv_files import RECEIPT_FILE, is_landed
from flowtrace.sources.deliveries import (
    DEFAULT_KEYWORD,
    LANDED,
    NOT_CHOSEN,
    SKIPPED,
    Delivery,
    list_landed_files,
    filter_lines_by_files,
    read_deliveries,
    read_delivery_lines,
    with_outcome,
)
from flowtrace.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)

FAILED = "failed"
_RECEIPT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "delivery_id": pa.int64(),
        "line_count": pa.int64(),
        "char_count": pa.int64(),
    }
)
_MAX_CONCURRENT_FILES = 8


class RawZone:
    """Landing zone for raw files under a single root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._files = HadoopFileSystem(spark)

    def path(self, file_name: str) -> str:
        """Return a file's landing path. File names are untrusted, so they are escaped to prevent path traversal."""
        escaped = quote(file_name, safe="")
        if escaped.startswith((".", "_")):
            escaped = f"%{ord(escaped[0]):X}{escaped[1:]}"
        return f"{self.folder}/{escaped}"

    def holds(self, file_name: str) -> bool:
        return is_landed(self.spark, self.path(file_name))

    def land(self, files: Sequence[Delivery], lines: DataFrame) -> list[Delivery]:
        """Land the files whose names are not in the zone yet, and return the ones that were added.

        Each file is written to a staging path and then renamed, so partial writes are never visible.
        Failures are logged and retried on the next run.
        """
        missing = [file for file in files if not self.holds(file.file_name)]
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            outcomes = pool.map(lambda file: self._try_to_land(file, lines), missing)
            return [
                file for file, landed in zip(missing, outcomes, strict=True) if landed
            ]

    def receipts(self, files: Sequence[Delivery]) -> DataFrame:
        """Return the stored receipts for these file names: ``delivery_id``, ``line_count`` and ``char_count``."""
        landed_paths = (
            self.path(file.file_name) for file in files if self.holds(file.file_name)
        )
        receipts = [
            self._files.read_json(f"{path}/{RECEIPT_FILE}") for path in landed_paths
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(receipts, _RECEIPT_SCHEMA)
        )

    def _try_to_land(self, file: Delivery, lines: DataFrame) -> bool:
        staging_path = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        observation = Observation()
        metrics = count("*").alias("line_count"), F.sum(length("line_text")).alias(
            "char_count"
        )
        try:
            text = (
                filter_lines_by_files(lines, [file])
                .orderBy("line_no")
                .select("line_text")
            )
            text.observe(observation, *metrics).write.text(staging_path)
            sizes = {
                name: observation.get.get(name) or 0
                for name in ("line_count", "char_count")
            }
            self._files.create_json(
                f"{staging_path}/{RECEIPT_FILE}", vars(file) | sizes
            )
            self._files.move(staging_path, self.path(file.file_name))
        except (OSError, Py4JJavaError, PySparkException):
            logger.exception(
                "could not land %s (delivery %d)", file.file_name, file.delivery_id
            )
            return False
        return True


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Land delivered files whose names contain the keyword, once per name, and return each delivery's outcome.

    ``outcome`` is 'landed', 'skipped' (duplicate file name), 'not_chosen' or 'failed'. A rerun
    adds only missing files and never overwrites a landed file.
    """
    deliveries = read_deliveries(spark, data_dir)
    selected_files = list_landed_files(deliveries, keyword)
    zone = RawZone(spark, resolve_output_folder(spark, out_dir))
    zone.land(selected_files, read_delivery_lines(spark, data_dir))

    matches_receipt = col("held_id") == col("delivery_id")
    outcome = (
        when(col("outcome") == NOT_CHOSEN, NOT_CHOSEN)
        .when(matches_receipt, LANDED)
        .when((col("outcome") == LANDED) & isnull("held_id"), FAILED)
        .otherwise(SKIPPED)
    )
    return (
        with_outcome(deliveries, keyword)
        .join(
            zone.receipts(selected_files).withColumnRenamed("delivery_id", "held_id"),
            "file_name",
            "left",
        )
        .select(
            "delivery_id",
            "file_name",
            outcome.alias("outcome"),
            *(
                when(matches_receipt, col(name)).otherwise(0).alias(name)
                for name in ("line_count", "char_count")
            ),
        )
    )
