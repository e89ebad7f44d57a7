"""Token counts by source, language and tokenizer version, maintained incrementally with signed deltas.

Totals are additive, so a corpus change is applied by adding the new counts and subtracting the old
ones. Only changed documents are tokenized, and batches may arrive in any order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from flowtrace.llm.frames import prepare_for_udfs, sanitised_text
from flowtrace.llm.tokenizing import Vocabulary, get_encoder
from flowtrace.sources.tables import Table

GROUP_KEY = ("source", "lang", "tokenizer_version")
TOTAL_COLUMNS = ("n_documents", "n_tokens", "n_bytes")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``tokenizer_version``, and ``n_tokens`` and ``n_bytes`` for the full text (0 if null or empty)."""
    broadcast_vocabulary = prepare_for_udfs(docs).sparkSession.sparkContext.broadcast(
        vocabulary
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder(broadcast_vocabulary.value).count(texts))

    return docs.withColumns(
        {
            "tokenizer_version": lit(vocabulary.version),
            "n_tokens": arrow_udf(count_batch, "long")(sanitised_text()),
            "n_bytes": octet_length(sanitised_text()).cast("long"),
        }
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents. ``counts`` must have the columns from ``count_tokens``."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents. ``counts`` must hold their last recorded counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose counts, source or language changed."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = (lit(1), coalesce("n_tokens", lit(0)), coalesce("n_bytes", lit(0)))
    deltas = (
        (sign * metric.cast("long")).alias(name)
        for name, metric in zip(TOTAL_COLUMNS, metrics, strict=True)
    )
    return counts.select(*(col(name).cast("string") for name in GROUP_KEY), *deltas)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GROUP_KEY).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


class TokenTotals:
    """A table of token totals stored in ``folder``.

    A null source or language forms its own group, null counts are treated as 0, and rows are not
    deduplicated. A group is omitted once all its documents are deleted. A delete that arrives out of
    order shows as a negative total until the matching insert arrives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def apply(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a possibly empty batch idempotently. Return False if ``batch_id`` was already applied.

        The new totals and the batch id are committed atomically, so it is safe to retry a batch that
        failed or whose outcome is unknown. Only the totals affected by the batch are written.
        """
        table, batch_key = self._table(), (batch_id, 0)
        if table.has_applied(batch_key):
            return False
        table.merge(_sum_deltas(deltas), _sum_deltas, batch_key)
        return True

    def read(self) -> DataFrame:
        table = self._table()
        if not table.exists:
            columns = [f"{name} string" for name in GROUP_KEY] + [
                f"{name} long" for name in TOTAL_COLUMNS
            ]
            return self.spark.createDataFrame([], ", ".join(columns))
        return table.read().filter(
            " OR ".join(f"{name} != 0" for name in TOTAL_COLUMNS)
        )

    def compact(self) -> None:
        """Compact the batch files to speed up reads. Applied batch ids are preserved."""
        self._table().compact()

    def _table(self) -> Table:
        return Table(self.spark, self.folder, GROUP_KEY)
