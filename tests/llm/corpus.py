"""Helpers for building small synthetic text corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowtrace.crosscheck import load_job_sql

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi ren tu sa vé dor ni pel ön ga the ing ba zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\twords \n",
    "a\x00b a\x00c \x1c no break wide space next\u0085line   end   x",
    "東京は晴れ 🙂🙂 é ́a ΟΔΥΣΣΕΥΣ İ ▁marked ▁ it's 'tis <|endoftext|> <s> a.b,c ...",
    "x" * 3000,
    "again " * 90,
    "same line\nsame line\n\n\nsame line\r\nother",
]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(
        word + ".\n"[: 2 * (i % 17 == 16)]
        for i, word in enumerate(random_words(count, seed))
    )


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str
) -> list[str]:
    positions = set(positions)
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text, lang, source) tuples."""
    rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return spark.createDataFrame(
        make_documents_table(
            (doc_id, text, "en", "site") for doc_id, text in enumerate(texts)
        )
    )


def make_edge_case_documents() -> pa.Table:
    """Build edge cases: unusual and very long texts, nulls in every column, duplicate rows and duplicate ids."""
    rows = [
        (doc_id, text, "en", "odd.example")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (
            20 + seed,
            prose(60 + seed, seed),
            "de",
            f"https://www.Host{seed % 3}.example/a",
        )
        for seed in range(12)
    ]
    rows += 3 * [(40, prose(80, 40), "fr", "host0.example")]
    rows += [
        (41, prose(60_000, 41), "en", "host1.example"),
        (42, prose(70, 42), None, None),
        (42, prose(70, 43), "en", ""),
        (None, prose(70, 44), "en", "host2.example"),
        (None, prose(50, 45) + " " + prose(40, 44), "en", "host2.example"),
        (None, None, None, None),
        (-(2**63), prose(70, 46), "en", "host0.example"),
        (2**63 - 1, prose(70, 46).upper(), "en", "host1.example"),
    ]
    return make_documents_table(rows)


def write_documents(data_dir: Path, table: pa.Table) -> str:
    pq.write_table(table, data_dir / "documents.parquet", row_group_size=8)
    return str(data_dir)


def run_reference_sql(job, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(load_job_sql(job)).to_arrow_table()


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.orderBy("doc_id").select(column).collect()]
