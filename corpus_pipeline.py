"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last preserves its input columns. Run the full pipeline with::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from flowtrace.llm.near_duplicates import drop_near_duplicates
from flowtrace.llm.packing import pack_documents
from flowtrace.llm.quality import judge_documents
from flowtrace.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_documents
from flowtrace.llm.repeated_passages import remove_repeated_passages
from flowtrace.llm.secret_scan import redact_secrets, train_tagger
from flowtrace.llm.tokenizing import Vocabulary, tokenizer_file
from flowtrace.session import build_session, new_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, come from a rejected host, or have null or empty text."""
    return _apply_operator(docs, lambda df: judge_documents(df).filter("kept"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that lose all their words. Null and empty texts pass through."""
    return _apply_operator(
        docs,
        lambda df: remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped."""
    return _apply_operator(docs, lambda df: redact_secrets(df, train_tagger(df)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens. Return each piece with its token ids and position."""
    pieces = pack_documents(
        docs, Vocabulary.read(tokenizer_file(PACKING_TOKENIZER)), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate results to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        stage_dir = new_scratch_folder(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return STAGES[-1][1](spark, docs, sf_dir)


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return its rows with the input columns and the updated ``text``.

    ``n_chars`` is recomputed unless the text is null. The other columns are packed into a struct
    so that operator output columns with the same names cannot overwrite them.
    """
    passthrough = col("rest")
    result = operator(
        docs.select(
            "doc_id", "source", "text", struct("*").dropFields("text").alias("rest")
        )
    )
    columns = {name: passthrough[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = coalesce(length("text"), passthrough["n_chars"]).cast(
            docs.schema["n_chars"].dataType
        )
    return result.select(*(column.alias(name) for name, column in columns.items()))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
