"""Jobs that run the corpus operators on the ``documents`` table in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from flowtrace.llm.cross_entropy import score_documents
from flowtrace.llm.frames import WHITE_SPACE, sanitised_text
from flowtrace.llm.near_duplicates import near_duplicate_classes
from flowtrace.llm.packing import pack_documents
from flowtrace.llm.piece_lattice import PieceModel
from flowtrace.llm.piece_sampling import decode_pieces, sample_pieces
from flowtrace.llm.pseudonyms import pseudonymise
from flowtrace.llm.quality import judge_documents
from flowtrace.llm.repeated_passages import remove_repeated_passages
from flowtrace.llm.secret_scan import PATTERNS, find_secrets, train_tagger
from flowtrace.llm.tokenizing import Vocabulary, tokenizer_file
from flowtrace.operators.joins import prefilter_by_key_hash
from flowtrace.session import configure

logger = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.flowtrace.pseudonyms.secret"
TRIAL_KEY = "public key for trial runs"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/documents.parquet")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by pattern and tagger, a hash of the pattern spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    return find_secrets(docs, train_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(_format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*PATTERNS)))
        .cast("long")
        .alias("n_tagged"),
    )


def quality_likeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those with ``quality = 1`` in ``labels`` as the target."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    target_ids = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .filter("quality = 1")
        .select("doc_id")
    )
    return score_documents(
        docs,
        prefilter_by_key_hash(
            docs, target_ids.to(docs.select("doc_id").schema), ["doc_id"]
        ),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id and size of each document's near-duplicate cluster."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4096-token training sequences and a checksum of its token ids."""
    vocabulary = Vocabulary.read(tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    pieces = pack_documents(
        read_documents(spark, data_dir), vocabulary, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words passage deduplication removes from each document, and a hash of the remaining words."""
    normalised_text = trim(regexp_replace(sanitised_text(), WHITE_SPACE, " "))
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logger.warning(
            "%s is not set; anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return pseudonymise(read_documents(spark, data_dir), key.encode()).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        _format_spans(col("pseudonyms")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with its document-level and host-level filter results."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = [
        "base_failed",
        "kept",
        "rules_failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return judge_documents(read_documents(spark, data_dir)).select(
        "doc_id", *metric_columns, *result_columns
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation for each document and report whether it decodes back to the text."""
    model = PieceModel.read(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return sample_pieces(read_documents(spark, data_dir), model).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        (decode_pieces("piece_ids", model) == sanitised_text()).alias("round_trip"),
    )
