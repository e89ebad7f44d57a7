"""Explicit schemas for all raw inputs. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The data comes in two groups, with a higher (HI) and a lower (LI) laundering rate.
GROUPS = ("HI", "LI")
DEFAULT_SIZE = "small"

TEXT = StringType()
AMOUNT = DoubleType()
INTEGER = LongType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LEDGER_COLUMNS = {
    "timestamp_text": TEXT,
    "from_bank": TEXT,
    "account": TEXT,
    "to_bank": TEXT,
    "account_4": TEXT,
    "amount_received": AMOUNT,
    "receiving_currency": TEXT,
    "amount_paid": AMOUNT,
    "payment_currency": TEXT,
    "payment_format": TEXT,
    "is_laundering": INTEGER,
}

LEDGER = _build_schema(**_LEDGER_COLUMNS)
MASTER = _build_schema(
    bank_name=TEXT, bank_id=TEXT, account_number=TEXT, entity_id=TEXT, entity_name=TEXT
)
LOG_LINES = _build_schema(line_no=INTEGER, line_text=TEXT)
FLAT_LOG = _build_schema(
    **_LEDGER_COLUMNS, attack_n=INTEGER, pattern_name=TEXT, attack_details=TEXT
)
FEED = _build_schema(
    message_id=INTEGER, arrived_at=TIME, risk_type=TEXT, **_LEDGER_COLUMNS
)
DELIVERIES = _build_schema(delivery_id=INTEGER, file_name=TEXT, delivered_at=TIME)
DELIVERY_LINES = _build_schema(delivery_id=INTEGER, line_no=INTEGER, line_text=TEXT)
CASE_LEADS = _build_schema(
    case_id=INTEGER, bank_id=TEXT, account_number=TEXT, follow_from=TIME
)
TYPOLOGY_NOTES = _build_schema(
    edit_id=INTEGER, pattern_name=TEXT, pattern_description=TEXT, edited_at=TIME
)

# Bank and account number columns for the sender and the receiver.
PARTY_COLUMNS = ("from_bank", "account", "to_bank", "account_4")
# Deduplication key: ledger rows with the same raw values in these columns are duplicates of one payment.
RAW_KEY = ("timestamp_text", *PARTY_COLUMNS, "amount_paid")
# Deduplication keeps the first row when ordered by these columns (ascending, nulls last).
DEDUP_ORDER = (
    "risk_type",
    "amount_received",
    "receiving_currency",
    "payment_currency",
    "payment_format",
    "is_laundering",
)
# All ledger columns except the timestamp.
PAYMENT_COLUMNS = tuple(LEDGER.names[1:])
BANK_COLUMNS = ("from_bank", "to_bank", "bank_id")
