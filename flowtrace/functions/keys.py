"""Bank ids, account keys, and the join keys that match ledger rows to log entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    lit,
    raise_error,
    substr,
    substring_index,
    when,
    xxhash64,
)

from flowtrace.functions.money import format_amount
from flowtrace.functions.text import ColumnOrName, is_blank, parse_integer, trimmed
from flowtrace.schemas import PARTY_COLUMNS

# Sorts before every digit, so account keys sort by bank id as a string and then by account number.
_SEPARATOR = "/"
IDENTITY_HASHES = ("transaction_id", "identity_check")


def bank(bank_id: ColumnOrName, strict: bool = False) -> Column:
    """Normalise a bank id, for example ``007`` to ``7``.

    Blank ids become null. Non-integer ids also become null, or raise an error if ``strict`` is set.
    """
    normalised = parse_integer(bank_id).cast("string")
    if not strict:
        return normalised
    return coalesce(
        normalised,
        when(~is_blank(bank_id), raise_error(concat(lit("bad bank id: "), bank_id))),
    )


def account_key(bank_id: ColumnOrName, account_number: ColumnOrName) -> Column:
    """Build a sortable composite key from a normalised bank id and account number; null if either is null."""
    return concat(bank_id, lit(_SEPARATOR), account_number)


def raw_account_key(bank_id: ColumnOrName, account_number: ColumnOrName) -> Column:
    """Normalise a raw bank id and account number and build their account key."""
    return account_key(bank(bank_id), trimmed(account_number))


def extract_bank(key: ColumnOrName) -> Column:
    return substring_index(key, _SEPARATOR, 1)


def extract_account_number(key: ColumnOrName) -> Column:
    return substr(key, instr(key, _SEPARATOR) + 1)


def split_account_key(
    key: ColumnOrName, bank_alias: str = "bank_id", number_alias: str = "account_number"
) -> list[Column]:
    """Split an account key into bank id and account number output columns."""
    return [
        extract_bank(key).alias(bank_alias),
        extract_account_number(key).alias(number_alias),
    ]


def account_label(key: ColumnOrName) -> Column:
    """Format an account key for display as ``BANK:NUMBER``."""
    return concat(extract_bank(key), lit(":"), extract_account_number(key))


def payment_identity() -> Column:
    """Build the natural key shared by a payment and its log entries.

    Concatenates the raw timestamp, the normalised party columns and the amount paid. There are no
    separators and nulls are treated as empty, so bank 1 with account 23 collides with bank 12 with account 3.
    """
    return concat_ws("", "timestamp_text", *PARTY_COLUMNS, format_amount("amount_paid"))


def identity_hashes() -> dict[str, Column]:
    """Return two deterministic 64-bit hashes of ``payment_identity``.

    The first is published. Joins use both, since a single hash would have collisions at a trillion payments.
    """
    return dict(
        zip(
            IDENTITY_HASHES,
            (xxhash64(payment_identity()), xxhash64(lit(1), payment_identity())),
            strict=True,
        )
    )


def attack_id(size: str) -> Column:
    """Build a surrogate key from ``attack_n``, ``risk_type`` and the dataset size.

    ``attack_n`` only changes the low bits of its log's hash, so ids never collide within a log
    and ids from different logs are far apart.
    """
    return xxhash64(lit(size), "risk_type").bitwiseXOR(col("attack_n"))
