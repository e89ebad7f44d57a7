"""Date and time expressions. Ledger timestamps are in UTC with minute precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, timestamp_seconds, to_date, trunc, unix_seconds

from flowtrace.functions.text import ColumnOrName, as_column


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(timestamp), "week")


def to_epoch_minute(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to minutes since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 60)


def from_epoch_minute(epoch_minute: ColumnOrName) -> Column:
    return timestamp_seconds(as_column(epoch_minute) * 60)


def period_index(timestamp: ColumnOrName, period_minutes: int) -> Column:
    """Return the index of the tumbling window of ``period_minutes`` minutes that contains the timestamp."""
    return floor(to_epoch_minute(timestamp) / period_minutes)
