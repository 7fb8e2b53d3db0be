"""Calendar arithmetic in UTC, independent of the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` from the Unix epoch to ``timestamp``, rounded down."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, duration: timedelta) -> Column:
    return timestamp_micros(index * to_micros(duration))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC calendar month containing ``timestamp``."""
    return trunc(date_from_unix_date(period_index(timestamp, DAY).cast("int")), "month")
