"""Instant parsing and UTC arithmetic that do not depend on the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"


def iso_instant(text: Column) -> Column:
    """ISO-8601 date and time as a timestamp, UTC if it has no offset; NULL when unreadable.

    Spark alone would take a bare time for one of today, and read text without
    an offset in the session's zone.
    """
    return (
        F.when(text.rlike(_DATE_TIME + "(Z|[+-][0-9]{2}:?[0-9]{2})$"), text.try_cast("timestamp"))
        .when(text.rlike(_DATE_TIME + "$"), F.concat(text, F.lit("+00:00")).try_cast("timestamp"))
        .when(
            text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
            F.concat(text, F.lit("T00:00:00+00:00")).try_cast("timestamp"),
        )
    )


def label_instant(label: Column) -> Column:
    """A ``YYYY-MM-DDTHH:MM:SS+HH:MM`` memory-log label read with its own offset."""
    return label.try_cast("timestamp")


def minute_label_instant(label: Column) -> Column:
    """A ``YYYY-MM-DD HH:MM`` minute label read as UTC; NULL for impossible dates."""
    return F.concat(label, F.lit(":00+00:00")).try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def truncate_utc(ts: Column, seconds: int) -> Column:
    """Instant truncated to a whole number of seconds since the epoch (UTC grid)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_text(ts: Column, micros: bool = False) -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``, whatever the session zone.

    Put together from the time since the epoch, as any formatting of a
    timestamp would go through the session's zone and its clock changes.
    """
    in_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    seconds = F.floor(in_day / MICROS_PER_SECOND).cast("int")
    parts = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60]
    clock = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])
    fraction = F.lpad((in_day % MICROS_PER_SECOND).cast("string"), 6, "0")
    rest = [F.lit("."), fraction] if micros else []
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock, *rest, F.lit("+00:00"))
