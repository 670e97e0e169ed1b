"""File-name and path derived columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE = "unknown_date"
DEFAULT_TRACE_YEAR = 2025


def base_name(path: Column) -> Column:
    """Text after the last ``/``, kept exactly (no URL decoding)."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def node_of_path(path: Column) -> Column:
    """The first folder named ``node`` and digits, as ``node07``; NULL if there is none."""
    return F.nullif(F.regexp_extract(path, "(?:^|/)(node[0-9]+)/", 1), F.lit(""))


def _drop_extension(name: Column) -> Column:
    # Like a path-splitting extension rule: a leading dot does not start an
    # extension, and the extension is the last dot and what follows it.
    return F.regexp_replace(name, r"(?<=[^.])\.[^.]*\z", "")


def _has_extension(name: Column) -> Column:
    return name.rlike(r"[^.]\.[^.]*\z")


def date_from_file_name(path: Column) -> Column:
    """Partition date of a dump file from its name, or ``unknown_date``.

    Every ``.gz`` is removed, then the last extension, and one more if what
    remains still has one.  The rest must be a real calendar date written
    year-month-day with hyphens (four-digit year, one- or two-digit month and
    day); it is returned as written.
    """
    name = F.replace(base_name(path), F.lit(".gz"), F.lit(""))
    once = _drop_extension(name)
    stem = F.when(_has_extension(once), _drop_extension(once)).otherwise(once)
    shaped = stem.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    valid = shaped & F.try_to_date(stem, "y-M-d").isNotNull()
    return F.when(valid, stem).otherwise(F.lit(UNKNOWN_DATE))


def year_from_path(path: Column, default_year: int = DEFAULT_TRACE_YEAR) -> Column:
    """Year of the first ``dddd-dd-dd`` anywhere in the full path, else the default."""
    found = F.regexp_extract(path, r"([0-9]{4})-[0-9]{2}-[0-9]{2}", 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit(str(default_year)))
