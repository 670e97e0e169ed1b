"""Every field that occurs in pool dumps, to notice when the node changes their format."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import iso_instant, utc_date
from pooltrace.operators.envelopes import MAX_SNAPSHOT_STRING_CHARS, POOL_GROUPS

# Lines are long, so a Python worker gets few at a time; a longer line comes alone.
BATCH_BYTES = 16 << 20

# What the names below a value stand for.
_PLAIN, _NONCES, _SENDERS, _GROUPS = range(4)


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON")


def _object(text: str) -> dict | None:
    """Text that is exactly one JSON object, numbers of any length included; None for any other."""
    try:
        value = json.loads(text, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _json_type(value) -> str:
    if value is None:
        return "null"
    names = {dict: "object", list: "array", str: "string", bool: "boolean"}
    return names.get(type(value), "number")


def count_fields(envelope: dict) -> Counter:
    """Number of values by path and JSON type.

    Array elements are ``[]``; senders and nonces, whose names are data, are ``*``.
    """
    snapshot = envelope.get("snapshot")
    if isinstance(snapshot, str) and len(snapshot) <= MAX_SNAPSHOT_STRING_CHARS:
        pool = _object(snapshot)
        envelope = envelope if pool is None else {**envelope, "snapshot": pool}
    found = Counter()
    todo = [(value, name, _GROUPS if name == "snapshot" else _PLAIN) for name, value in envelope.items()]
    while todo:
        value, path, names = todo.pop()
        found[path, _json_type(value)] += 1
        if isinstance(value, list):
            todo += [(element, f"{path}[]", _PLAIN) for element in value]
        elif isinstance(value, dict):
            for name, member in value.items():
                if names in (_SENDERS, _NONCES):
                    todo.append((member, f"{path}.*", names - 1))
                else:
                    below = _SENDERS if names == _GROUPS and name in POOL_GROUPS else _PLAIN
                    todo.append((member, f"{path}.{name}", below))
    return found


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lines in batches:
        rows = []
        for line in lines["line"]:
            envelope = _object(line)
            if envelope is not None:
                time = envelope.get("timestamp")
                time = _text(time) if isinstance(time, str) else None
                rows += [(time, _text(path), kind, n) for (path, kind), n in count_fields(envelope).items()]
        yield pd.DataFrame(rows, columns=["timestamp", "path", "json_type", "n"])


def _text(value: str) -> str:
    """Text without halves of surrogate pairs, which JSON can name but UTF-8 cannot hold."""
    return value.encode("utf-8", "replace").decode()


def dump_field_drift(stripped_lines: DataFrame) -> DataFrame:
    """Each field's path and JSON types, with the number of values and the first and last day.

    Takes stripped dump lines; those that are no JSON object are left out.  Each
    line is reduced to one row per field where it is read, so only counts are
    shuffled.  Days are NULL for fields that no envelope with a readable time has.
    """
    stripped_lines.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    counted = stripped_lines.select("line").mapInPandas(_counted, "timestamp string, path string, json_type string, n long")
    day = utc_date(iso_instant(F.col("timestamp")))
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_values"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
