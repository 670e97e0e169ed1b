"""Column expressions shared by the flows.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
Spark's native functions, so they stay inside whole-stage code generation and
never start a Python worker.
"""

from pooltrace.functions.hexcodec import decode_hex_int, decode_hex_long
from pooltrace.functions.jsonvalue import (
    MAX_VARIANT_CHARS,
    coerce_count,
    is_json_object,
    json_kind,
    large_json_kind,
    large_json_members,
    large_json_object,
    once,
    strict_json_object,
    variant_field,
    whole_name,
)
from pooltrace.functions.paths import base_name, date_from_file_name, node_of_path, year_from_path
from pooltrace.functions.text import drop_replacement_chars, strip_long_text, strip_white_space
from pooltrace.functions.timestamps import (
    iso_instant,
    label_instant,
    minute_label_instant,
    truncate_utc,
    utc_date,
    utc_text,
)

__all__ = [
    "base_name",
    "coerce_count",
    "date_from_file_name",
    "decode_hex_int",
    "decode_hex_long",
    "drop_replacement_chars",
    "is_json_object",
    "iso_instant",
    "MAX_VARIANT_CHARS",
    "json_kind",
    "large_json_kind",
    "large_json_members",
    "large_json_object",
    "node_of_path",
    "once",
    "label_instant",
    "minute_label_instant",
    "strict_json_object",
    "strip_long_text",
    "strip_white_space",
    "truncate_utc",
    "utc_date",
    "utc_text",
    "variant_field",
    "whole_name",
    "year_from_path",
]
