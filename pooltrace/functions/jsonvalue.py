"""Strict JSON handling on top of Spark's VARIANT type.

Spark's JSON parsers stop after the first value and ignore whatever follows.
The text is therefore parsed as the first element of an array with a known
last element: any trailing text is then a syntax error or moves that element.
One parse both validates and decodes.  The parsed value is navigated by path
afterwards, which touches only the bytes it needs.

A VARIANT holds 128 MiB at most and its strings 20 million characters.
``large_json_object`` reads longer texts member by member instead.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts up to this length surely fit into a VARIANT.
MAX_VARIANT_CHARS = 15_000_000

SPLIT_NAME = "\0"

_END = "__end_of_text__"
_STRICT = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A struct cast succeeds only for JSON objects and ignores members it does not
# name, which makes it a cheap object test even for very large objects.
_OBJECT_PROBE = "struct<`__object_probe__`:variant>"


def is_json_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.try_variant_get(v, "$", _OBJECT_PROBE).isNotNull()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed only once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def strict_json_object(text: Column) -> Column:
    """Parse text that must be exactly one JSON object.

    Returns the object as a VARIANT, or NULL when the text is not valid JSON,
    is not an object, or carries anything after the object (including a
    second value).  Single-quoted text is rejected; a repeated member keeps
    its last value when ``spark.sql.variant.allowDuplicateKeys`` is set.
    """

    def checked(parsed: Column) -> Column:
        first = F.try_variant_get(parsed, "$[0]", "variant")
        ends = F.try_variant_get(parsed, "$[1]", "string") == _END
        alone = F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(ends & alone & is_json_object(first), first)

    return once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), checked)


def large_json_object(text: Column, members: str) -> Column:
    """Named members of text that must be exactly one JSON object, of any length.

    ``members`` is the DDL of a struct; a member declared as string holds the
    JSON text of an object or array.  NULL when the text is anything else.
    """
    schema = f"array<struct<{members}, `{_END}`: boolean>>"
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))

    def checked(parsed: Column) -> Column:
        ends = (F.size(parsed) == 2) & parsed[1][_END]
        return F.when(ends & parsed[0][_END].isNull(), parsed[0])

    return once(F.from_json(wrapped, schema, _STRICT), checked)


def large_json_kind(text: Column, member: str) -> Column:
    """Name the JSON type of a member of a JSON object of any length, as ``json_kind`` does.

    Reading a long string as another type repeats it in an error message, so
    that is only tried where some member may have that type.
    """

    def read_as(type_: str) -> Column:
        return F.from_json(text, f"`{member}` {type_}", _STRICT)[member]

    def may_hold(start: str) -> Column:
        return text.rlike(rf'[^\\]"\s*:\s*\{start}')

    def of_rest(value: Column) -> Column:
        names = F.map_keys(F.from_json(text, "map<string,string>", _STRICT))
        return (
            F.when(value.isNull(), F.when(F.array_contains(names, member), "null").otherwise("absent"))
            # Of what is left, only a string can be too long for a VARIANT.
            .when(F.char_length(value) > MAX_VARIANT_CHARS, "string")
            .otherwise(once(read_as("variant"), lambda v: F.when(v.isNull(), "string").otherwise(json_kind(v))))
        )

    return (
        F.when(may_hold("{") & read_as(_OBJECT_PROBE).isNotNull(), "object")
        .when(may_hold("[") & read_as("array<variant>").isNotNull(), "other")
        .otherwise(once(read_as("string"), of_rest))
    )


def large_json_members(text: Column) -> Column:
    """Members of a JSON object of any length as VARIANTs by name; NULL for other values.

    A member too long for a VARIANT is split: each of its own members stands
    alone in an object, named by both names with `SPLIT_NAME` between them.
    Beside such a member, a string that holds an object counts as one.
    """

    def parts(entry: Column) -> Column:
        def alone(own: Column) -> Column:
            name = F.concat(entry["key"], F.lit(SPLIT_NAME), own["key"])
            return F.struct(name.alias("key"), F.to_variant_object(F.create_map(own["key"], own["value"])).alias("value"))

        short = F.struct(entry["key"].alias("key"), F.try_parse_json(entry["value"]).alias("value"))
        members = F.map_entries(F.from_json(entry["value"], "map<string,variant>", _STRICT))
        return F.when(F.char_length(entry["value"]) <= MAX_VARIANT_CHARS, F.array(short)).otherwise(
            F.coalesce(F.transform(members, alone), F.array())
        )

    by_text = F.map_entries(F.from_json(text, "map<string,string>", _STRICT))
    split = F.map_from_entries(F.flatten(F.transform(by_text, parts)))
    return F.coalesce(F.from_json(text, "map<string,variant>", _STRICT), split)


def whole_name(name: Column) -> Column:
    """The name of a member that ``large_json_members`` may have split."""
    return F.substring_index(name, SPLIT_NAME, 1)


def variant_field(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with a JSON path; NULL when absent or of another type."""
    return F.try_variant_get(v, path, type_)


def json_kind(v: Column) -> Column:
    """Name the JSON type of an optional member: object, string, null, absent or other."""
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(is_json_object(v), F.lit("object"))
        .when(F.schema_of_variant(v) == F.lit("STRING"), F.lit("string"))
        .otherwise(F.lit("other"))
    )


def coerce_count(v: Column) -> Column:
    """Integer or 0, as a pool count is read.

    JSON integers stay as they are, other numbers are truncated toward zero,
    true/false are 1/0 and a string holding a decimal integer is that integer.
    Missing, null, other strings (``"0x10"``, ``"3.9"``) and other types give 0.
    """
    return F.coalesce(F.try_variant_get(v, "$", "bigint"), F.lit(0).cast("bigint"))
