"""Pool dump lines -> envelopes -> pool groups -> transaction objects.

A dump line is one JSON envelope ``{timestamp, pending_count, queued_count,
snapshot}`` or ``{timestamp, error}``.  The snapshot nests status -> sender ->
nonce -> transaction and may arrive as an object or as a JSON string holding
one.  Each line is parsed once into a VARIANT; everything after that is path
navigation and ``explode`` within the row, so the whole chain runs without a
shuffle and one task handles each input split.  Lines too long for a VARIANT
are read level by level and give the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import (
    MAX_VARIANT_CHARS,
    coerce_count,
    date_from_file_name,
    is_json_object,
    json_kind,
    large_json_kind,
    large_json_members,
    large_json_object,
    once,
    strict_json_object,
    strip_long_text,
    variant_field,
    whole_name,
)
from pooltrace.schemas import PROVENANCE_FIELDS, SHREDDED_TX

POOL_GROUPS = ("pending", "queued")

# String-encoded snapshots longer than this many characters are not parsed.
MAX_SNAPSHOT_STRING_CHARS = 209_715_200

# Dump lines longer than this many characters are reported (and still processed).
LARGE_LINE_CHARS = 52_428_800

_MEMBER_MAP = "map<string,variant>"
_GROUP_TEXTS = ", ".join(f"{g}: string" for g in POOL_GROUPS)


def read_dump_lines(lines: DataFrame) -> DataFrame:
    """Strip white space around each dump line and drop blank lines.

    ``lines`` has ``file_path``, ``line_no`` and ``line``; inner text, case and
    Unicode are kept.  Very long lines are kept too.
    """
    stripped = strip_long_text(F.col("line"))
    return lines.select("file_path", "line_no", stripped.alias("line")).filter(
        F.length("line") > 0
    )


def flag_oversized(stripped_lines: DataFrame, limit: int = LARGE_LINE_CHARS) -> DataFrame:
    """Stripped lines longer than ``limit`` characters, with their length."""
    n_chars = F.char_length("line").cast("bigint")
    return stripped_lines.select("file_path", "line_no", n_chars.alias("n_chars")).filter(
        F.col("n_chars") > limit
    )


def _envelope(timestamp, pending, queued, error, kind, snapshot, large) -> Column:
    """Columns of one envelope; its pool is in ``snapshot`` or, from a long line, in the texts of ``large``."""
    return F.struct(
        variant_field(timestamp, "$", "string").alias("timestamp"),
        coerce_count(pending).alias("pending_count"),
        coerce_count(queued).alias("queued_count"),
        variant_field(error, "$", "string").alias("error"),
        kind.alias("snapshot_kind"),
        snapshot.alias("snapshot"),
        large.alias("large_snapshot"),
    )


_HEAD = ("timestamp", "pending_count", "queued_count", "error")


def _from_variant(line: Column) -> Column:
    def envelope(e: Column) -> Column:
        snapshot = variant_field(e, "$.snapshot")
        head = [variant_field(e, f"$.{name}") for name in _HEAD]
        columns = _envelope(*head, json_kind(snapshot), snapshot, F.lit(None).cast(f"struct<{_GROUP_TEXTS}>"))
        return F.when(e.isNotNull(), columns)

    return once(strict_json_object(line), envelope)


def _group_texts(line: Column, kind: Column) -> Column:
    """Texts of the pool groups in a long line; other members of its snapshot are never held."""

    def groups(pool: Column) -> Column:
        return F.when(pool.isNotNull(), F.struct(*[pool[g].alias(g) for g in POOL_GROUPS]))

    def of_string(text: Column) -> Column:
        usable = F.char_length(text) <= MAX_SNAPSHOT_STRING_CHARS
        return F.when(usable, once(large_json_object(text, _GROUP_TEXTS), groups))

    as_object = large_json_object(line, f"snapshot: struct<{_GROUP_TEXTS}>")["snapshot"]
    as_string = once(large_json_object(line, "snapshot: string")["snapshot"], of_string)
    return F.when(kind == "object", as_object).when(kind == "string", as_string)


def _from_long_text(line: Column) -> Column:
    """The same columns of a line too long for a VARIANT, with its pool groups as texts."""

    def envelope(e: Column) -> Column:
        def columns(kind: Column) -> Column:
            return _envelope(*[e[name] for name in _HEAD], kind, F.lit(None).cast("variant"), _group_texts(line, kind))

        return F.when(e.isNotNull(), once(large_json_kind(line, "snapshot"), columns))

    return once(large_json_object(line, ", ".join(f"{name}: variant" for name in _HEAD)), envelope)


def parsed_envelopes(stripped_lines: DataFrame, observation=None) -> DataFrame:
    """Envelopes of the lines that are exactly one JSON object.

    Columns: ``file_path, line_no, timestamp, pending_count, queued_count,
    error, snapshot_kind`` and the snapshot itself, as VARIANT ``snapshot`` or,
    from very long lines, as the texts of its groups in ``large_snapshot``.  With an
    ``Observation``, the number of non-blank lines skipped (``skipped``) and
    kept (``envelopes``) is gathered while the data flows, at no extra pass.
    """
    line = F.col("line")
    envelope = F.when(F.char_length(line) <= MAX_VARIANT_CHARS, _from_variant(line)).otherwise(
        _from_long_text(line)
    )
    # A generated column keeps the filter below from being evaluated by parsing again.
    env = stripped_lines.select("file_path", "line_no", F.explode(F.array(envelope)).alias("envelope"))
    if observation is not None:
        env = env.observe(
            observation,
            F.count_if(F.col("envelope").isNull()).alias("skipped"),
            F.count_if(F.col("envelope").isNotNull()).alias("envelopes"),
        )
    return env.filter(F.col("envelope").isNotNull()).select("file_path", "line_no", "envelope.*")


def parse_envelopes(stripped_lines: DataFrame) -> DataFrame:
    """One row per kept line: time text, coerced counts, error and snapshot kind."""
    return parsed_envelopes(stripped_lines).drop("snapshot", "large_snapshot")


def snapshot_summaries(envelopes: DataFrame) -> DataFrame:
    """One summary per envelope, failed polls and unusable pools included."""
    return envelopes.select(
        F.col("timestamp").alias("snapshot_timestamp"),
        "pending_count",
        "queued_count",
        F.col("file_path").alias("original_source_file"),
    )


def _groups(pool: Column) -> Column:
    """Senders of each pool group by name; a group that is no object is NULL."""
    members = [variant_field(pool, f"$.{g}", _MEMBER_MAP).alias(g) for g in POOL_GROUPS]
    return F.when(pool.isNotNull(), F.struct(*members))


def _large_groups(texts: Column) -> Column:
    """The same, from the texts of groups of any length."""
    return F.struct(*[large_json_members(texts[g]).alias(g) for g in POOL_GROUPS])


def with_pool(envelopes: DataFrame) -> DataFrame:
    """Add ``pool``: the senders of its pending and queued group, or NULL if it is unusable."""
    kind, snapshot, texts = F.col("snapshot_kind"), F.col("snapshot"), F.col("large_snapshot")
    as_text = variant_field(snapshot, "$", "string")
    pool = (
        F.when(texts.isNotNull(), _large_groups(texts))
        .when(kind == "object", _groups(snapshot))
        .when(kind == "string", once(strict_json_object(as_text), _groups))
    )
    kept = [c for c in envelopes.columns if c not in ("snapshot", "large_snapshot")]
    return envelopes.select(*kept, F.explode(F.array(pool)).alias("pool"))


def normalize_snapshot(envelopes: DataFrame) -> DataFrame:
    """Flag usable pools and count their object-valued ``pending``/``queued`` groups."""
    groups = sum(F.col("pool")[g].isNotNull().cast("int") for g in POOL_GROUPS)
    return with_pool(envelopes).select(
        "file_path",
        "line_no",
        F.col("pool").isNotNull().alias("pool_ok"),
        F.coalesce(groups, F.lit(0)).alias("n_groups"),
    )


def _group_entries() -> Column:
    """Array of (pool_status, group) for the object-valued groups, pending first."""
    entries = [F.struct(F.lit(g).alias("pool_status"), F.col("pool")[g].alias("group")) for g in POOL_GROUPS]
    return F.filter(F.array(*entries), lambda x: x["group"].isNotNull())


def union_pool_groups(envelopes: DataFrame) -> DataFrame:
    """One row per usable envelope and object-valued group, with the member count."""
    groups = with_pool(envelopes).select("file_path", "line_no", F.inline(_group_entries()))
    n_senders = F.size(F.array_distinct(F.transform(F.map_keys("group"), whole_name))).cast("bigint")
    return groups.select("file_path", "line_no", "pool_status", n_senders.alias("n_senders"))


def flatten_pool(envelopes: DataFrame) -> DataFrame:
    """One row per transaction object: group, sender key, nonce key and the object.

    Non-object values at the sender or nonce level are skipped while their
    siblings survive.  Columns: ``file_path, line_no, timestamp, pool_status,
    sender_key, nonce_key, tx`` (VARIANT).
    """
    pooled = with_pool(envelopes)
    groups = pooled.select("file_path", "line_no", "timestamp", F.inline(_group_entries()))
    senders = groups.select(
        "file_path",
        "line_no",
        "timestamp",
        "pool_status",
        F.explode("group").alias("sender_key", "sender"),
    )
    txs = senders.select(
        "file_path",
        "line_no",
        "timestamp",
        "pool_status",
        whole_name(F.col("sender_key")).alias("sender_key"),
        F.explode(variant_field(F.col("sender"), "$", _MEMBER_MAP)).alias("nonce_key", "tx"),
    )
    return txs.filter(is_json_object(F.col("tx")))


def _text_member(tx: Column, name: str) -> Column:
    return variant_field(tx, f'$["{name}"]', "string")


def transaction_columns() -> list[Column]:
    """The 24 fields a shredded transaction carries, taken from the object ``tx``.

    Provenance members come from the envelope (``timestamp``, ``file_path``,
    ``pool_status``), replacing any member of the same name.  ``accessList``
    elements that are objects become their JSON text.
    """
    provenance = {
        "_snapshot_timestamp": F.col("timestamp"),
        "_original_source_file": F.col("file_path"),
        "_pool_status": F.col("pool_status"),
    }
    cols = []
    for field in SHREDDED_TX.fields:
        if field.name in provenance:
            c = provenance[field.name]
        else:
            c = variant_field(F.col("tx"), f'$["{field.name}"]', field.dataType.simpleString())
        cols.append(c.alias(field.name))
    return cols


def transaction_fields(flat: DataFrame) -> DataFrame:
    """Flattened transactions as rows of the 24-field shredded schema."""
    return flat.select(*transaction_columns())


def shredded_json(flat: DataFrame) -> Column:
    """JSON text of a transaction with every original member plus provenance.

    Members named like the provenance fields are replaced, unknown members are
    kept, so the text round-trips through the 24-field reader.
    """
    members = F.try_variant_get(F.col("tx"), "$", _MEMBER_MAP)
    kept = F.map_filter(members, lambda k, v: ~k.isin(*PROVENANCE_FIELDS))
    stamped = F.to_variant_object(
        F.struct(
            F.col("timestamp").alias("_snapshot_timestamp"),
            F.col("file_path").alias("_original_source_file"),
            F.col("pool_status").alias("_pool_status"),
        )
    )
    provenance = F.try_variant_get(stamped, "$", _MEMBER_MAP)
    return F.to_json(F.map_concat(kept, provenance))


def shred_dumps(flat: DataFrame) -> DataFrame:
    """Flattened transactions with identity members and provenance as text."""
    tx = F.col("tx")
    return flat.select(
        _text_member(tx, "hash").alias("hash"),
        _text_member(tx, "from").alias("from"),
        _text_member(tx, "nonce").alias("nonce"),
        _text_member(tx, "type").alias("type"),
        F.col("timestamp").alias("snapshot_timestamp"),
        F.col("file_path").alias("original_source_file"),
        "pool_status",
        date_from_file_name(F.col("file_path")).alias("snapshot_date"),
    )


def flatten_pool_report(flat: DataFrame) -> DataFrame:
    """Keys and identity members of each flattened transaction."""
    tx = F.col("tx")
    return flat.select(
        "file_path",
        "line_no",
        "pool_status",
        "sender_key",
        "nonce_key",
        _text_member(tx, "hash").alias("hash"),
        _text_member(tx, "from").alias("from"),
        _text_member(tx, "nonce").alias("nonce"),
    )
