"""Near-duplicate groups by SimHash fingerprints that differ in at most two bits.

Fingerprints are cut into two halves, one fewer than exact matching of parts
needs, so that of two linked fingerprints one half differs by at most one
bit.  Every half is indexed 32 times, each time with another bit left out,
and linked fingerprints meet under an equal key:

* a key of two fingerprints is verified by counting their differing bits;
* the fingerprints of a fuller key are verified without forming their pairs:
  two of them differ in at most two bits exactly if changing at most one bit
  in each can make them equal.  No more than 65 fingerprints can be changed
  into the same value, so these groups stay small whatever the data.

Equal fingerprints are one node of the graph, however many documents have them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.llm.common import small_batches, stored
from pooltrace.operators.graph import component_labels

SEED = 42
HALF_BITS = 32
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    a bit is set if more than half of the shingles have it in their hash.  A
    text of fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1)).tolist()
    stops = stops.tolist()[shingle_words - 1 :] or [len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(stops), SHINGLES_AT_ONCE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[i:], stops[i : i + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of each text as a long; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _half_variants(nodes: DataFrame) -> DataFrame:
    """``key, node``: each half of each fingerprint with one of its bits left out."""
    variant = F.explode(F.sequence(F.lit(0), F.lit(2 * HALF_BITS - 1)))
    return nodes.select("node", variant.alias("i")).select(
        F.expr(
            f"""shiftleft(cast(i as bigint), {HALF_BITS}) | (
                if(i < {HALF_BITS}, shiftrightunsigned(node, {HALF_BITS}), node & 4294967295L)
                & ~shiftleft(1L, i % {HALF_BITS}))"""
        ).alias("key"),
        "node",
    )


def near_links(nodes: DataFrame) -> DataFrame:
    """``src, dst``: links that connect all fingerprints at most two bits apart.

    ``nodes`` holds distinct fingerprints in its column ``node``.  Every link
    joins two fingerprints at most two bits apart.  Not each such pair has a
    row of its own, but each is connected through such links.
    """
    keys = (
        _half_variants(nodes)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("src"), F.max("node").alias("dst"))
        .filter("n > 1")
    )
    keys = stored(keys, "simhash-keys")
    pairs = keys.filter("n = 2 and bit_count(src ^ dst) <= 2").select("src", "dst")
    crowded = _half_variants(nodes).join(keys.filter("n > 2").select("key"), "key", "left_semi")
    changed = F.expr("transform(sequence(0, 64), i -> if(i = 64, node, node ^ shiftleft(1L, i)))")
    shared = (
        crowded.select("node")
        .distinct()
        .select("node", F.explode(changed).alias("value"))
        .groupBy("value")
        .agg(F.collect_list("node").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.array_min("members").alias("src"), F.explode("members").alias("dst"))
        .filter("src != dst")
    )
    return pairs.unionByName(shared).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is a long.  ``component_id`` is the smallest ``doc_id``
    reachable over links of at most two differing bits, the row's own
    included.  Texts that are null, empty or without words share fingerprint
    0 and are linked like any others.  Repeated rows stay repeated.  Rows
    without ``doc_id`` belong to a group but never name it; if a group has no
    ``doc_id`` at all, its component is null.
    """
    small_batches(docs.sparkSession)
    prints = stored(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        "simhash-fingerprints",
    )
    nodes = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first"))
    nodes = stored(nodes, "simhash-nodes")
    labels = component_labels(near_links(nodes.select("node"))).withColumnRenamed("vertex", "node")
    linked = nodes.join(labels, "node", "left").select(
        "node", "first", F.coalesce("component_id", "node").alias("centre")
    )
    names = linked.groupBy("centre").agg(F.min("first").alias("component_id"))
    named = linked.join(names, "centre").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _one_row_per_text(docs: DataFrame) -> DataFrame:
    """Only one of the rows that repeat both id and text, no id being an id as well."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = stored(ids.select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["repeated_id"])
    rows = docs.join(repeated, same, "left_semi")
    chosen = rows.groupBy("doc_id", F.xxhash64("text")).agg(F.min_by(F.struct("*"), F.xxhash64("*")).alias("row"))
    return docs.join(repeated, same, "left_anti").unionByName(chosen.select("row.*"))


def without_near_duplicates(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Rows of ``docs(doc_id, text, ...)``, only one of each near-duplicate group.

    The smallest ``doc_id`` stays, and of different texts with that id the one
    with the smallest hash.  Rows without an id come after all others.  One row
    with neither id nor text stays, as it is a copy of no document.
    """
    docs = _one_row_per_text(docs)
    # A null id would come first in the order of a struct.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    known = docs.filter("doc_id is not null or text is not null").select(place.alias("doc_id"), "text")
    others = (
        near_duplicate_groups(known, shingle_words)
        .filter("doc_id != component_id")
        .select(F.col("doc_id.doc_id").alias("other_id"), F.col("doc_id.text_hash").alias("other_hash"))
    )
    same = docs["doc_id"].eqNullSafe(others["other_id"]) & (F.xxhash64(docs["text"]) == others["other_hash"])
    return docs.join(others, same, "left_anti")
