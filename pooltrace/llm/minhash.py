"""Near-duplicate groups by the Jaccard similarity of word shingles.

A text's set of shingles gets a signature of `CHUNKS` chunks with `SYMBOLS`
symbols each, every symbol being the low bits of one min-hash.  Of two
signatures that differ in few symbols, one chunk differs in one symbol at most.
So each chunk is indexed with each of its symbols left out, and all pairs of
signatures at most `MAX_APART` symbols apart meet under an equal key.  At a
similarity of 0.85, one pair in about 100,000 is farther apart.

What meets and is near by signature forms clusters.  Within these, the full
sets of shingles are compared, and only links that join what is not joined yet
are returned, so no table holds the pairs of a cluster.  Keys and clusters of
more than `BLOCK` texts are compared block by block in different tasks.  Texts
outside of clusters are never moved between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pooltrace.llm.common import small_batches, stored
from pooltrace.operators.graph import component_labels

CHUNKS, SYMBOLS, SYMBOL_BITS = 12, 5, 12
MAX_APART = 2 * CHUNKS - 1
BLOCK = 256
COLUMNS_AT_ONCE = 4096
MARKS = 1 << 26
PERMUTATIONS = np.random.default_rng(0).integers(1, 2**63, (2, CHUNKS * SYMBOLS)).astype(np.uint64)

SKETCH = "struct<node: bigint, n_shingles: bigint, chunks: array<bigint>>"
LINKS = "src long, dst long"


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words is one shingle, and one without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(parts), xxhash.xxh3_64_intdigest
    stops = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1)).tolist()
    stops = stops.tolist()[words - 1 :] or [len(joined)]
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, stops)], np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The chunks of a set's signature as longs, each with its symbols side by side."""
    flips, factors = PERMUTATIONS
    least = np.array([((hashes ^ a) * (b | np.uint64(1))).min() for a, b in zip(flips, factors)])
    symbols = (least >> np.uint64(20)) % np.uint64(1 << SYMBOL_BITS)
    places = np.arange(SYMBOLS, dtype=np.uint64) * np.uint64(SYMBOL_BITS)
    return (symbols.reshape(CHUNKS, SYMBOLS) << places).sum(axis=1).astype(np.int64)


def _sketch(text: Column, words: int) -> Column:
    @F.pandas_udf(SKETCH)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            hashes = shingles(text, words)
            node = xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)
            found.append((node, len(hashes), signature(hashes) if len(hashes) else None))
        return pd.DataFrame(found, columns=["node", "n_shingles", "chunks"])

    return sketch(text)


def _symbols(chunks: np.ndarray) -> np.ndarray:
    places = np.arange(SYMBOLS) * SYMBOL_BITS
    return (chunks[..., None] >> places & (1 << SYMBOL_BITS) - 1).reshape(len(chunks), -1).astype(np.uint16)


class _Joined:
    """Which members of a group are joined already, directly or through others."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def top(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def new_links(self, pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        for i, j in pairs:
            a, b = self.top(i), self.top(j)
            if a != b:
                self.parent[b] = a
                yield i, j


def _near_signatures(group: pd.DataFrame) -> np.ndarray:
    symbols = _symbols(np.stack(group["chunks"].to_list()))
    return np.stack([(symbols != row).sum(axis=1) <= MAX_APART for row in symbols])


def _similar_sets(words: int, percent: int):
    def similar(group: pd.DataFrame) -> np.ndarray:
        sets = [shingles(text, words) for text in group["text"]]
        sizes = np.array([len(s) for s in sets])
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(sets)), sizes), counts[column] > 1
        column, owner = (np.cumsum(counts > 1) - 1)[column[shared]], owner[shared]
        order = column.argsort()
        column, owner = column[order], owner[order]
        common = np.zeros((len(sets), len(sets)))
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
            a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
            present = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
            present[owner[a:b], column[a:b] - first] = 1
            common += present @ present.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return similar


def _links_within(groups: DataFrame, near: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Links that join the members of each group as far as they are near each other.

    ``groups`` holds ``key, part, other, node, ...``, and a group is what
    agrees in the first three.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            same = (rows[["key", "part", "other"]] == rows[["key", "part", "other"]].shift()).all(axis=1)
            bounds = [*np.flatnonzero(~same), len(rows)]
            yield links(rows, bounds[:-1])
            rest = rows[bounds[-2] :]
        if rest is not None:
            yield links(rest, [0, len(rest)])

    def links(rows: pd.DataFrame, bounds: list[int]) -> pd.DataFrame:
        found = []
        for start, stop in zip(bounds, bounds[1:]):
            group = rows[start:stop]
            nodes = group["node"].tolist()
            pairs = zip(*(x.tolist() for x in np.nonzero(np.triu(near(group), 1))))
            found += [(nodes[i], nodes[j]) for i, j in _Joined(len(nodes)).new_links(pairs)]
        return pd.DataFrame(found, columns=["src", "dst"], dtype=np.int64)

    ordered = groups.repartition("key", "part", "other").sortWithinPartitions("key", "part", "other")
    return ordered.mapInPandas(link, LINKS).distinct()


def _in_blocks(members: DataFrame) -> DataFrame:
    """Add ``part, other`` to ``key, node, ...``, so that all members of a key meet in groups of bounded size."""
    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    placed = members.join(blocks, "key", "left").select(
        *members.columns, F.coalesce("blocks", F.lit(1)).alias("blocks"), F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int").alias("own")
    )
    others = placed.select(*members.columns, "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    return others.select(*members.columns, F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"))


def _keys(nodes: DataFrame) -> DataFrame:
    """``key, node``: every chunk of every signature with one of its symbols left out."""
    variant = F.explode(F.sequence(F.lit(0), F.lit(CHUNKS * SYMBOLS - 1)))
    left_out = f"shiftleft({(1 << SYMBOL_BITS) - 1}L, i % {SYMBOLS} * {SYMBOL_BITS})"
    return nodes.select("node", "chunks", variant.alias("i")).select(
        F.expr(f"xxhash64(i, chunks[cast(i / {SYMBOLS} as int)] & ~{left_out})").alias("key"), "node"
    )


def _perhaps_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id, text_hash`` are in ``wanted``, and a few others.

    Every task gets a map of `MARKS` bits at most that marks the wanted rows, so
    rows are left out where they are read and a join has little to move.
    """
    mark = (F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(MARKS)) + 1).alias("mark")
    marks = wanted.select(mark).groupBy(F.bitmap_bucket_number("mark").alias("bucket"))
    bits = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    marked = docs.select("*", mark).withColumn("bucket", F.bitmap_bucket_number("mark")).join(F.broadcast(bits), "bucket")
    byte = "cast(conv(hex(substring(bits, cast(bitmap_bit_position(mark) div 8 as int) + 1, 1)), 16, 10) as bigint)"
    return marked.filter(f"getbit({byte}, cast(bitmap_bit_position(mark) % 8 as int)) = 1").select(docs.columns)


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``key, part, other, node, text`` for ``members(key, node, doc_id, text_hash)``."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = _perhaps_wanted(docs, members).select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    return _in_blocks(members).join(texts, same).select("key", "part", "other", "node", "text")


def similar_nodes(nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``src, dst``: links that connect all sets of at least ``percent`` similarity.

    ``nodes`` holds ``node, chunks`` of distinct sets, and the ``doc_id`` and
    ``text_hash`` of a row of ``docs`` that has the set.  Each link joins two sets
    that are similar enough.
    """
    keys = _keys(nodes).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key")))
    met = stored(keys.filter("n > 1").select("key", "node"), "minhash-meetings")
    near = _links_within(_in_blocks(met).join(nodes.select("node", "chunks"), "node"), _near_signatures)
    clusters = component_labels(near)
    centres = clusters.select(F.col("component_id").alias("vertex"), "component_id").distinct()
    members = clusters.unionByName(centres).selectExpr("component_id as key", "vertex as node")
    members = stored(members.join(nodes.select("node", "doc_id", "text_hash"), "node").select("key", "node", "doc_id", "text_hash"), "minhash-clusters")
    return _links_within(_with_texts(members, docs), _similar_sets(words, percent))


def near_duplicate_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``n_shingles`` is the number of distinct shingles of ``words`` words.  Texts
    are linked if their shingles in common are at least ``percent`` of all their
    shingles, and ``component_id`` is the smallest ``doc_id`` reachable over
    such links, the row's own included.  Texts that are null, empty or without
    words are linked with nothing.  Repeated rows stay repeated.  Rows without
    ``doc_id`` belong to a group but never name it; if a group has no ``doc_id``
    at all, its component is null.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    text_hash = F.xxhash64("text").alias("text_hash")
    sketches = stored(
        docs.select("doc_id", text_hash, _sketch(F.col("text"), words).alias("sketch")).select("doc_id", "text_hash", "sketch.*"),
        "minhash-signatures",
    )
    nodes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "text_hash")).alias("from"), F.first("chunks").alias("chunks")),
        "minhash-nodes",
    )
    links = similar_nodes(nodes.select("node", "chunks", "from.*"), docs, words, percent)
    labels = component_labels(links).withColumnRenamed("vertex", "node")
    centre = F.coalesce("component_id", "node").alias("centre")
    linked = nodes.select("node", "first").join(labels, "node", "left").select("node", "first", centre)
    names = linked.groupBy("centre").agg(F.min("first").alias("component_id"))
    named = linked.join(names, "centre").select("node", "component_id")
    return sketches.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
