"""Remove passages that repeat across a corpus, by hashing phrases of its lines.

Lines are cut into phrases: at the end of a sentence, at other punctuation after
four words, and after twelve words without any.  Phrases are normalised (lower case, single spaces) and joined into
passages of at least `MIN_WORDS` words.  One passage starts at every phrase and
one ends at every line end, so a copied paragraph is found wherever in a line it
starts, while short lines that many texts share stay.  Each passage is reduced
to a 128-bit digest.

Of all passages with one digest, the first stays: the one in the document with
the smallest id, and there the one nearest to the start.  The others are cut
out, and their offsets in the original text are kept.

Only digests and positions are shuffled to find the repeats.  They are
aggregated before the shuffle, and the join that looks digests up may be split,
so a passage found in every document does no harm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pooltrace.llm.common import small_batches, stored

MIN_WORDS = 20

# Marks that end a phrase: some before white space only, wide ones anywhere.
_WIDE = "\u3002\uff01\uff1f\uff0c\u3001\uff1b\uff1a"
_WORD = rf"(?:[^\s{_WIDE}]++[{_WIDE}]*+|[{_WIDE}]++)"
_FOLLOWED = r"[^\S\n]++(?=\S)"
_PHRASE = re.compile(
    rf"[^\S\n]*+(?:{_WORD}(?<![.!?{_WIDE}]){_FOLLOWED}){{0,3}}(?:{_WORD}(?<![.!?,;:|{_WIDE}]){_FOLLOWED}){{0,8}}{_WORD}(?:[^\S\n]*+\n)*+"
)

# Scripts without spaces: two characters of Chinese or Japanese count as a word,
# and five of Thai, Lao, Burmese or Khmer.
_UNSPACED_WORD = re.compile(
    "[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}"
    "|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{5}"
)

ROWS_AT_ONCE = 100_000
DIGEST = np.dtype([("high", ">i4"), ("low", ">i8"), ("unused", ">i4")])

# Ids travel as text, as pandas would turn long ones into floats beside a null.
_PASSAGES = "doc_id string, variant long, at long, high int, low long"
_SPANS = ArrayType(StructType().add("start", "long").add("stop", "long"))
_CLEANED = StructType().add("text", "string").add("removed", _SPANS)


def _n_words(phrase: str) -> int:
    n = phrase.count(" ") + 1
    return n if phrase.isascii() else max(n, len(_UNSPACED_WORD.findall(phrase)))


def _passages(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, stop and normalised text of every passage of a text.

    A phrase includes the white space before it and the line ends after it.
    """
    places, line_ends, words, sizes, phrases = [], [], [0], [0], []
    for match in _PHRASE.finditer(text, len(text) - len(text.lstrip()), len(text.rstrip())):
        phrase = " ".join(match[0].lower().split())
        places.append(match.start())
        words.append(words[-1] + _n_words(phrase))
        phrases.append(phrase.encode("utf-8", "replace"))
        sizes.append(sizes[-1] + len(phrases[-1]) + 1)
        if match[0][-1] == "\n":
            line_ends.append(len(phrases))
    count, joined = len(phrases), b" ".join(phrases)
    places = [0, *places[1:], len(text)]

    def passage(first: int, stop: int) -> tuple[int, int, bytes]:
        return places[first], places[stop], joined[sizes[first] : sizes[stop] - 1]

    stop = 0
    for first in range(count):
        while stop < count and words[stop] - words[first] < min_words:
            stop += 1
        if words[stop] - words[first] < min_words:
            break
        yield passage(first, stop)
    first = 0
    for stop in [*line_ends, count]:
        while first < stop and words[stop] - words[first + 1] >= min_words:
            first += 1
        # With one phrase less it must be long enough too, or it is among those above.
        if stop and words[stop - 1] - words[first] >= min_words:
            yield passage(first, stop)


def _passages_of(min_words: int):
    def table(found: list[tuple], digests: list[bytes]) -> pd.DataFrame:
        rows = pd.DataFrame(found, columns=["doc_id", "variant", "at"])
        parts = np.frombuffer(b"".join(digests), DIGEST)
        rows["high"], rows["low"] = parts["high"].astype(np.int32), parts["low"].astype(np.int64)
        return rows

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, digests = [], []
            for doc_id, variant, text in zip(batch["doc_id"], batch["variant"], batch["text"]):
                for start, stop, passage in _passages(text, min_words):
                    found.append((doc_id, variant, start << 32 | stop))
                    digests.append(xxhash.xxh3_128_digest(passage))
                    if len(found) == ROWS_AT_ONCE:
                        yield table(found, digests)
                        found, digests = [], []
            yield table(found, digests)

    return cut


def _variant(docs: DataFrame) -> Column:
    """What tells texts with one id apart: their hash, or nothing while ids are unique."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    return F.lit(0).cast("long") if ids.filter("n > 1").isEmpty() else F.xxhash64("text")


def repeated_passages(docs: DataFrame, variant: Column, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, variant, repeats``: where each document repeats what came before.

    ``repeats`` lists ``start, stop`` offsets in code points, in order; they may
    overlap.  Documents that repeat nothing have no row.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("string"), variant.alias("variant"), "text").filter("text != ''")
    found = texts.mapInPandas(_passages_of(min_words), _PASSAGES)
    passages = stored(found.withColumn("doc_id", F.col("doc_id").cast("long")), "passage-digests")
    # Rows are kept small, as there are many: ``at`` holds start and stop, and a null id is the last.
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "variant", "at")
    firsts = (
        passages.groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
        .filter("n > 1")
        .select("high", "low", "first")
    )
    later = passages.join(stored(firsts, "repeated-passages"), ["high", "low"]).filter(place != F.col("first"))

    def stop_of(at: Column) -> Column:
        return at.bitwiseAND(2**32 - 1)

    # A passage that overlaps the one that stays loses only what lies behind it.
    start = F.shiftright("at", 32)
    same = (place["id"] == F.col("first.id")) & (F.col("variant") == F.col("first.variant"))
    start = F.when(same, F.greatest(start, stop_of(F.col("first.at")))).otherwise(start)
    span = F.struct(start.alias("start"), stop_of(F.col("at")).alias("stop"))
    return later.groupBy("doc_id", "variant").agg(F.sort_array(F.collect_set(span)).alias("repeats"))


def cut_out(text: str, repeats: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """A text without some spans, given in order, and the offsets that were cut.

    Spans that overlap or touch are cut as one.  A cut that starts within a
    line leaves the end of its last line.
    """
    merged: list[list[int]] = []
    for start, stop in repeats:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        elif start < stop:
            merged.append([start, stop])
    parts, removed, at = [], [], 0
    for start, stop in merged:
        if start and text[start - 1] != "\n":
            last = stop
            while text[last - 1].isspace():
                last -= 1
            line_end = text.find("\n", last, stop)
            stop = line_end if line_end >= 0 else stop
        parts.append(text[at:start])
        removed.append({"start": start, "stop": stop})
        at = stop
    return "".join([*parts, text[at:]]), removed


@F.pandas_udf(_CLEANED)
def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    results = [
        (text, []) if text is None or spans is None else cut_out(text, [(s["start"], s["stop"]) for s in spans])
        for text, spans in zip(texts, repeats)
    ]
    return pd.DataFrame(results, columns=["text", "removed"], dtype=object)


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, text, removed`` for every row of ``docs(doc_id, text, ...)``.

    ``doc`` is the whole row as it came, ``text`` what is left of its text and
    ``removed`` the offsets that were cut out of the original, empty if none.
    What repeats over fewer than ``min_words`` words stays, as it repeats by
    chance or by custom.
    Null and empty texts come back unchanged.  Rows that repeat both id and
    text are one document and get the same result; rows without an id come
    after all others in the order that decides which passage is first.
    """
    variant = _variant(docs)
    spans = repeated_passages(docs, variant, min_words).select(
        F.col("doc_id").alias("cut_id"), F.col("variant").alias("cut_variant"), "repeats"
    )
    rows = docs.select(F.struct("*").alias("doc"), variant.alias("row_variant"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("row_variant") == F.col("cut_variant"))
    cleaned = rows.join(spans, same, "left").select("doc", _without(F.col("doc.text"), F.col("repeats")).alias("cleaned"))
    return cleaned.select("doc", "cleaned.text", "cleaned.removed")
