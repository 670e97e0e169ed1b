"""Message templates mined from the words of log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_VARIANTS = 10
ANY = "<*>"

_HASHES = ("one", "two")


def _words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(text, "[ \t\n\x0b\f\r]+"), lambda word: word != "")


def _shape(message: Column) -> Column:
    """The words of a message, those with a digit replaced by ``<*>``."""
    return F.transform(_words(message), lambda word: F.when(word.rlike("[0-9]"), ANY).otherwise(word))


def _word_hashes(shape: Column) -> Column:
    """Two independent 64-bit hashes of each word and its place."""
    one, two = (lambda word, i, seed=seed: F.xxhash64(F.lit(seed), i, word) for seed in (1, 2))
    return F.transform(shape, lambda word, i: F.struct(one(word, i).alias("one"), two(word, i).alias("two")))


def _xor(hashes: Column, name: str) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h[name])).alias(name)


def rejection_templates(rejections: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Messages grouped by template, with their number and first and last minute label.

    Where ``min_variants`` shapes or more of one length differ in a single
    place only, that place is ``<*>`` in the template of each.  A shape without
    its word at one place is known by the combined hashes of all other words, so
    a message of n words is compared at n places at a cost of n, not n * n.
    """
    counted = (
        rejections.groupBy(F.array_join(_shape(F.col("message")), " ").alias("shape"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumn("words", _words(F.col("shape")))
    )
    hashed = counted.select("words", _word_hashes(F.col("words")).alias("hashes"))
    whole = hashed.select(F.size("words").alias("length"), "hashes", *[_xor(F.col("hashes"), name) for name in _HASHES])
    places = whole.select("length", *_HASHES, F.posexplode("hashes").alias("place", "own")).select(
        "length", "place", *_HASHES, *[F.col(name).bitwiseXOR(F.col(f"own.{name}")).alias(f"rest_{name}") for name in _HASHES]
    )
    rest = ["length", "place", *[f"rest_{name}" for name in _HASHES]]
    varied = places.groupBy(rest).agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") >= min_variants)
    open_places = places.join(varied, rest).groupBy("length", *_HASHES).agg(F.collect_set("place").alias("places"))

    keyed = counted.withColumn("length", F.size("words")).withColumn("hashes", _word_hashes(F.col("words")))
    keyed = keyed.select("*", *[_xor(F.col("hashes"), name) for name in _HASHES]).drop("hashes")
    found = keyed.join(open_places, ["length", *_HASHES], "left")
    filled = F.transform("words", lambda word, i: F.when(F.array_contains("places", i), ANY).otherwise(word))
    template = F.array_join(F.when(F.col("places").isNull(), F.col("words")).otherwise(filled), " ")
    return found.groupBy(template.alias("template")).agg(
        F.sum("n").alias("n_events"), F.min("first").alias("first_minute"), F.max("last").alias("last_minute")
    )
