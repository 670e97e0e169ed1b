"""Mix the sources of a corpus to target word counts by entropy balancing.

Every document gets the rate at which a mix takes it.  Among all rates that
meet the word count asked of each source, the ones nearest to "take everything
once" in relative entropy are exponentially tilted: a document of ``size``
words has the rate ``exp(tilt * size / mean size)``, up to the largest number
of copies allowed.  The tilts solve the convex dual problem.  Newton's method
finds them for all sources at once; each step is one aggregation of how many
documents each source has of each size.

Rates become whole copies along the sizes of a source, carrying the rounding
error from one size to the next, so that the words taken from a source miss
its target by less than its longest document.  Documents of fitting lengths are
then taken once more or once less, until none brings a source closer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pooltrace.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-8
RATE_UNIT = 1_000_000
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A source name that is never null, so that it can be joined on."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Add to ``source_key, source_size, ...`` the number of words to take from each source.

    Sources in the order of their names, unnamed last, weigh ``weights`` in
    turn and share ``share`` times the size of all.  No target exceeds
    ``max_copies`` times its source; what is cut off goes to the others by
    weight.  All uncut targets are then the same multiple of their weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).select(
        "*",
        (F.col("source_size") * max_copies).cast("double").alias("limit"),
        (F.sum("source_size").over(everything) * share).alias("total"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    cut_before = F.sum("limit").over(filling) - F.col("limit")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    level = (F.col("total") - cut_before) / weight_left
    levelled = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))
    return levelled.withColumn("target", target).drop("weight", "limit", "total", "level")


def _rate(tilt: Column, max_copies: int) -> Column:
    """Rate of a document of ``size`` words; one without words is taken once."""
    tilted = F.least(F.exp(tilt * F.col("size") / F.col("mean_size")), F.lit(float(max_copies)))
    return F.when(F.col("size") == 0, 1.0).when(F.col("full"), float(max_copies)).otherwise(tilted)


def tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add the dual solution of each source, its ``tilt``, to ``targets``.

    ``sizes`` holds ``source_key, size, n``.  Newton steps that would leave
    the interval known to hold the solution are replaced by halving it, or
    by widening the search while one of its ends is still unknown.
    """
    low, high, tilt, gap, slope = map(F.col, ("low", "high", "tilt", "gap", "slope"))
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - TOLERANCE)
    state = targets.select(
        "*",
        (F.col("source_size") / F.greatest("n_sized", F.lit(1))).alias("mean_size"),
        full.alias("full"),
        F.lit(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        full.alias("solved"),
    )
    names = state.columns
    state = stored(state, "mix-tilts")
    while not state.filter(~F.col("solved")).isEmpty():
        words = F.col("n") * F.col("size") * _rate(tilt, max_copies)
        free = F.exp(tilt * F.col("size") / F.col("mean_size")) < max_copies
        sums = (
            sizes.join(state.filter(~F.col("solved")), "source_key")
            .groupBy("source_key")
            .agg(
                (F.sum(words) - F.first("target")).alias("gap"),
                F.sum(F.when(free, words * F.col("size") / F.col("mean_size")).otherwise(0.0)).alias("slope"),
            )
        )
        newton = tilt - gap / F.when(slope > 0, slope)
        inside = newton.isNotNull() & (newton > F.coalesce(low, newton - 1)) & (newton < F.coalesce(high, newton + 1))
        following = (
            F.when(inside, newton)
            .when(high.isNull(), F.greatest(2 * tilt, F.lit(1.0)))
            .when(low.isNull(), F.least(2 * tilt, F.lit(-1.0)))
            .otherwise((low + high) / 2)
        )
        narrowed = (
            state.join(sums, "source_key", "left")
            .withColumn("low", F.when(gap < 0, tilt).otherwise(low))
            .withColumn("high", F.when(gap > 0, tilt).otherwise(high))
        )
        met = F.abs(gap) <= F.col("target") * TOLERANCE
        stuck = F.coalesce(high - low <= F.abs(tilt) * 1e-14, F.lit(False))
        done = F.col("solved") | met | stuck
        state = stored(
            narrowed.withColumn("solved", done)
            .withColumn("tilt", F.when(F.col("solved"), tilt).otherwise(following))
            .select(names),
            "mix-tilts",
        )
    return state


def _closer(counts: DataFrame, max_copies: int) -> DataFrame:
    """Change how many documents of one size each source gives, so that it meets its target best.

    ``moved`` tells sources that came closer from those that no document brings closer.
    """
    source = Window.partitionBy("source_key")
    size, taken, gap = F.col("size"), F.col("taken"), F.col("gap")
    room = F.when(gap > 0, F.col("n") * max_copies - taken).otherwise(taken)
    fitting = F.least(room, F.greatest(F.round(F.abs(gap) / size).cast("long"), F.lit(1)))
    change = F.struct(F.abs(F.abs(gap) - F.col("fitting") * size).alias("rest"), "fitting", "size")
    return (
        counts.withColumn("gap", F.col("target") - F.sum(taken * size).over(source))
        .withColumn("fitting", F.when(size > 0, fitting))
        .withColumn("best", F.min(F.when(F.col("fitting") > 0, change)).over(source))
        .withColumn("moved", F.coalesce(F.col("best.rest") < F.abs(gap), F.lit(False)))
        .withColumn("taken", taken + F.when(F.col("moved") & (F.col("best.size") == size), F.signum(gap).cast("long") * F.col("fitting")).otherwise(0))
        .select(counts.columns)
    )


def mix(
    docs: DataFrame, carry: Column, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """``doc, size, source_size, target, copies`` for every row of ``docs(doc_id, source, text)``.

    ``carry`` is what to return of each row, as ``doc``.  ``copies`` is how
    often the mix takes the document, from 0 to ``max_copies``.  A null text
    has size 0, documents without words are taken once, and rows without a
    source form a source of their own.  Documents of one source and size that
    do not all get the same copies are told apart by a hash of id and text,
    so repeated runs agree.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(
        carry.alias("doc"),
        _source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.pmod(key, F.lit(BUCKETS)).alias("bucket"),
        key.alias("key"),
    )
    cell = ["source_key", "size", "bucket"]
    cells = stored(rows.groupBy(cell).agg(F.count(F.lit(1)).alias("n")), "mix-cells")
    sizes = stored(cells.groupBy("source_key", "size").agg(F.sum("n").alias("n")), "mix-sizes")
    sources = sizes.groupBy("source_key").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.sum(F.when(F.col("size") > 0, F.col("n")).otherwise(0)).alias("n_sized"),
    )
    solved = tilts(sizes, source_targets(sources, weights, share, max_copies), max_copies)

    along = Window.partitionBy("source_key").orderBy("size")
    exact = F.col("n") * F.round(_rate(F.col("tilt"), max_copies) * RATE_UNIT).cast("long")
    half = RATE_UNIT // 2
    rounded = stored(
        sizes.join(solved, "source_key")
        .withColumn("exact", exact)
        .withColumn("upto", F.sum("exact").over(along))
        .withColumn(
            "taken",
            F.floor((F.col("upto") + half) / RATE_UNIT)
            - F.floor((F.col("upto") - F.col("exact") + half) / RATE_UNIT),
        )
        .select("source_key", "size", "n", "source_size", "target", "taken", F.lit(True).alias("moved")),
        "mix-counts",
    )
    while not rounded.filter("moved").isEmpty():
        rounded = stored(_closer(rounded, max_copies), "mix-counts")
    rounded = rounded.select(
        "source_key",
        "size",
        "source_size",
        "target",
        F.floor(F.col("taken") / F.col("n")).alias("each"),
        (F.col("taken") % F.col("n")).alias("extra"),
    )
    by_bucket = Window.partitionBy("source_key", "size").orderBy("bucket")
    counted = cells.withColumn("before", F.sum("n").over(by_bucket) - F.col("n")).drop("n")
    shares = counted.join(rounded, ["source_key", "size"])
    place = F.col("before") + F.row_number().over(Window.partitionBy(cell).orderBy("key"))
    return rows.join(shares, cell).select(
        "doc",
        "size",
        "source_size",
        "target",
        (F.col("each") + (place <= F.col("extra")).cast("int")).cast("int").alias("copies"),
    )
