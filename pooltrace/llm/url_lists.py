"""Judge web captures by the URL lists that were in force when they were fetched.

Lists change: an address is put on a list one day and taken off another.  The
dated entries of an address become intervals in which it was listed, and its
whole history is one row.  An as-of join then looks up the interval that holds
the time of a capture.  As a capture meets one row per address, an address
that was changed often or fetched by half of the corpus causes no blow-up.

An entry names a host, which covers all hosts below it, or a host with a path,
which covers that page whatever its scheme, query or fragment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pooltrace.llm.common import stored

ADDRESS = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?+(?:[^/?#@]*@)?([^/?#:\s]+)(?::\d*)?([^?#\s]*)"


def page_address(url: Column) -> Column:
    """Host in lower case and path without its last slash; null if there is no host."""
    host = F.lower(F.rtrim(F.regexp_extract(url, ADDRESS, 1), F.lit(".")))
    path = F.regexp_replace(F.regexp_extract(url, ADDRESS, 2), "/+$", "")
    return F.when(host != "", F.concat(host, path))


def covering_addresses(url: Column) -> Column:
    """All addresses whose entries cover a URL: the page, its host and the hosts above."""
    page = page_address(url)
    host = F.substring_index(page, "/", 1)
    parts = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    return F.when(page.isNotNull(), F.array_distinct(F.array_append(hosts, page)))


def listing_histories(entries: DataFrame) -> DataFrame:
    """``address, intervals`` from ``entries(list, address, dated, listed)``.

    An entry holds from the start of its day until the next entry of the same
    list and address; the last one holds on.  ``intervals`` has ``list, since,
    until`` of the times at which the address was listed, ``until`` being the
    first day on which it was not, or null.  Of several entries for one day,
    one that lists the address wins.  Entries with a null are ignored.
    """
    address = page_address(F.col("address"))
    days = (
        entries.select("list", address.alias("address"), F.to_date("dated").alias("since"), "listed")
        .dropna()
        .groupBy("list", "address", "since")
        .agg(F.max("listed").alias("listed"))
    )
    following = F.lead("since").over(Window.partitionBy("list", "address").orderBy("since"))
    intervals = days.withColumn("until", following).filter("listed")
    return intervals.groupBy("address").agg(
        F.sort_array(F.collect_list(F.struct("list", "since", "until"))).alias("intervals")
    )


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture, matches`` for every row of ``captures(url, fetched_at, ...)``.

    ``capture`` is the whole row.  ``matches`` holds ``list, address, since``
    of each entry in force at the time of the fetch, in this order, and is
    empty if there is none.  Captures without a URL or a time match nothing.
    Times count by their day in the session's time zone.
    """
    histories = stored(listing_histories(entries), "listing-histories")
    day = F.to_date("fetched_at").alias("day")
    asked = captures.select("url", day).dropna().distinct()
    met = asked.select("url", "day", F.explode(covering_addresses(F.col("url"))).alias("address")).join(
        histories, "address"
    )
    active = F.filter(
        "intervals",
        lambda x: (x["since"] <= F.col("day")) & (x["until"].isNull() | (F.col("day") < x["until"])),
    )
    matches = (
        met.select("url", "day", "address", F.explode(active).alias("entry"))
        .groupBy("url", "day")
        .agg(F.sort_array(F.collect_list(F.struct("entry.list", "address", "entry.since"))).alias("matches"))
    )
    matches = stored(matches, "listed-urls").select(
        F.col("url").alias("listed_url"), F.col("day").alias("listed_day"), "matches"
    )
    rows = captures.select(F.struct("*").alias("capture"), F.col("url").alias("asked_url"), day)
    none = F.array().cast("array<struct<list:string,address:string,since:date>>")
    return rows.join(
        matches, (F.col("asked_url") == F.col("listed_url")) & (F.col("day") == F.col("listed_day")), "left"
    ).select("capture", F.coalesce("matches", none).alias("matches"))
