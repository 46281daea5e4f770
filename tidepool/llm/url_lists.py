"""Judges web captures by dated block lists, as the lists stood when each page was fetched.

List entries name a site (`example.org`, with all its subdomains) or a part of one
(`example.org/shop`, everything below the first path segment), a date, and whether the site is
listed or delisted from then on. Entries become intervals of validity, and each capture is
joined with the intervals of its site's names that hold at its time of fetching.

On one day, delisting wins over listing. An entry without a site or date is ignored. A capture
without a URL, host or date is never blocked. All captures are returned, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def list_intervals(entries: DataFrame) -> DataFrame:
    """From entries (site, listed_on, listed) the intervals (site, valid_from, valid_to) in which a site
    is listed; `valid_to` is the first day on which it no longer is, or null."""
    days = (entries.select(F.lower(F.trim("site")).alias("site"), F.col("listed_on").cast("date").alias("day"), F.coalesce("listed", F.lit(False)).alias("listed"))
            .filter("site <> '' and day is not null").groupBy("site", "day").agg(F.min("listed").alias("listed")))
    by_day = Window.partitionBy("site").orderBy("day")
    changes = days.withColumn("before", F.lag("listed", 1, False).over(by_day)).filter("listed <> before")
    return changes.withColumn("valid_to", F.lead("day").over(by_day)).filter("listed").select("site", F.col("day").alias("valid_from"), "valid_to")


def site_names(url: Column) -> Column:
    """The names under which a list may have a URL: its host and that of each parent domain, and its
    host with the first path segment."""
    address = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?(/[^/?#]+)?", 0)
    host = F.regexp_extract(address, r"://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    segment = F.regexp_extract(address, r"://[^/]+(/[^/]+)$", 1)
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(parents, F.array(F.concat(host, segment)))))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Adds to each capture (url, fetched_at) `listed_as`, the entries' sites that were listed when it
    was fetched, and `blocked`, whether there are any."""
    day, kept = F.to_date("fetched_at"), [F.col(f"`{c}`") for c in captures.columns if c not in ("listed_as", "blocked")]
    packed = captures.select(F.struct(*kept).alias("capture"), F.col("url").alias("visited"), day.alias("on_day"))
    visits = packed.select("visited", "on_day").filter("visited is not null and on_day is not null").distinct()
    named = visits.select("visited", "on_day", F.explode(site_names(F.col("visited"))).alias("name"))
    holds = (F.col("on_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("on_day") < F.col("valid_to")))
    hits = named.join(list_intervals(entries), (F.col("name") == F.col("site")) & holds)
    listed = hits.groupBy("visited", "on_day").agg(F.array_sort(F.collect_set("name")).alias("names"))
    names = F.coalesce("names", F.array().cast("array<string>"))
    return packed.join(listed, ["visited", "on_day"], "left").select("capture.*", names.alias("listed_as"), (F.size(names) > 0).alias("blocked"))
