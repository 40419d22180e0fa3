"""URL block lists as they were when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and final dot; null for a null URL, empty if it has none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]*?)\.?(?::\d*)?(?:[/?#]|$)", 1))


def domains(name: Column) -> Column:
    """A host and the domains above it, longest first, the top-level one included."""
    labels = F.split(name, "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which list entries hold: list, domain, listed_from (inclusive) and listed_to (exclusive, null: still).

    ``entries`` (list, domain, action, dated) are dated changes: 'add' lists a domain, 'remove' ends that. An entry holds until
    the next change of its list and domain. Of changes on one day, 'remove' counts. Rows with a null are left out.
    """
    changes = (entries.where("list is not null and domain is not null and dated is not null and action in ('add', 'remove')")
               .groupBy("list", F.lower("domain").alias("domain"), "dated").agg(F.max("action").alias("action")))
    later = F.lead("dated").over(Window.partitionBy("list", "domain").orderBy("dated"))
    return (changes.select("list", "domain", "action", F.col("dated").alias("listed_from"), later.alias("listed_to"))
            .where("action = 'add'").drop("action"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every row of ``captures`` (page_id, url, fetched_on) by the entries that held on the day it was fetched.

    page_id, url, fetched_on, blocked, domain (the longest listed one that covers the host) and lists (the names of the lists
    that have any covering domain, sorted). A page without URL, host or day is not blocked; domain is then null and
    lists empty.

    Pages of one host and day share an answer, so hosts and days are made distinct before the as-of join with the
    intervals. A very frequent host thus meets the lists once a day, and its pages join one row.
    """
    rows = captures.select("page_id", "url", F.col("fetched_on").cast("date").alias("fetched_on"), host(F.col("url")).alias("host"))
    visits = rows.where("host <> '' and fetched_on is not null").select("host", "fetched_on").distinct()
    names = visits.select("host", "fetched_on", F.explode(domains(F.col("host"))).alias("name"))
    held = (F.col("fetched_on") >= F.col("listed_from")) & (F.col("listed_to").isNull() | (F.col("fetched_on") < F.col("listed_to")))
    answers = (names.join(validity(entries), (F.col("name") == F.col("domain")) & held)
               .groupBy("host", "fetched_on").agg(F.max_by("domain", F.length("domain")).alias("domain"),
                                                  F.array_sort(F.collect_set("list")).alias("lists"))
               .select(F.xxhash64("host", "fetched_on").alias("key"), F.col("host").alias("on_host"), F.col("fetched_on").alias("on_day"), "domain", "lists"))
    same = ((F.xxhash64("host", "fetched_on") == F.col("key")) & (F.col("host") == F.col("on_host"))
            & (F.col("fetched_on") == F.col("on_day")))
    return rows.join(answers, same, "left").select(
        "page_id", "url", "fetched_on", F.col("domain").isNotNull().alias("blocked"), "domain",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
