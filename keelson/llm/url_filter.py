"""Filter captured URLs by dated block lists, as the lists stood when each page was fetched.

List entries are changes: on a date, a list adds or removes a pattern.  They
become validity intervals, and every capture is held against the intervals
that contain its fetch date.  A pattern is a host, which covers its
subdomains (``example.com``), or a host and the beginning of a path in whole
segments (``example.com/forum``).

The join is by equality on the patterns a URL can match, with the dates as a
condition.  Each distinct URL and date is looked up once, so a page fetched
very often doesn't weigh on the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.texts import free_name


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``(pattern, list_name, valid_from, valid_to)`` in which a list holds a pattern.

    ``entries`` has ``(list_name, pattern, action, effective_on)`` with the
    action ``add`` or ``remove``.  An interval starts on the day of an
    addition and ends before the list's next change of that pattern
    (``valid_to`` is that day, NULL if none follows).  Where both actions fall
    on one day, the removal counts.  Entries with a NULL pattern, date or list
    are ignored.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"/+$", "")
    days = (
        entries.where("list_name IS NOT NULL AND effective_on IS NOT NULL AND action IN ('add', 'remove')")
        .select(pattern.alias("pattern"), "list_name", F.col("effective_on").cast("date").alias("valid_from"), "action")
        .where("pattern <> ''")
        .groupBy("pattern", "list_name", "valid_from").agg(F.max("action").alias("action"))
    )
    history = Window.partitionBy("pattern", "list_name").orderBy("valid_from")
    return days.withColumn("valid_to", F.lead("valid_from").over(history)).where("action = 'add'").drop("action")


def _host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("."))


def _path(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/+([^?#]*)", 1))


def patterns_of(url: Column, labels: int, segments: int) -> Column:
    """The patterns that match a URL: its host and parent domains, each alone and with the beginnings of its path.

    Only patterns of at most ``labels`` host labels and ``segments`` path
    segments are made; pass the most that any list entry has.
    """
    names = F.split(_host(url), r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, -n, n), "."),
    )
    steps = F.filter(F.split(_path(url), "/+", segments + 1), lambda s: s != "")
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps), F.lit(segments))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.lit("/"), F.array_join(F.slice(steps, 1, n), "/"))),
    )
    return F.when(_host(url) != "", F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_on") -> DataFrame:
    """Add to every capture the lists that held its URL on the day it was fetched.

    New columns: ``blocked_by``, the sorted names of the lists (empty if
    none), and ``blocked``.  Captures without a URL, a host or a date match
    nothing; repeated captures each keep their row.
    """
    intervals = validity_intervals(entries)
    size = intervals.agg(
        F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))), F.max(F.size(F.split("pattern", "/")) - 1)
    ).first()
    labels, segments = (size[0] or 1), (size[1] or 0)
    seen = captures.select(F.col(url).alias("seen_url"), F.col(fetched).cast("date").alias("seen_on")).where(
        "seen_url IS NOT NULL AND seen_on IS NOT NULL").distinct()
    held = (
        seen.withColumn("pattern", F.explode(patterns_of(F.col("seen_url"), labels, segments)))
        .join(intervals, "pattern")
        .where("valid_from <= seen_on AND (valid_to IS NULL OR seen_on < valid_to)")
        .groupBy("seen_url", "seen_on").agg(F.array_sort(F.collect_set("list_name")).alias("held_by"))
    )
    kept = [c for c in captures.columns if c.lower() not in ("blocked", "blocked_by")]
    rows = captures.select(*[F.col(f"`{c}`") for c in kept])
    names = [free_name(rows, n) for n in ("seen_url", "seen_on", "held_by")]
    held = held.toDF(*names)
    found = rows.join(held, (F.col(f"`{url}`") == held[names[0]]) & (F.col(f"`{fetched}`").cast("date") == held[names[1]]), "left")
    return found.select(
        *[F.col(f"`{c}`") for c in kept],
        F.coalesce(F.col(names[2]), F.array().cast("array<string>")).alias("blocked_by"),
        F.col(names[2]).isNotNull().alias("blocked"),
    )
