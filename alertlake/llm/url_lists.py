"""Filtering of web captures by dated URL lists, in DataFrame functions only.

A list's history is a table of changes: from a moment on, an entry is listed
or no longer listed. Changes become intervals of validity, and each capture is
held against the entries that were valid when it was fetched, so a later
change of the list doesn't rewrite earlier decisions.

An entry is a host, which covers its subdomains and all paths, or a host and
the beginning of a path, up to a slash. A capture looks its own host, domains
and paths up by equality. Intervals are cut at fixed periods and joined on the
period too, so neither a busy host nor a much-changed entry meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.operators.sequence import previous_value

PERIOD_DAYS = 30


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (86400 * PERIOD_DAYS))


def url_keys(url: Column) -> Column:
    """The entries that would cover a URL: its host, each domain above it, and
    the host with each beginning of its path. Empty for a text without a host."""
    plain = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", "")
    place = F.regexp_replace(F.regexp_extract(plain, r"^([^?#]*)", 1), r"^([^/:]*)\.?(:\d*)?", "$1")
    parts = F.filter(F.split(place, "/"), lambda x: x != "")
    host = F.when(~place.startswith("/"), F.get(parts, F.lit(0)))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity(changes: DataFrame) -> DataFrame:
    """``(entry, category, valid_from, valid_to)``: when each entry was listed;
    ``valid_to`` is null while it still is.

    ``changes`` has ``entry``, ``category``, ``changed_at`` and ``listed``
    (boolean). Changes without an entry, time or state don't count; of several
    at one moment, a listing wins. Entries compare in lower case without a
    slash at the end."""
    plain = changes.where("entry is not null and changed_at is not null and listed is not null").select(
        F.regexp_replace(F.lower(F.trim("entry")), "/+$", "").alias("entry"), "category", "changed_at", "listed"
    )
    named = F.struct("entry", "category")
    once = plain.groupBy("entry", "category", "changed_at").agg(F.max("listed").alias("listed")).withColumn("list_entry", named)
    closed = previous_value(once, "list_entry", "changed_at", "changed_at", _period(F.col("changed_at")), "valid_to", ascending=False)
    return closed.where("listed").select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at, blocked, categories, entries)`` for each row of
    ``captures``: which list entries covered its URL when it was fetched.

    An entry is valid from its listing on, until just before its removal. A
    null URL or time is never blocked. Repeated captures come back as often as they
    are given; other columns are ignored."""
    last = captures.agg(F.max("fetched_at").alias("last"))
    # one row
    spans = validity(changes).crossJoin(F.broadcast(last)).where("valid_from <= last")
    until = F.least(F.coalesce("valid_to", "last"), F.col("last"))
    cut = spans.select(
        "entry", "category", "valid_from", "valid_to", F.explode(F.sequence(_period(F.col("valid_from")), _period(until))).alias("period")
    )
    once = captures.groupBy("page_id", "url", "fetched_at").agg(F.count("*").alias("copies"))
    looked_up = once.select("page_id", "url", "fetched_at", "copies", _period(F.col("fetched_at")).alias("period"), F.explode_outer(url_keys(F.col("url"))).alias("key"))
    valid = (F.col("c.fetched_at") >= F.col("l.valid_from")) & (F.col("l.valid_to").isNull() | (F.col("c.fetched_at") < F.col("l.valid_to")))
    held = looked_up.alias("c").join(
        cut.alias("l"), (F.col("c.key") == F.col("l.entry")) & (F.col("c.period") == F.col("l.period")) & valid, "left"
    )
    return (
        held.groupBy("c.page_id", "c.url", "c.fetched_at", "c.copies")
        .agg(F.sort_array(F.collect_set("l.category")).alias("categories"), F.sort_array(F.collect_set("l.entry")).alias("entries"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("page_id", "url", "fetched_at", (F.size("entries") > 0).alias("blocked"), "categories", "entries")
    )
