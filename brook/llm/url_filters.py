"""Screening captures against dated URL lists.

A list changes: entries are added, removed and added again.  Each addition
holds until the next change of its entry, and a capture counts as listed only
if an entry that covers its URL held at the time it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.sequence import next_in_order, time_bucket
from brook.session import materialize

YEAR = 365 * 24 * 3600


def validity(changes: DataFrame) -> DataFrame:
    """`entry`, `valid_from` and `valid_to` (null while it holds) from a log of
    changes with `entry`, `action` (add or remove) and `at`.

    Of changes at the same time, a removal comes last.  Rows that repeat a
    change, and rows with a null, have no effect.
    """
    log = changes.select("entry", "action", "at").dropna().distinct()
    ordered = next_in_order(log, ["entry"], ["at", "action"], time_bucket("at", YEAR), ["at"])
    return ordered.where("action = 'add'").select(
        "entry", F.col("at").alias("valid_from"), F.col("_next.at").alias("valid_to")).where(
        "valid_to is null or valid_to > valid_from")


def covering_entries(url: Column) -> Column:
    """All entries that would cover a URL: its host and the domains above it,
    each alone and followed by every beginning of the path that ends with a
    part of it.  Hosts are in lower case; ports, user names, queries and
    fragments do not count."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), "/"),
                     lambda part: part != "")
    domains = F.transform(labels, lambda _, i: F.array_join(
        F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.concat(F.array(F.lit("")), F.transform(parts, lambda _, i: F.concat(
        F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/"))))
    return F.when(host != "", F.flatten(F.transform(domains, lambda domain: F.transform(
        paths, lambda path: F.concat(domain, path)))))


def screen(captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url",
           fetched: str = "fetched_at") -> DataFrame:
    """Every capture with `listed`, and the longest `entry` that covered it when
    it was fetched and since when that held.

    An entry `example.com/ads` covers all hosts below example.com and all paths
    below /ads.  A capture without a URL or time is not listed.  Rows that
    repeat key, URL and time count as one.  Other columns are left out.
    """
    valid = materialize(validity(changes))
    looked_up = captures.select(key, url, fetched, F.explode_outer(
        covering_entries(F.col(url))).alias("entry"))
    in_force = ((F.col(fetched) >= valid["valid_from"])
                & (valid["valid_to"].isNull() | (F.col(fetched) < valid["valid_to"])))
    hit = F.when(valid["entry"].isNotNull(), F.struct(
        F.length(valid["entry"]), valid["entry"].alias("entry"),
        valid["valid_from"].alias("since")))
    return (looked_up.join(valid, (looked_up["entry"] == valid["entry"]) & in_force, "left")
            .groupBy(key, url, fetched).agg(F.max(hit).alias("hit"))
            .select(key, url, fetched, F.col("hit").isNotNull().alias("listed"),
                    F.col("hit.entry").alias("entry"), F.col("hit.since").alias("listed_since")))
