"""Not-modified captures of a web archive, completed from the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that describe the stored body; a 304 answer never replaces them (RFC 9111, 3.2).
BODY_HEADERS = ["content-encoding", "content-length", "content-md5", "content-range", "content-type",
                "digest", "transfer-encoding"]
# Captures of one address within this many seconds are ordered together.
PERIOD = 86_400


def canonical_url(url: Column) -> Column:
    """The address without what does not change the page: scheme, host case, ``www.``, default port,
    fragment, tracking parameters and a final slash."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)", 1))
    host = F.regexp_replace(host, r"^www\.|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?#]*([^#]*)", 1),
                            r"(?<=[?&])utm_[a-z]+=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[?&/\s]+$", ""))


def _lower_names(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"]))
    named = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(named, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1))
    return F.map_from_entries(last)


def merged_headers(stored_headers: Column, newer: Column) -> Column:
    """Stored header fields, updated by those that a 304 answer may change; names in lower case."""
    empty = F.expr("cast(map() as map<string,string>)")
    old, new = (_lower_names(F.coalesce(h, empty)) for h in (stored_headers, newer))
    new = F.map_filter(new, lambda k, _: ~k.isin(BODY_HEADERS))
    return F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Complete each 304 capture from the latest earlier full response of its address.

    ``captures`` has ``record_id, url, fetched_at`` (seconds), ``status,
    etag, last_modified, headers`` (a map) and ``body``.  Returns a row per
    304 capture: ``record_id, url_key, fetched_at, response_id, outcome,
    headers, body``.  The outcome is ``resolved``; ``changed`` if the entity
    tag, or without one on both sides the modification time, differs from
    the response's, which then gives neither headers nor body; or ``missing``
    if there is no earlier 200 response.  A revisit without validators, or
    whose response has none, counts as resolved.  Of responses fetched at the
    same time the one with the largest id counts.  Captures without an
    address or time are never matched.  Every row gets one result, also if
    rows are repeated.

    The search is done per address and period, and the last response of each
    period is carried on, so one much-visited address does not land in one
    task, and bodies move only once, to the revisits that need them.
    """
    known = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"),
                            F.col("fetched_at").cast("long").alias("fetched_at"), "status", "etag", "last_modified")
    known = known.withColumn("period", F.floor(F.col("fetched_at") / PERIOD)).where("status in (200, 304)")
    response = F.when(F.col("status") == 200, F.struct("fetched_at", "record_id", "etag", "last_modified"))
    events = known.where("url_key is not null and fetched_at is not null").withColumn("response", response)
    here = Window.partitionBy("url_key", "period").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("url_key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("url_key", "period").agg(F.max("response").alias("last")) \
        .select("url_key", "period", F.max("last").over(earlier).alias("carried"))
    found = events.withColumn("found", F.max("response").over(here)).where("status = 304") \
        .join(carried, ["url_key", "period"]) \
        .groupBy("record_id").agg(F.max(F.coalesce("found", "carried")).alias("found"))
    revisits = captures.where("status = 304").select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", "etag", "last_modified",
        F.col("headers").alias("newer"))
    weak = [F.regexp_replace(c, "^W/", "") for c in (F.col("etag"), F.col("found.etag"))]
    differs = F.coalesce(weak[0] != weak[1], F.col("last_modified") != F.col("found.last_modified"), F.lit(False))
    judged = revisits.join(found, "record_id", "left").withColumn(
        "outcome", F.when(F.col("found").isNull(), "missing").when(differs, "changed").otherwise("resolved")) \
        .withColumn("source_id", F.when(F.col("outcome") == "resolved", F.col("found.record_id")))
    full = captures.where("status = 200").select(
        F.col("record_id").alias("source_id"), F.col("headers").alias("older"), "body").dropDuplicates(["source_id"])
    return judged.join(full, "source_id", "left").select(
        "record_id", "url_key", "fetched_at", F.col("found.record_id").alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("older"), F.col("newer"))).alias("headers"), "body")
