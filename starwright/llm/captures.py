"""Resolve "not modified" revisits of a web archive to the responses they stand for.

A crawler that gets status 304 stores a revisit record without a body.  An as-of join by canonical
URL finds the latest earlier full response, the validators tell whether it is the one the server
meant, and the headers that a 304 may update are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of the stored response that a 304 never replaces, since they describe the stored body.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
#: Captures of one URL are ordered within slots of this many seconds, so a busy URL spreads over tasks.
SLOT_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Drops scheme, "www" host prefixes, default port, fragment, tracking parameters and the final
    slash, lower-cases the host and sorts the parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"(?i)^[a-z][a-z0-9+.\-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda x: (x != "") & ~x.rlike(r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """Value of the last header of a name, without regard to case; null if there is none."""
    found = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.try_element_at(found, F.lit(-1))["value"]


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, with those of the 304 in place of theirs where a 304 may update them."""
    allowed = F.filter(fresh, lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: h["name"].isNotNull() & ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the response it stands for.

    ``captures`` needs capture_id, url, captured_at (timestamp), status (int), headers (array of
    struct name, value) and body.  Status 304 marks revisits, 200 full responses; other records and
    those without URL or time take no part as responses.  Returns one row per revisit: capture_id, url,
    captured_at, response_id, outcome, headers and body.  Outcome is "resolved"; "no response" if
    nothing earlier exists; or "changed" if both records carry an ETag (else both a Last-Modified)
    and the values differ, and then headers are the revisit's own and body is null.  Weak and strong
    ETags of the same value match.  Of responses at the same time the largest capture_id counts as
    latest; one at the revisit's own time counts as earlier.
    Repeated rows of a revisit give a row each; of responses that share a capture_id the largest by
    headers and body counts.
    """
    columns = ["capture_id", "url", "captured_at", "status", "headers", "body"]
    rows = captures.select(*columns).where(F.col("status").isin(200, 304))
    light = (rows.select("capture_id", "captured_at", (F.col("status") == 200).alias("full"), canonical_url(F.col("url")).alias("page"))
             .where("page is not null and captured_at is not null")
             .withColumn("slot", F.floor(F.col("captured_at").cast("long") / SLOT_SECONDS)))
    stamp = F.when(F.col("full"), F.struct("captured_at", "capture_id"))
    by_slot = light.groupBy("page", "slot").agg(F.max(stamp).alias("last"))
    earlier = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slot.select("page", "slot", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("page", "slot").orderBy("captured_at", F.desc("full"), "capture_id")
    matched = (light.withColumn("own", F.last(stamp, ignorenulls=True).over(so_far)).where("not full")
               .join(carried, ["page", "slot"])
               .groupBy("capture_id").agg(F.max(F.coalesce("own", "carried")["capture_id"]).alias("response_id")))

    revisits = rows.where("status = 304").select("capture_id", "url", "captured_at", F.coalesce("headers", F.array()).alias("fresh"))
    stored = rows.where("status = 200").select(F.col("capture_id").alias("response_id"),
                                               F.coalesce("headers", F.array()).alias("stored"), "body")
    stored = stored.repartition("response_id").groupBy("response_id").agg(F.max(F.struct("stored", "body")).alias("last")).select("response_id", "last.*")
    joined = revisits.join(matched, "capture_id", "left").join(stored, "response_id", "left")

    def differs(name: str) -> Column:
        strong = lambda value: F.regexp_replace(F.trim(value), "^W/", "")
        return strong(header(F.col("stored"), name)) != strong(header(F.col("fresh"), name))

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    found = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "capture_id", "url", "captured_at", "response_id", "outcome",
        F.when(found, merge_headers(F.col("stored"), F.col("fresh"))).otherwise(F.col("fresh")).alias("headers"),
        F.when(found, F.col("body")).alias("body"))
