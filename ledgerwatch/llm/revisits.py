"""Not-modified revisits of a web archive, resolved to the response they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.  It is resolved to the
latest earlier full response of the same canonical URL, if the validators agree, and takes over that
response's headers, updated by those the 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.time import MICROS_PER_MINUTE, bucket
from ledgerwatch.operators.ordered import running_best

FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
                 "trailer", "transfer-encoding", "upgrade"]
"""Headers that a 304 does not change in a stored response: those of the connection and of the body's form."""


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port and fragment, host in lower case, query fields sorted.

    Spaces around it are ignored.  Null and empty URLs give null.
    """
    text = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(text, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^(?:.*@)?(?:www[0-9]*\.)?(.*?)\.?(?::(?:80|443))?$", "$1")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    fields = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda f: f != "")), "&")
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path),
                                       F.when(fields == "", "").otherwise(F.concat(F.lit("?"), fields))))


def header(headers: Column, name: str) -> Column:
    """The first value of a header by its name in any case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers updated by those of a 304, except for ``FIXED_HEADERS`` and what ``Connection`` lists."""
    hop = F.coalesce(F.split(F.lower(header(fresh, "connection")), r"\s*,\s*"), F.array().cast("array<string>"))
    updates = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS) & ~F.array_contains(hop, F.lower(h["name"])))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The response behind every not-modified revisit.

    ``records``: ``record_id`` (unique), ``url``, ``fetched`` (timestamp), ``kind`` (``response`` or
    ``revisit``), ``status`` and ``headers`` (``array<struct<name, value>>``).  Full responses are
    those with status 200.  Returns one row per revisit: ``record_id, canonical, response_id, outcome,
    headers``.  ``outcome`` is

    * ``resolved``: entity tags agree (weakly), or else the modification dates, or the revisit has neither;
    * ``changed``: the validators differ, or the response lacks the revisit's; headers stay the revisit's own;
    * ``no_response``: no full response was fetched earlier, or the URL or time is missing.

    Of responses fetched at the same time the one with the greatest id counts.  A null list of headers
    is an empty one.
    """
    none = F.array().cast("array<struct<name: string, value: string>>")
    rows = records.select("record_id", canonical_url(F.col("url")).alias("canonical"), "fetched", "kind", "status",
                          F.coalesce("headers", none).alias("headers"))
    usable = F.col("canonical").isNotNull() & F.col("fetched").isNotNull()
    tag = F.regexp_replace(header(F.col("headers"), "etag"), r"^\s*W/|\s+$", "")
    response = F.struct("fetched", "record_id", tag.alias("tag"), header(F.col("headers"), "last-modified").alias("modified"))
    is_revisit = F.coalesce(F.col("kind") == "revisit", F.lit(False))
    full = F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))
    # Only ids and validators go through the ordered search; a revisit sorts before a response of the same time.
    events = (rows.where(usable & (is_revisit | full))
              .select("canonical", "fetched", "record_id", F.when(is_revisit, 0).otherwise(1).alias("turn"),
                      F.when(~is_revisit, response).alias("response"), tag.alias("tag"),
                      header(F.col("headers"), "last-modified").alias("modified")))
    found = running_best(events, ["canonical"], bucket(F.col("fetched"), MICROS_PER_MINUTE), ["fetched", "turn", "record_id"],
                         "response", ["fetched", "record_id"], F.col("turn") == 0, "match")
    agrees = (F.when(F.col("tag").isNotNull(), F.col("tag") == F.col("match.tag"))
              .when(F.col("modified").isNotNull(), F.col("modified") == F.col("match.modified")).otherwise(True))
    found = found.select("record_id", F.col("match.record_id").alias("response_id"),
                         F.when(F.col("match").isNull(), "no_response")
                         .when(F.coalesce(agrees, F.lit(False)), "resolved").otherwise("changed").alias("outcome"))
    kept = rows.where(full).select(F.col("record_id").alias("response_id"), F.col("headers").alias("_stored"))
    return (rows.where(is_revisit).join(found, "record_id", "left").join(kept, "response_id", "left")
            .select("record_id", "canonical", "response_id", F.coalesce("outcome", F.lit("no_response")).alias("outcome"),
                    F.when(F.col("outcome") == "resolved", merged_headers(F.col("_stored"), F.col("headers")))
                    .otherwise(F.col("headers")).alias("headers")))
