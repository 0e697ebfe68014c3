"""Bulk export of stored documents to an outside full-text search service.

Documents become newline-delimited bulk requests (an action line naming the
index and a document id, then the document).  The id is the record's
``partition-offset``, so sending a request again overwrites the same
documents instead of adding copies.  A request holds a range of offsets of one
log partition, so the same documents always make the same requests;
:func:`send_bulk` posts them from the executors, one HTTP request per body.
"""

from __future__ import annotations

import json
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(documents: DataFrame, index: str = "transactions") -> DataFrame:
    """One row per document, ``partition, offset, lines``: its action line and its source line, both JSON."""
    doc_id = F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), doc_id.alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in documents.columns if c != "raw"],
                                F.col("raw").alias("payload")))
    return documents.select("partition", "offset", F.concat(action, F.lit("\n"), source, F.lit("\n")).alias("lines"))


def bulk_requests(documents: DataFrame, index: str = "transactions", docs_per_request: int = 500) -> DataFrame:
    """Bulk request bodies of at most ``docs_per_request`` documents, which follow each other in the log."""
    request = F.floor(F.col("offset") / docs_per_request)
    lines = F.array_sort(F.collect_list(F.struct("offset", "lines")))
    return (bulk_lines(documents, index).groupBy("partition", request.alias("_request"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_docs"), F.array_join(F.transform(lines, lambda x: x["lines"]), "").alias("body"))
            .select(F.concat_ws("-", F.col("partition").cast("string"), F.col("_request").cast("string")).alias("request_id"),
                    "n_docs", F.octet_length("body").cast("bigint").alias("n_bytes"), "body"))


def send_bulk(requests: DataFrame, url: str, timeout: float = 30.0) -> None:
    """POST every body to ``url`` (a bulk endpoint) from the executors.

    A failed request raises, failing the task so Spark retries it; ids make
    the retry overwrite what a partial attempt stored.
    """
    def post(rows):
        for r in rows:
            req = urllib.request.Request(url, data=r["body"].encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/x-ndjson"})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                reply = json.loads(resp.read() or b"{}")
                if reply.get("errors"):
                    raise RuntimeError(f"bulk request {r['request_id']} had item errors")

    requests.foreach(lambda r: post([r]))
