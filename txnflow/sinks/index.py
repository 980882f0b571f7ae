"""Search-index bulk payloads.

Documents are written by id with the bulk API's newline-delimited format: an action line
naming the index and the document id, then the document. A later document for an id replaces
the earlier one, so re-sending a batch leaves the index unchanged. Payload lines are built
as a DataFrame and either posted by the tasks or written as text files for any bulk client.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnflow.functions.json_codec import encode_json
from txnflow.schema import FIELDS


class RefusedDocumentError(RuntimeError):
    """The search index refused a document of a bulk request."""


def _bulk_pairs(docs: DataFrame, index: str) -> DataFrame:
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    doc = encode_json([F.col(f) for f in FIELDS])
    return docs.select(F.array(action, doc).alias("pair"))


def bulk_lines(docs: DataFrame, index: str = "transactions") -> DataFrame:
    """(doc_id, fields) -> one ``line`` column holding action and document lines, in order."""
    return _bulk_pairs(docs, index).select(F.explode("pair").alias("line"))


def write_bulk(docs: DataFrame, path: str, index: str = "transactions") -> None:
    """Write the bulk payload as text files (one file per task) into a new folder ``path``."""
    bulk_lines(docs, index).write.mode("errorifexists").text(path)


def http_post(url: str, payload: str) -> dict:
    """Post one bulk request and return the index's answer."""
    request = urllib.request.Request(
        f"{url.rstrip('/')}/_bulk", payload.encode(), {"Content-Type": "application/x-ndjson"}
    )
    with urllib.request.urlopen(request, timeout=60) as answer:
        return json.load(answer)


def post_bulk(docs: DataFrame, url: str, index: str = "transactions", batch: int = 500,
              send: Callable[[str, str], dict] = http_post) -> None:
    """Write documents by id to the index at ``url``, ``batch`` of them in a request.

    A refused document fails the task, and with it the run, after Spark's retries.
    """

    def deliver(rows: Iterator[Row]) -> None:
        while chunk := list(islice(rows, batch)):
            answer = send(url, "".join(f"{line}\n" for row in chunk for line in row["pair"]))
            if answer.get("errors"):
                refused = [i["index"] for i in answer["items"] if "error" in i["index"]]
                raise RefusedDocumentError(f"{len(refused)} documents refused, first: {refused[:1]}")

    _bulk_pairs(docs, index).foreachPartition(deliver)
