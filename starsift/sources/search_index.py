"""Search index sinks that bulk-write documents with deterministic ids."""

from __future__ import annotations

import json
import re
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.schemas import INDEX_ACTION
from starsift.session import materialize
from starsift.sources.folders import Folder, read_parquet

# Sends one request body and returns a mapping of permanently rejected ids to reasons.
Sender = Callable[[bytes], Mapping[str, str]]

# Reserved metadata fields that the search server rejects at the top level of a document.
_METADATA_KEYS = frozenset(
    "_field_names _id _ignored _index _routing _seq_no _source _type _version".split()
)

# Per-document HTTP statuses that indicate a permanent rejection, so retrying cannot succeed.
_NON_RETRYABLE_STATUSES = (400, 409, 413)

_JSON_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


class SearchIndex(Protocol):
    name: str

    def write(self, actions: DataFrame, batch_key: str) -> DataFrame | None:
        """Upsert documents by id, raising on failure.

        An index that can permanently reject individual documents returns their ``_id`` and ``reason``.
        """


def build_index_actions(messages: DataFrame, index: str, topic: str) -> DataFrame:
    """Build one index action per message, using the payload as the document source.

    The id is ``<topic>:<offset>``, so retries are idempotent while identical payloads remain
    separate documents. An ``_index`` key inside a payload does not affect the target index.
    """
    return messages.select(
        F.lit(index).alias("_index"),
        F.concat_ws(":", F.lit(topic), "msg_offset").alias("_id"),
        F.col("payload").alias("_source"),
    )


def indexed_offset() -> Column:
    """Extract the source message's ``msg_offset`` from the document id."""
    return F.expr("CAST(substring_index(_id, ':', -1) AS BIGINT) AS msg_offset")


@dataclass(frozen=True)
class FileIndex:
    """An index stored as Parquet files in ``<root>/<name>``."""

    spark: SparkSession
    root: str
    name: str

    def write(self, actions: DataFrame, batch_key: str) -> None:
        Folder(self.spark, f"{self.root}/{self.name}").publish(
            batch_key, actions.write.parquet
        )

    def read(self) -> DataFrame:
        """Read the documents, deduplicating any replayed by a stream with a new checkpoint."""
        documents = read_parquet(self.spark, INDEX_ACTION, f"{self.root}/{self.name}")
        return documents.dropDuplicates(["_index", "_id"])


@dataclass(frozen=True)
class BulkIndex:
    """An index written through a bulk API that accepts newline-delimited JSON.

    Each task calls ``connect`` once to get a ``Sender``, which raises on any retryable error.
    Reserved top-level metadata fields are stripped from documents before sending.
    """

    name: str
    connect: Callable[[], Sender]
    request_bytes: int = 5 << 20

    def write(self, actions: DataFrame, batch_key: str) -> DataFrame:
        connect = self.connect
        request_bytes = self.request_bytes

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            send = connect()
            entries = (
                _encode_bulk_entry(**action)
                for batch in batches
                for action in batch.to_pylist()
            )
            for body in _iter_bulk_bodies(entries, request_bytes):
                if rejected := send(body):
                    yield pa.record_batch(
                        {"_id": list(rejected), "reason": list(rejected.values())}
                    )

        return materialize(
            actions.mapInArrow(send_partition, "_id string, reason string")
        )


def http_index(server_url: str, name: str, timeout_seconds: float = 60) -> BulkIndex:
    """Return an index that posts to ``<server_url>/_bulk``, using URL credentials for basic auth."""
    url = urlsplit(server_url)
    credentials, _, host = url.netloc.rpartition("@")
    endpoint = f"{url.scheme}://{host}{url.path.rstrip('/')}/_bulk"
    headers = {"Content-Type": "application/x-ndjson"}
    if credentials:
        headers["Authorization"] = (
            f"Basic {b64encode(unquote(credentials).encode()).decode()}"
        )

    def send(body: bytes) -> dict[str, str]:
        with urlopen(
            Request(endpoint, body, headers), timeout=timeout_seconds
        ) as response:
            items = json.load(response).get("items", ())
        failures = [item["index"] for item in items if "error" in item["index"]]
        for failure in failures:
            if failure.get("status") not in _NON_RETRYABLE_STATUSES:
                raise OSError(
                    f"{name} could not store {failure['_id']}: {failure['error']}"
                )
        return {
            failure["_id"]: f"refused by {name}: {failure['error']}"
            for failure in failures
        }

    return BulkIndex(name, lambda: send)


def _iter_bulk_bodies(entries: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    body = bytearray()
    for entry in entries:
        if body and len(body) + len(entry) > max_bytes:
            yield bytes(body)
            body.clear()
        body += entry
    if body:
        yield bytes(body)


def _encode_bulk_entry(_index: str, _id: str, _source: str) -> bytes:
    header = json.dumps({"index": {"_index": _index, "_id": _id}})
    # Raw line breaks in valid JSON are insignificant whitespace, so they are safe to replace.
    source = _strip_metadata_keys(_source).replace("\r", " ").replace("\n", " ")
    return f"{header}\n{source}\n".encode()


def _strip_metadata_keys(source: str) -> str:
    """Remove top-level metadata fields from a JSON object, preserving other members verbatim."""
    if '"_' not in source and "\\u005" not in source:
        return source
    decoder = json.JSONDecoder()
    members = []
    pos = source.index("{") + 1
    while source[start := _JSON_SEPARATOR_PATTERN.match(source, pos).end()] != "}":
        key, pos = decoder.raw_decode(source, start)
        _, pos = decoder.raw_decode(
            source, _JSON_SEPARATOR_PATTERN.match(source, pos).end()
        )
        if key not in _METADATA_KEYS:
            members.append(source[start:pos])
    return f"{{{','.join(members)}}}"
