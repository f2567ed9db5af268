"""HTTP client for the remote random-number service that issues IDs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

from passbook import defaults

# Query string requesting ``count`` new numbers from 1 to ``highest``, as a single column of plain decimal text.
_QUERY_TEMPLATE = "num={count}&min=1&max={highest}&col=1&base=10&format=plain&rnd=new"

_RESPONSE_TYPE = pa.struct(
    {
        "http_status": pa.int32(),
        "body": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)


def open_connection(url: str, timeout_seconds: float) -> HTTPConnection:
    """Return a persistent connection that opens lazily and reconnects if used after ``close``."""
    url_parts = urlsplit(url)
    return (HTTPSConnection if url_parts.scheme == "https" else HTTPConnection)(
        url_parts.netloc, timeout=timeout_seconds
    )


@dataclass(frozen=True)
class IdService:
    """Client for the ID service at ``url``. ``connect`` can be overridden, for example to use a proxy."""

    url: str
    connections: int = defaults.ID_CONNECTIONS
    timeout_seconds: float = defaults.ID_DEADLINE_SECONDS
    highest: int = defaults.MAX_SERVICE_ID
    connect: Callable[[str, float], HTTPConnection] = open_connection

    def call(self, batches_df: DataFrame) -> DataFrame:
        """Send one request per batch, adding ``http_status`` (null on a transport error), ``body`` and ``received_at``.

        Each task holds one connection, so the partition count is set to the service's connection limit. Spark may
        recompute a DataFrame, so write the result to storage before using it.
        """
        batches_df = batches_df.select(
            "request_no", "id_type", "batch_no", "batch_size"
        )
        schema = f"{batches_df.schema.toDDL()}, http_status int, body string, received_at timestamp"
        return batches_df.repartition(
            self.connections, "request_no", "batch_no"
        ).mapInArrow(self._call_all, schema)

    def _call_all(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect(self.url, self.timeout_seconds)) as connection:
            for batch in record_batches:
                responses = pa.array(
                    [
                        self._ask(connection, size)
                        for size in batch["batch_size"].to_pylist()
                    ],
                    _RESPONSE_TYPE,
                )
                yield pa.record_batch(
                    [*batch.columns, *responses.flatten()],
                    [*batch.schema.names, *_RESPONSE_TYPE.names],
                )

    def _ask(
        self, connection: HTTPConnection, count: int
    ) -> tuple[int | None, str | None, datetime]:
        request_uri = f"{urlsplit(self.url).path or '/'}?{_QUERY_TEMPLATE.format(count=count, highest=self.highest)}"
        try:
            connection.request("GET", request_uri)
            response = connection.getresponse()
            status, body = response.status, response.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            connection.close()
            status = body = None
        return status, body, datetime.now(timezone.utc)
