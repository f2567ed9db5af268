"""Compute corpus-wide hash aggregates and return them to each document batch using map-reduce.

This is equivalent to aggregating by hash and joining the result back. It targets tables with about one hash per word,
where one Spark row per hash would be several times the size of the corpus. It uses two shuffles of packed records:

1. Map (``ask``): each batch emits one request per distinct hash. This limits skew: a hash shared by a third of all
   documents adds one record per batch to its bucket, not one per document.
2. Reduce (``answer``): each hash bucket responds to the requests for hashes that occur more than once.
3. Finalize (``conclude``): each batch builds its output from the responses and the state saved in the map step.

Batches and buckets have bounded size, so their counts grow with the corpus and each batch sends fewer records to each
bucket. Beyond a few terabytes this is usually one record, and the shuffles are as large as with one row per hash.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from passbook.llm.arrays import run_offsets
from passbook.llm.kernels import limit_arrow_batch_size
from passbook.llm.words import TEXT_BATCH_BYTES, split_text_batches

_MESSAGE_SCHEMA = "receiver bigint, sender bigint, records binary"


class MapReduceJob(Protocol):
    """Interface defining a job's map, reduce and finalize steps, request and response dtypes, and output schema."""

    question: np.dtype
    reply: np.dtype
    schema: str

    def ask(
        self, batch: pa.RecordBatch, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, Any]:
        """Map a batch to its requests, their destination bucket IDs and the state needed to finalize the batch."""

    def answer(
        self, requests: np.ndarray, batch_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce a bucket's requests and their source batch IDs to responses and their destination batch IDs."""

    def conclude(
        self, responses: np.ndarray, bucket_ids: np.ndarray, state: Any
    ) -> pa.Table:
        """Build a batch's output rows from its responses, their source bucket IDs and its saved state."""


def run_map_reduce(texts: DataFrame, job: MapReduceJob) -> DataFrame:
    """Run a map-reduce job over a DataFrame with ``doc_id`` and ``text`` columns."""
    limit_arrow_batch_size(texts.sparkSession)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // TEXT_BATCH_BYTES,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            split_text_batches(batches), TaskContext.get().partitionId() << 32
        ):
            requests, bucket_ids, state = job.ask(batch, num_buckets)
            yield _pack_messages(requests, bucket_ids, batch_id)
            # Route the batch's state through a dedicated bucket with a negative ID.
            yield pa.record_batch(
                {
                    "receiver": [~batch_id],
                    "sender": [batch_id],
                    "records": [pickle.dumps(state)],
                }
            )

    def reduce_bucket(messages: pa.Table) -> pa.Table:
        bucket_id = messages["receiver"][0].as_py()
        if bucket_id < 0:
            return messages.select(["sender", "receiver", "records"]).rename_columns(
                messages.column_names
            )
        return pa.Table.from_batches(
            [
                _pack_messages(
                    *job.answer(*_unpack_messages(messages, job.question)), bucket_id
                )
            ]
        )

    def finalize_batch(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        return job.conclude(
            *_unpack_messages(messages[1:], job.reply),
            pickle.loads(messages["records"][0].as_py()),
        )

    # Sort so that a retried task produces the same batches, even if its rows arrive in a different order.
    requests_df = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        map_batches, _MESSAGE_SCHEMA
    )
    responses_df = requests_df.groupBy("receiver").applyInArrow(
        reduce_bucket, _MESSAGE_SCHEMA
    )
    return responses_df.groupBy("receiver").applyInArrow(finalize_batch, job.schema)


def records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from one array per field."""
    result = np.empty(len(fields[kind.names[0]]), kind)
    for name in kind.names:
        result[name] = fields[name]
    return result


def _pack_messages(
    items: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.RecordBatch:
    """Pack records into one message row per receiver."""
    order = np.argsort(receivers, kind="stable")
    items = items.take(order)
    receivers = receivers[order].astype(np.int64)
    offsets = run_offsets(receivers)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.tobytes()),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
    senders = np.full(len(payloads), sender)
    return pa.record_batch(
        {"receiver": receivers[offsets[:-1]], "sender": senders, "records": payloads}
    )


def _unpack_messages(
    messages: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into a structured array of records and the sender of each record."""
    payloads = messages["records"].cast(pa.large_binary()).combine_chunks()
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(payloads)], payloads),
        pa.scalar(b"", payloads.type),
    )[0]
    counts = pc.binary_length(payloads).to_numpy() // kind.itemsize
    return np.frombuffer(concatenated.as_buffer(), kind), np.repeat(
        messages["sender"].to_numpy(), counts
    )
