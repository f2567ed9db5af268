"""ID generation with a caller-supplied generator."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from hashlib import md5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from passbook import defaults


class Batch(NamedTuple):
    """The parameters of a single ID generator call."""

    request_no: int
    batch_no: int
    id_type: str
    batch_size: int


# Any picklable function that maps a batch to its IDs. An exception or a non-int32 value fails only that batch.
IdGenerator = Callable[[Batch], Iterable[int]]


def digest_ids(batch: Batch) -> list[int]:
    """Generate deterministic IDs by hashing the request, batch and line numbers, so any system can reproduce them."""
    keys = (
        f"{batch.request_no}:{batch.batch_no}:{line_no}".encode()
        for line_no in range(batch.batch_size)
    )
    digests = (md5(key, usedforsecurity=False).hexdigest() for key in keys)
    return [1 + int(digest[:8], 16) % defaults.MAX_SERVICE_ID for digest in digests]


def call_generator(batches_df: DataFrame, generator: IdGenerator) -> DataFrame:
    """Call the generator once per batch and return its ``ids``, or an empty array and a ``failure`` message.

    Spark may recompute a DataFrame, so write the result to storage before using it.
    """

    def generate_ids(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            id_lists, failures = [], []
            for batch in map(
                Batch._make,
                zip(*[column.to_pylist() for column in record_batch.columns]),
            ):
                try:
                    id_lists.append(array("i", iter(generator(batch))).tolist())
                    failures.append(None)
                except Exception as error:
                    id_lists.append([])
                    failures.append(repr(error))
            record_batch = record_batch.append_column(
                "ids", pa.array(id_lists, pa.list_(pa.int32()))
            )
            yield record_batch.append_column("failure", pa.array(failures, pa.string()))

    schema = "request_no bigint, batch_no int, id_type string, batch_size int, ids array<int>, failure string"
    return batches_df.select(*Batch._fields).mapInArrow(generate_ids, schema)
