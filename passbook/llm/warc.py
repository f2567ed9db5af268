"""Read and write WARC archives with payload deduplication.

To find the original capture of each payload, only the headers are shuffled by payload digest, after map-side
aggregation. Each payload is then shuffled once, to the task that writes it. A duplicate capture becomes a ``revisit``
record that refers to the original's ``response`` record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    raise_error,
    row_number,
    sha1,
    struct,
    to_json,
)

from passbook.llm import warc_format
from passbook.llm.words import TEXT_BATCH_BYTES, text_batch_slices
from passbook.operators.joins import join_skewed
from passbook.sources import files
from passbook.sources.scratch import materialize

# The header field that stores the page id, and the fallback URL for pages without one.
PAGE_ID_FIELD = "Page-ID"
DEFAULT_URL = "about:blank"

# Approximate size of a record's headers.
_HEADER_BYTES = 512

# Spark limits files by row count, so records are packed into chunks, one per row, with this many per archive.
_RANGES_PER_ARCHIVE = 32

_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"
_RECORD_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, warc_format.REVISIT_PROFILE)

_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(
            ["url", "record_type", "record_id", "refers_to_record", "payload_digest"],
            pa.string(),
        ),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_RECORDS_DDL = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    captures: DataFrame,
    out: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
    written_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write a record per row of ``page_id``, ``url`` and binary ``payload`` to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the row with the smallest id becomes the response and
    the others become revisits. Smaller payloads are always responses. Files roll over at about ``archive_bytes``.

    A null payload is treated as empty, a null or empty URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Null ids sort last. Among duplicate rows or rows tied on id, exactly one is the response, and each
    gets a unique record id. Empty input produces a directory with no records. Other columns are ignored.
    """
    spark = captures.sparkSession
    date = (
        (written_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    rows = captures.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    rows = rows.select(
        "*", sha1("payload").alias("digest"), length("payload").alias("size")
    )
    rows = rows.withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    headers = materialize(
        rows.filter(col("size") >= min_payload_bytes).drop("payload"), "headers"
    )
    records = rows.join(_find_original_captures(headers), "capture", "left")
    records = records.withColumn(
        "copy", row_number().over(Window.partitionBy("capture").orderBy("capture"))
    )
    records = records.withColumn(
        "original", expr("if(original.capture != capture OR copy > 1, original, NULL)")
    )
    records = records.withColumn("payload", expr("if(original IS NULL, payload, X'')"))

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_batch_slices(batch["payload"])
        )
        for row in (row for sub_batch in sub_batches for row in sub_batch.to_pylist()):
            buffer += _encode_record(row, date, compression_level)
            if len(buffer) >= archive_bytes / _RANGES_PER_ARCHIVE:
                yield pa.record_batch({"records": [bytes(buffer[:-1])]})
                buffer.clear()
        if buffer:
            yield pa.record_batch({"records": [bytes(buffer[:-1])]})

    # Spark's text writer supports any file system and commits each task's file once. It writes bytes unchanged but
    # appends a line separator, so each chunk's last byte is stripped above and restored through lineSep.
    chunks = records.mapInArrow(serialize_batches, "records binary").select(
        col("records").cast("string")
    )
    writer = chunks.write.option("maxRecordsPerFile", _RANGES_PER_ARCHIVE)
    writer.text(out, compression="none", lineSep=warc_format.LAST_BYTE)
    stems = [
        f"{out}/{name.removesuffix('.txt')}"
        for name in files.list_names(spark, out)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda stem: files.move(spark, f"{stem}.txt", f"{stem}.warc.gz"), stems
            )
        )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records, as stored, from the ``*.warc`` and ``*.warc.gz`` files in ``folder``.

    Revisits have null ``payload`` and ``payload_bytes``; :func:`resolve_revisits` fills them in. A task loads one
    archive at a time, so each archive must fit in executor memory. A corrupt archive fails the job with an error
    that includes its path.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _parse_archive(content.as_py(), with_payloads)
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return archives.select("path", "content").mapInArrow(parse_batches, _RECORDS_DDL)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from its response, and add the response's page id as ``refers_to``.

    The join key is the payload digest, so revisits also resolve against archives from other crawls. If several
    responses match, the one with the smallest id is used; if none does, all three columns stay null.
    """
    records = materialize(records, "records")
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    first_response = F.min(
        struct(*_page_id_sort_keys(), "payload_bytes", "payload")
    ).alias("original")
    originals = responses.groupBy("payload_digest").agg(first_response)
    revisits = join_skewed(
        records.filter(is_revisit), originals, "payload_digest", "record_id", "left"
    )
    source_fields = {
        "payload_bytes": "payload_bytes",
        "payload": "payload",
        "refers_to": "page_id",
    }
    revisits = revisits.withColumns(
        {name: col("original")[field] for name, field in source_fields.items()}
    )
    return responses.unionByName(revisits.drop("original"), allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, folder: str, out: str, min_payload_bytes: int = 0
) -> None:
    """Rewrite archives, possibly from several crawls, with deduplicated payloads and regenerated headers.

    A revisit whose response is missing fails the job, since its payload cannot be written.
    """
    missing_error = raise_error(
        concat_ws(" ", lit("No response has the payload of"), "record_id")
    )
    records = resolve_revisits(read_archives(spark, folder))
    write_archives(
        records.withColumn("payload", coalesce("payload", missing_error)),
        out,
        min_payload_bytes,
    )


def _page_id_sort_keys() -> list[Column]:
    return [isnull("page_id").alias("unnamed"), col("page_id")]


def _find_original_captures(headers: DataFrame) -> DataFrame:
    """Map each ``capture`` whose payload occurs more than once to the header of its ``original``."""
    first_capture = F.min(struct(*_page_id_sort_keys(), "capture", "url")).alias(
        "original"
    )
    duplicates = (
        headers.groupBy("digest")
        .agg(first_capture, count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_skewed(headers, duplicates, "digest", "capture")
        .select("capture", "original")
        .distinct()
    )


def _record_id(date: str, capture_key: str, copy_number: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_NAMESPACE, f'{date} {capture_key} {copy_number}')}>"


def _target_uri(url: str | None) -> str:
    return quote(url or DEFAULT_URL, _URL_SAFE)


def _encode_record(row: dict, date: str, level: int) -> bytes:
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, row["capture"], row["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        PAGE_ID_FIELD: row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original["capture"], 1),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return warc_format.compress_record(
        fields, warc_format.build_http_header(row["size"]) + row["payload"], level
    )


def _parse_archive(archive: bytes, with_payloads: bool) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for fields, block in warc_format.read_records(archive):
        record_type = fields.get("warc-type")
        page_id = fields.get(PAGE_ID_FIELD.lower())
        if record_type not in ("response", "revisit"):
            continue
        payload = (
            warc_format.extract_http_payload(block)
            if record_type == "response"
            else None
        )
        rows.append(
            {
                "page_id": int(page_id) if page_id else None,
                "url": fields.get("warc-target-uri"),
                "record_type": record_type,
                "record_id": fields.get("warc-record-id"),
                "refers_to_record": fields.get("warc-refers-to"),
                "payload_digest": _payload_digest(
                    payload, fields.get("warc-payload-digest")
                ),
                "payload_bytes": None if payload is None else len(payload),
                "payload": payload if with_payloads else None,
            }
        )
        if (
            buffered_bytes := buffered_bytes + len(block) + _HEADER_BYTES
        ) >= TEXT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _payload_digest(payload: bytes | None, header_digest: str | None) -> str | None:
    """Return the base32 SHA-1 of the payload, or the header's digest if no payload is stored."""
    if payload is None:
        return header_digest and header_digest.removeprefix("sha1:")
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
