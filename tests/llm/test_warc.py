"""All pages and URLs in these tests are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from passbook.llm import warc, warc_format
from passbook.llm.queries import archived_pages
from tests.llm.corpus import with_clashing_columns
from tests.support import load, rows, create_dataframe

CAPTURES_SCHEMA = "page_id bigint, url string, payload binary"
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0\xff\xfe"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_resolved_archives(spark, directory):
    return warc.resolve_revisits(warc.read_archives(spark, str(directory)))


def read_gzip_members(directory) -> list[bytes]:
    members = []
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return members


def test_round_trips_edge_case_rows(spark, tmp_path):
    large_payload = bytes(range(256)) * 70_000
    values = [
        (3, "http://a.example/é x\r\nWARC-Type: forged", b"same"),
        (2, None, b"same"),
        (None, "u", b"same"),
    ]
    values += [
        (4, "u", None),
        (5, "", b""),
        *[(6, "u", WARC_LIKE_PAYLOAD)] * 2,
        (7, "u", large_payload),
    ]
    warc.write_archives(
        with_clashing_columns(create_dataframe(spark, CAPTURES_SCHEMA, values)),
        str(tmp_path / "out"),
    )
    records_df = read_resolved_archives(spark, tmp_path / "out")
    assert rows(
        records_df, "page_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (None, "revisit", 2, "u", b"same"),
        (2, "response", None, "about:blank", b"same"),
        (
            3,
            "revisit",
            2,
            "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged",
            b"same",
        ),
        (4, "response", None, "u", b""),
        (5, "revisit", 4, "about:blank", b""),
        (6, "response", None, "u", WARC_LIKE_PAYLOAD),
        (6, "revisit", 6, "u", WARC_LIKE_PAYLOAD),
        (7, "response", None, "u", large_payload),
    ]
    payload_rows = rows(
        records_df, "record_id", "payload", "payload_bytes", "payload_digest"
    )
    assert all(
        (len(payload), digest(payload)) == tuple(metadata)
        for _, payload, *metadata in payload_rows
    )
    assert len({record_id for record_id, *_ in payload_rows}) == len(values)


def test_deduplicates_payloads_across_well_formed_archives(spark, tmp_path):
    values = [
        (n, f"http://{n}.example/", b"common page" if n % 3 else b"%d" % n)
        for n in range(180)
    ]
    warc.write_archives(
        create_dataframe(spark, CAPTURES_SCHEMA, values),
        str(tmp_path / "out"),
        archive_bytes=8000,
    )
    members = read_gzip_members(tmp_path / "out")
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) > 4
    assert len(members) == 180
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    (original,) = (member for member in members if b"common page" in member)
    record_id = re.search(b"<urn.*>", original)[0]
    reference = (
        b"WARC-Refers-To: %s\r\nWARC-Refers-To-Target-URI: http://1.example/"
        % record_id
    )
    assert (
        sum(
            reference in member and b"WARC-Type: revisit" in member
            for member in members
        )
        == 119
    )


def test_deduplicates_existing_archives_and_regenerates_headers(spark, tmp_path):
    values = [
        (1, "u", b"tiny"),
        (2, "u", b"tiny"),
        (3, "u", b"large"),
        (4, "u", b"large"),
    ]
    warc.write_archives(
        create_dataframe(spark, CAPTURES_SCHEMA, values),
        str(tmp_path / "all"),
        min_payload_bytes=99,
    )
    warc.deduplicate_archives(
        spark, str(tmp_path / "all"), str(tmp_path / "once"), min_payload_bytes=5
    )
    assert (
        rows(warc.read_archives(spark, str(tmp_path / "all")), "record_type")
        == [("response",)] * 4
    )
    expected = [
        (1, None, b"tiny"),
        (2, None, b"tiny"),
        (3, None, b"large"),
        (4, 3, b"large"),
    ]
    assert (
        rows(
            read_resolved_archives(spark, tmp_path / "once"),
            "page_id",
            "refers_to",
            "payload",
        )
        == expected
    )


def test_round_trips_empty_input(spark, tmp_path):
    warc.write_archives(
        create_dataframe(spark, CAPTURES_SCHEMA, []), str(tmp_path / "out")
    )
    assert read_resolved_archives(spark, tmp_path / "out").isEmpty()


def test_reads_gzip_and_uncompressed_archives_and_rejects_corrupt_input():
    record = warc_format.compress_record({"WARC-Type": "resource"}, b"a" * 100_000, 6)
    for archive in (record * 2, gzip.decompress(record) * 2):
        assert [block for _, block in warc_format.read_records(archive)] == [
            b"a" * 100_000
        ] * 2
    for corrupt_archive in (
        record[:-3],
        gzip.decompress(record)[:-9],
        b"not an archive",
    ):
        with pytest.raises(ValueError):
            list(warc_format.read_records(corrupt_archive))


def test_archived_pages_match_reference_on_sample_pages(spark, small_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in load(small_dir, "pages")
    }
    first_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    assert rows(archived_pages(spark, small_dir)) == [
        (
            page_id,
            len(page),
            digest(page),
            *(("response", None) if first_id == page_id else ("revisit", first_id)),
        )
        for page_id, page in sorted(payloads.items())
        for first_id in [first_id_by_payload[page]]
    ]
