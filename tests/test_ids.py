"""Tests for ID reservation, assignment and collision resolution."""

from __future__ import annotations

import io
import random
from collections import Counter
from http.client import HTTPConnection, HTTPSConnection
from types import SimpleNamespace

import pytest

from passbook import schemas
from passbook.operators import assignment, id_batches
from passbook.operators.collisions import resolve_collisions
from passbook.operators.components import label_components
from passbook.plans import id_assignment, id_reservation
from passbook.queries import ids
from passbook.sources.id_service import IdService, open_connection
from passbook.sources.store import Store
from tests.support import (
    at,
    crash_at_commit,
    load,
    append_parquet_file,
    rows,
    create_dataframe,
)


def build_requests(*counts):
    return [(request_no, 1, "market", n, at(0)) for request_no, n in enumerate(counts)]


def test_splits_requests_into_batches_of_eight_with_remainder_last(spark):
    batches = id_batches.plan_batches(
        create_dataframe(
            spark, schemas.ID_REQUESTS, build_requests(-1, 0, 8, 9, 30, 100_001)
        )
    )
    sizes = rows(batches, "request_no", "batch_no", "batch_size")
    assert sizes[:7] == [
        (2, 0, 8),
        (3, 0, 8),
        (3, 1, 1),
        (4, 0, 8),
        (4, 1, 8),
        (4, 2, 8),
        (4, 3, 6),
    ]
    assert sizes[7:] == [(5, n, 8) for n in range(12_500)] + [(5, 12_500, 1)]


def test_random_ids_are_deterministic_and_uniform(spark, data_root):
    generated = rows(ids.random_ids(spark, f"{data_root}/sf0.01"))
    requests = load(f"{data_root}/sf0.01", "id_requests")
    expected_keys = [
        (request["request_no"], n, request["id_type"])
        for request in requests
        for n in range(request["n"])
    ]
    assert [row[:3] for row in generated] == sorted(expected_keys)
    assert generated == rows(ids.random_ids(spark, f"{data_root}/sf0.01"))
    assert generated != rows(ids.random_ids(spark, f"{data_root}/sf0.01", seed=1))
    int32_deciles = Counter((row[3] + 2**31) * 10 >> 32 for row in generated)
    bounded_deciles = Counter((row[4] - 1) // 3000 for row in generated)
    for deciles in (int32_deciles, bounded_deciles):
        assert sorted(deciles) == list(range(10))
        assert all(0.07 <= count / len(generated) <= 0.13 for count in deciles.values())


def test_failed_batch_shifts_later_ids_and_rerun_repeats_no_calls(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def generator(batch):
        calls.add(1)
        if batch.batch_no == 1:
            raise ConnectionError("made-up outage")
        return range(100 * batch.batch_no, 100 * batch.batch_no + batch.batch_size)

    requests = append_parquet_file(
        tmp_path / "requests", schemas.ID_REQUESTS, build_requests(18)
    )
    for _ in range(2):
        store = id_reservation.run_reservation(
            spark, requests, str(tmp_path / "out"), generator
        )
        reserved = id_batches.add_request_positions(store.read(id_reservation.BATCHES))
        assert rows(reserved, "request_pos", "id_value") == list(
            enumerate([*range(8), 200, 201])
        )
    assert calls.value == 3


def test_invalid_response_fails_only_its_own_batch(spark, tmp_path):
    responses = [[2**31 - 1], [2**31], ["7"], [None], [1.5], None]
    requests = append_parquet_file(
        tmp_path / "requests", schemas.ID_REQUESTS, build_requests(8 * len(responses))
    )
    store = id_reservation.run_reservation(
        spark, requests, str(tmp_path), lambda batch: responses[batch.batch_no]
    )
    stored = store.read(id_reservation.BATCHES).selectExpr(
        "batch_no", "ids", "failure IS NULL AS good"
    )
    assert rows(stored) == [
        (0, [2**31 - 1], True),
        *[(batch_no, [], False) for batch_no in range(1, 6)],
    ]


def test_reservation_keeps_committed_chunks_after_crash(spark, tmp_path, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    job_args = append_parquet_file(
        tmp_path / "requests", schemas.ID_REQUESTS, build_requests(240)
    ), str(tmp_path / "out")
    with crash_at_commit(monkeypatch, "reserve", after_marker=True):
        id_reservation.run_reservation(
            spark, *job_args, lambda batch: [calls.add(1) or 1], calls_per_commit=10
        )
    assert 0 < calls.value < 30
    store = id_reservation.run_reservation(
        spark, *job_args, lambda batch: [calls.add(1) or 1], calls_per_commit=10
    )
    assert calls.value == store.read(id_reservation.BATCHES).count() == 30


def test_service_reservation_sends_http_requests_and_stores_responses(spark, tmp_path):
    class StubConnection(HTTPConnection):
        """Real HTTP client backed by an in-memory socket that returns canned responses."""

        def connect(self):
            self.sock = SimpleNamespace(
                sendall=self.hear,
                makefile=lambda mode: io.BytesIO(self.reply),
                close=list,
            )

        def hear(self, request):
            count, rest = request.removeprefix(b"GET /integers/?num=").split(b"&", 1)
            assert rest.startswith(
                b"min=1&max=30000&col=1&base=10&format=plain&rnd=new HTTP/1.1"
            )
            if count == b"2":
                raise TimeoutError
            status, body = (
                (b"503 Busy", b"later")
                if count == b"3"
                else (b"200 OK", b"7\n" * int(count))
            )
            self.reply = b"HTTP/1.1 %b\r\nContent-Length: %d\r\n\r\n%b" % (
                status,
                len(body),
                body,
            )

    service = IdService(
        "http://ids.invalid/integers/",
        connections=1,
        connect=lambda *_: StubConnection("ids.invalid"),
    )
    requests = append_parquet_file(
        tmp_path / "requests", schemas.ID_REQUESTS, build_requests(10, 3, 1)
    )
    for _ in range(2):
        store = id_reservation.run_service_reservation(
            spark, requests, str(tmp_path / "out"), service
        )
    assert rows(
        store.read(id_reservation.RESPONSES),
        "request_no",
        "batch_no",
        "http_status",
        "body",
    ) == [
        (0, 0, 200, "7\n" * 8),
        (0, 1, None, None),
        (1, 0, 503, "later"),
        (2, 0, 200, "7\n"),
    ]


def test_url_determines_connection_type():
    connection = open_connection("https://ids.invalid:8443/integers/", 2)
    assert isinstance(connection, HTTPSConnection)
    assert (connection.host, connection.port, connection.timeout) == (
        "ids.invalid",
        8443,
        2,
    )


def test_fail_fast_parsing_raises_on_bad_line_but_not_bad_status(spark):
    def parse(*http_responses):
        values = [
            (1, "market", n, *response, at(0))
            for n, response in enumerate(http_responses)
        ]
        responses = create_dataframe(spark, schemas.ID_RESPONSES, values)
        return rows(
            id_batches.add_request_positions(
                id_batches.parse_responses(responses, fail_fast=True)
            ),
            "id_value",
        )

    assert parse((200, "5\n7\n"), (503, "busy"), (200, "")) == [(5,), (7,)]
    with pytest.raises(Exception, match="bad_line in batch 1 of request 1"):
        parse((200, "5\n"), (200, "5\nx\n"))


def test_failed_batches_report_failure_reason(spark):
    http_responses = [(200, "1"), (None, None), (500, "1"), (200, ""), (200, "1\r")]
    responses = create_dataframe(
        spark,
        schemas.ID_RESPONSES,
        [
            (0, "market", n, *response, at(0))
            for n, response in enumerate(http_responses)
        ],
    )
    requests = create_dataframe(spark, schemas.ID_REQUESTS, build_requests(48))
    failed = id_batches.failed_batches(
        requests, id_batches.join_responses_to_requests(requests, responses)
    )
    reasons = ["broken_call", "bad_status", "empty_body", "bad_line", "missing"]
    assert rows(failed, "batch_no", "failure") == list(enumerate(reasons, 1))


def test_duplicate_entity_keeps_last_assigned_id(spark):
    entities = create_dataframe(
        spark,
        schemas.ENTITIES,
        [(pos, 1, 1, name, "market") for pos, name in enumerate("abab")],
    )
    reserved = create_dataframe(
        spark,
        schemas.RESERVED_IDS,
        [(10 * value, value, "market") for value in (1, 2, 3)],
    )
    assert rows(
        assignment.zip_lists(entities, reserved), "entity_name", "id_value"
    ) == [("a", 3), ("b", 2)]


def write_run_inputs(input_dir, run_id, failing=()):
    """Write 12 markets, 30 selections and their ID requests and responses as Parquet inputs."""
    entity_keys = [
        (entity_type, n)
        for entity_type, count in (("market", 12), ("selection", 30))
        for n in range(1, count + 1)
    ]
    entities = [
        (100 * run_id + pos, run_id, n, f"{entity_type}-{n}", entity_type)
        for pos, (entity_type, n) in enumerate(entity_keys)
    ]
    requests = [
        (2 * run_id, run_id, "market", 12, at(0)),
        (2 * run_id + 1, run_id, "selection", 30, at(0)),
    ]
    responses = [
        (
            request_no,
            id_type,
            offset // 8,
            503 if (id_type, offset // 8) in failing else 200,
            "9\n" * min(8, n - offset),
            at(1),
        )
        for request_no, _, id_type, n, _ in requests
        for offset in range(0, n, 8)
    ]
    rows_by_table = {
        "entities": entities,
        "id_requests": requests,
        "id_responses": responses,
    }
    return [
        append_parquet_file(input_dir / name, schemas.BY_TABLE[name], values)
        for name, values in rows_by_table.items()
    ]


@pytest.mark.parametrize(
    ("job", "wrong_type", "unserved"),
    [
        (
            id_assignment.run_assignment,
            [9, 10, 11, 12],
            [("selection", n) for n in (27, 28, 29, 30)],
        ),
        (
            id_assignment.run_assignment_by_type,
            [],
            [("market", n) for n in (9, 10, 11, 12)],
        ),
    ],
)
def test_assignment_with_failed_market_batch(
    spark, tmp_path, job, wrong_type, unserved
):
    store = job(
        spark,
        *write_run_inputs(tmp_path, 1, failing=[("market", 1)]),
        str(tmp_path / "out"),
    )
    assigned = store.read(id_assignment.ASSIGNMENTS)
    assert assigned.count() == 38
    assert rows(assigned.filter("entity_type != id_type"), "entity_id") == [
        (n,) for n in wrong_type
    ]
    assert (
        rows(store.read(id_assignment.UNASSIGNED), "entity_type", "entity_id")
        == unserved
    )
    assert rows(store.read(id_assignment.FAILED_BATCHES)) == [
        (1, 2, 1, "market", 503, "bad_status")
    ]


def test_rerun_overwrites_only_its_own_run(spark, tmp_path):
    for name, run_id, failing in (
        ("a", 1, [("market", 0)]),
        ("b", 2, []),
        ("c", 1, []),
    ):
        store = id_assignment.run_assignment(
            spark,
            *write_run_inputs(tmp_path / name, run_id, failing),
            str(tmp_path / "out"),
        )
    assert rows(store.read(id_assignment.ASSIGNMENTS).groupBy("run_id").count()) == [
        (1, 42),
        (2, 42),
    ]
    assert (
        store.read(id_assignment.UNASSIGNED).isEmpty()
        and store.read(id_assignment.FAILED_BATCHES).isEmpty()
    )


def test_missed_deadline_discards_all_assignments_for_run(spark, tmp_path):
    inputs = write_run_inputs(tmp_path, 1)
    outcomes = []
    for deadline in (1, 0.999):
        store = id_assignment.run_strict_assignment(
            spark, *inputs, str(tmp_path / "out"), deadline
        )
        (outcome,) = rows(store.read(id_assignment.OUTCOMES))
        outcomes.append((*outcome, store.read(id_assignment.ASSIGNMENTS_BY_ID).count()))
    assert outcomes == [
        (1, "ok", None, 42, 2, 42),
        (1, "timed_out", "late_batch", 0, 0, 0),
    ]


def test_registry_merge_is_order_independent_and_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for run_ids in ([5], [1, 5], [3], [3]):
        values = [
            (run_id, run_id, "market", 1, None, 10 * run_id, "market")
            for run_id in run_ids
        ]
        id_assignment.merge_runs(
            store, create_dataframe(spark, id_assignment.ASSIGNMENTS.schema, values)
        )
    registry = store.read(id_assignment.REGISTRY)
    assert rows(registry, "run_id", "id_value", "previous_value", "versions") == [
        (5, 50, 30, 3)
    ]


def test_collision_resolution_keeps_first_occurrence_and_makes_ids_unique(
    spark, awkward_dir
):
    resolved = rows(ids.resolve_id_collisions(spark, awkward_dir))
    seen = set()
    for _, id_type, old_value, redrawn, new_value in resolved:
        assert redrawn == ((id_type, old_value) in seen)
        assert new_value > 0 if redrawn else new_value == old_value
        seen.add((id_type, old_value))
    assert (
        len({(row[1], row[4]) for row in resolved})
        == len(resolved)
        == len(load(awkward_dir, "reserved_ids"))
    )


def test_collision_resolution_converges_in_small_id_range(spark):
    reserved = create_dataframe(
        spark, schemas.RESERVED_IDS, [(pos, pos % 3, "market") for pos in range(40)]
    )
    resolved = rows(resolve_collisions(reserved, highest=90), "pos", "new_value")
    assert len({value for _, value in resolved}) == 40
    assert resolved == rows(
        resolve_collisions(reserved.repartition(3), highest=90), "pos", "new_value"
    )
    with pytest.raises(ValueError, match="do not fit"):
        resolve_collisions(reserved, highest=30)


def test_connected_components_label_long_chains_across_partitions(sliced):
    nodes = random.Random(2).sample(range(1000), 900)
    chain, star = nodes[:500], nodes[500:]
    pairs = [*zip(chain, chain[1:]), *[(star[0], leaf) for leaf in star]]
    edges = create_dataframe(
        sliced, "high bigint, low bigint", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
    assert rows(label_components(edges, edges_in_memory=200)) == expected
