"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from passbook import cli, schemas
from passbook.plans.id_reservation import BATCHES
from passbook.sources.store import Store
from tests.support import at, leaving_no_scratch, append_parquet_file, rows


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--out" in capsys.readouterr().out


def test_options_match_job_parameters():
    args = cli.build_parser().parse_args(
        "consume --log a --out b --partitions 0 3 --fail-fast".split()
    )
    assert (args.partitions, args.fail_fast, args.snapshot_every, args.interval) == (
        [0, 3],
        True,
        10,
        None,
    )


def test_query_writes_result_to_output_directory(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "closing_balances",
            "--data-dir",
            small_dir,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(output_df) == rows(
        cli.find_queries()["closing_balances"](spark, small_dir)
    )


def test_job_writes_output_and_cleans_up_scratch(spark, small_dir, tmp_path):
    with leaving_no_scratch(spark):
        cli.main(
            [
                "query",
                "--name",
                "ledger_replay_job",
                "--data-dir",
                small_dir,
                "--out",
                str(tmp_path / "out"),
            ]
        )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_id_generator_is_resolved_from_import_path(spark, tmp_path):
    requests_path = append_parquet_file(
        tmp_path / "requests", schemas.ID_REQUESTS, [(1, 1, "market", 9, at(0))]
    )
    generator = "passbook.sources.id_generators:digest_ids"
    cli.main(
        [
            "reserve-ids",
            "--requests",
            requests_path,
            "--out",
            str(tmp_path),
            "--generator",
            generator,
        ]
    )
    batches_df = Store(spark, str(tmp_path)).read(BATCHES)
    assert rows(batches_df.selectExpr("batch_no", "size(ids) AS ids")) == [
        (0, 8),
        (1, 1),
    ]
