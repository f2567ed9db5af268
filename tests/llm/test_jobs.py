from __future__ import annotations

import pytest

from passbook import cli
from passbook.llm import warc
from passbook.llm.jobs import JOBS
from tests.support import load, rows


def run(job: str, **options) -> None:
    cli.main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ],
        JOBS,
    )


@pytest.mark.parametrize(
    ("job", "inputs", "written", "column"),
    [
        ("cut-repeated-passages", {"documents": "documents"}, "documents", "source"),
        ("drop-repeated-lines", {"documents": "documents"}, "", "source"),
        ("drop-near-duplicates", {"documents": "documents"}, "", "source"),
        (
            "decontaminate",
            {"documents": "documents", "benchmark": "benchmark"},
            "",
            "source",
        ),
        ("find-secrets", {"documents": "documents"}, "", "kind"),
        ("tokenize", {"documents": "documents"}, "", "token_ids"),
        ("format-chats", {"conversations": "conversations"}, "", "loss_spans"),
        ("search", {"queries": "embeddings", "candidates": "embeddings"}, "", "score"),
    ],
)
def test_job_writes_output_table(
    spark, small_dir, tmp_path, job, inputs, written, column
):
    run(
        job,
        out=tmp_path / "out",
        **{option: f"{small_dir}/{table}.parquet" for option, table in inputs.items()},
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / written))
        .filter(f"{column} IS NOT NULL")
        .count()
        > 0
    )


def test_saved_model_drops_documents_labelled_toxic(spark, small_dir, tmp_path):
    documents_path = f"{small_dir}/documents.parquet"
    run(
        "learn-toxicity",
        documents=documents_path,
        labels=f"{small_dir}/labels.parquet",
        out=tmp_path / "model",
    )
    run(
        "drop-toxic",
        documents=documents_path,
        model=tmp_path / "model",
        out=tmp_path / "out",
    )
    retained_ids = set(rows(spark.read.parquet(str(tmp_path / "out")), "doc_id"))
    assert (
        sum(
            ((row["doc_id"],) in retained_ids) == row["toxic"]
            for row in load(small_dir, "labels")
        )
        <= 2
    )


def test_archiving_and_deduplication_preserve_payloads(spark, small_dir, tmp_path):
    run("archive-pages", pages=f"{small_dir}/pages.parquet", out=tmp_path / "first")
    run("deduplicate-archives", folder=tmp_path / "first", out=tmp_path / "second")
    expected = sorted(
        (row["page_id"], row["html"].encode()) for row in load(small_dir, "pages")
    )
    assert (
        rows(warc.read_archives(spark, str(tmp_path / "second")), "page_id", "payload")
        == expected
    )
