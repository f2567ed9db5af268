from __future__ import annotations

import re

import duckdb
import pytest

from passbook.llm import line_dedup, queries, secret_scan
from tests.support import assert_same_records, get_physical_plan


@pytest.mark.parametrize(
    "name", ["best_embedding_matches", "deduplicated_lines", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL")).to_arrow_table()
    result = getattr(queries, name)(spark, data_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_records(result, expected.to_pylist())


def test_chat_line_dedup_and_secret_queries_run_without_python_workers(
    spark, small_dir, monkeypatch
):
    for module in (line_dedup, secret_scan):
        monkeypatch.setattr(module, "materialize", lambda df, purpose: df)
    chats_df = queries.chat_digests(
        queries.read_corpus_table(spark, small_dir, "conversations")
    )
    for result_df in (
        chats_df,
        queries.deduplicated_lines(spark, small_dir),
        queries.secret_spans(spark, small_dir),
    ):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(result_df)
        )


@pytest.mark.parametrize(
    "name", ["token_digests", "toxicity_scores", "benchmark_overlap"]
)
def test_scoring_and_encoding_run_in_single_pass_without_shuffle(
    spark, small_dir, name
):
    plan = get_physical_plan(getattr(queries, name)(spark, small_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
