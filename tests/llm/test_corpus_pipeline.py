"""Tests for the corpus pipeline. The documents and the toxic word they contain are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from passbook.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, generate_words, sha256
from tests.support import (
    leaving_no_scratch,
    append_parquet_file,
    rows,
    create_dataframe,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

ESSAY = generate_words("essay", 200)
QUESTION = generate_words("question", 20)
TEXTS = {
    1: "a footer that is shared\n" + " ".join(ESSAY),
    2: " ".join(replace_random_words(ESSAY, 1, 1)),
    3: "a first line of its own\nA footer that is shared",
    4: "you zunkweasel\nonly a toxic document had this line first",
    5: "only a toxic document had this line first",
    6: " ".join(generate_words("around", 100) + QUESTION),
    7: None,
    8: "",
}
EXPECTED_TEXTS = {
    1: TEXTS[1],
    3: "a first line of its own",
    5: TEXTS[5],
    7: None,
    8: "",
}


def build_document_rows(texts: dict) -> list[tuple]:
    return [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_texts = {
        doc_id: " ".join(
            generate_words(doc_id, 20) + ["zunkweasel"] * (doc_id % 4 == 0)
        )
        for doc_id in range(100, 300)
    }
    append_parquet_file(
        corpus_dir / "documents.parquet",
        DOCUMENTS_SCHEMA,
        build_document_rows(TEXTS | labelled_texts),
    )
    append_parquet_file(
        corpus_dir / "labels.parquet",
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in labelled_texts],
    )
    append_parquet_file(
        corpus_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, " ".join(QUESTION))],
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    records = build_document_rows(TEXTS) + build_document_rows(
        {3: TEXTS[3], None: "no id"}
    )
    docs_df = input_df = corpus.with_clashing_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, records)
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        corpus.assert_columns_untouched(docs_df, input_df)
        doc_ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs_df, "doc_id")]
    assert doc_ids_by_stage == {
        "toxicity": [None, 1, 2, 3, 3, 5, 6, 7, 8],
        "line_dedup": [None, 1, 2, 3, 3, 5, 6, 7, 8],
        "near_duplicates": [None, 1, 3, 5, 6, 7, 8],
        "decontamination": [None, 1, 3, 5, 7, 8],
    }
    assert rows(
        docs_df, "doc_id", "text", "lang", "source", "n_chars"
    ) == build_document_rows({None: "no id"} | EXPECTED_TEXTS)
    assert corpus_pipeline.tokenize(spark, docs_df, data_dir).count() == 6


def test_tokens_decode_to_cleaned_texts(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    expected = [(doc_id, sha256(text or "")) for doc_id, text in EXPECTED_TEXTS.items()]
    assert (
        rows(result_df.filter("doc_id < 100"), "doc_id", "decoded_sha256") == expected
    )
    assert rows(result_df.filter("doc_id >= 100"), "doc_id") == [
        (doc_id,) for doc_id in range(100, 300) if doc_id % 4
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, crash) for name, _ in corpus_pipeline.STAGES]
    with leaving_no_scratch(spark):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
        )
        with pytest.raises(OSError, match="made-up"):
            corpus_pipeline.run(spark, data_dir, str(tmp_path))
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
        )
        result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    expected = [(doc_id, sha256(text or "")) for doc_id, text in EXPECTED_TEXTS.items()]
    assert (
        rows(result_df.filter("doc_id < 100"), "doc_id", "decoded_sha256") == expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_empty_input(spark, data_dir, name):
    assert materialize(
        dict(corpus_pipeline.STAGES)[name](
            spark, create_dataframe(spark, DOCUMENTS_SCHEMA, []), data_dir
        ),
        name,
    ).isEmpty()
