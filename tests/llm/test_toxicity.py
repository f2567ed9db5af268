"""The toxic terms in these tests are made-up nonsense words."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from passbook.llm.queries import toxicity_scores
from passbook.llm.toxicity import (
    sample_labelled_texts,
    drop_toxic,
    learn_toxicity,
    score_documents,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_words
from tests.support import load, rows, create_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = generate_words("harmless", 300)


def generate_comment(seed: int, *toxic_words: str) -> str:
    return " ".join(
        [*random.Random(seed).choices(VOCABULARY, k=10 + seed % 60), *toxic_words]
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_words = {0: ["grobnaxious"], 1: ["Zunkweasel!"]}
    texts = [
        (doc_id, generate_comment(doc_id, *toxic_words.get(doc_id % 8, [])))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 in toxic_words)) for doc_id in range(400)]
    edge_case_texts = [texts[0], (None, "no id"), (400, None)]
    edge_case_labels = [(0, 0), (2, None), (None, 1), (400, 0), (999, 1)]
    return learn_toxicity(
        documents(spark, texts + edge_case_texts),
        create_dataframe(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_detects_unseen_misspellings(model):
    misspellings = ["grobnaxius", "GROBNAXIOUSLY", "zunkweazel", "zunkwea$el"]
    assert (
        model.probabilities(
            pa.array([generate_comment(1020, word) for word in misspellings])
        )
        > 0.5
    ).all()
    assert (
        model.probabilities(
            pa.array(
                [
                    generate_comment(seed, *generate_words(seed, 2))
                    for seed in range(500, 600)
                ]
            )
        )
        < 0.5
    ).all()


def test_scores_and_filters_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_comment(1) * 3000 + " zunkweasel" * 3000
    values = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, text_with_toxic_suffix),
        (5, "x" * 500_000),
    ]
    values += [(None, "zunkweasel"), (2, "")]
    input_df = corpus.with_clashing_columns(documents(spark, values))
    scored_rows = rows(score_documents(input_df, model))
    assert [
        (doc_id, predicted) for doc_id, _, predicted in scored_rows if predicted
    ] == [(None, 1), (4, 1)]
    assert len(scored_rows) == len(values) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    filtered_df = drop_toxic(input_df, model)
    corpus.assert_columns_untouched(filtered_df, input_df)
    assert rows(filtered_df, "doc_id") == [(1,), (2,), (2,), (3,), (5,)]
    assert score_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1), (3, 0)]])
def test_predicts_non_toxic_without_usable_training_data(spark, labels):
    trained_model = learn_toxicity(
        documents(spark, [(1, ""), (2, "!"), (3, "?")]),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )
    assert 0 < trained_model.probabilities(pa.array(["any text"]))[0] < 0.5


def test_sampling_respects_limits_without_truncating_texts(spark):
    input_df = documents(spark, [(doc_id, f"{doc_id:0100}") for doc_id in range(100)])
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)]
    )
    assert [
        len(row.text)
        for row in sample_labelled_texts(input_df, labels_df, 7, 10**6).collect()
    ] == [100] * 7
    assert [
        len(row.text)
        for row in sample_labelled_texts(input_df, labels_df, 1000, 950).collect()
    ] == [100] * 9


def test_held_out_accuracy(spark, data_root):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in load(f"{data_root}/sf0.1", "labels")
    }
    scored_rows = rows(toxicity_scores(spark, f"{data_root}/sf0.1"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in scored_rows
    )
    labels, scores = np.array(
        [
            (ground_truth[row[0]], row[2])
            for row in scored_rows
            if row[1] and row[0] in ground_truth
        ]
    ).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() > 0.95
    assert (scores[labels == 1] >= 0.5).mean() > 0.88
    assert (scores[labels == 0] >= 0.5).mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = load(small_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts_only = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert flipped_labels != labels
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, small_dir)
    )
