"""Score documents for toxicity using the classifier in :mod:`passbook.llm.subword_model`.

A single task fits the model on a bounded sample of untruncated labelled texts. Scoring reads each text once and needs
no shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
)

from passbook.llm import subword_model
from passbook.llm.columns import text_key
from passbook.llm.kernels import map_texts, release_memory
from passbook.llm.subword_model import SubwordModel
from passbook.sources.tables import local_table, read_parquet

TOXICITY_THRESHOLD = 0.5

_MODEL_SCHEMA = "subwords array<bigint>, embeddings array<array<double>>, weights array<array<double>>, bias array<double>"


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` hashes to the holdout fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts with their ``toxic`` label, up to ``max_texts`` and ``max_bytes``.

    Texts are selected in ``text_key`` order. Those larger than an eighth of ``max_bytes`` are skipped so that they do
    not dominate the sample.
    """
    texts = documents.select(
        "doc_id", text_key(), coalesce("text", lit("")).alias("text")
    )
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
    )
    labelled = texts.select(
        "doc_id", "text_key", octet_length("text").alias("size")
    ).join(doc_labels, "doc_id")
    labelled = labelled.groupBy("text_key").agg(
        *[F.max(name).alias(name) for name in ("doc_id", "size", "toxic")]
    )
    sample = (
        labelled.filter(col("size") <= max_bytes // 8)
        .orderBy("text_key")
        .limit(max_texts)
        .toArrow()
    )
    sample = documents.sparkSession.createDataFrame(
        sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_bytes)
    )
    return (
        texts.join(broadcast(sample), ["doc_id", "text_key"])
        .select("text_key", "text", "toxic")
        .distinct()
    )


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 32 * 2**20,
) -> SubwordModel:
    """Fit a model on texts whose ``doc_id`` has a ``toxic`` label, limited to ``max_texts`` and ``max_bytes``.

    Only the text and label are used. Null labels and labels with no matching document are ignored, and null texts are
    treated as empty. A text with conflicting labels counts as toxic. With no labels, every score is one third.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            model = subword_model.train(
                table["text"], table["toxic"].to_numpy().astype(np.int64)
            )
            del buffered_batches, table
            release_memory()
            yield pa.record_batch({"arrays": [pickle.dumps(vars(model))]})

    sample = (
        sample_labelled_texts(documents, labels, max_texts, max_bytes)
        .repartition(1)
        .sortWithinPartitions("text_key")
    )
    if model_rows := sample.mapInArrow(fit, "arrays binary").collect():
        return SubwordModel(**pickle.loads(model_rows[0].arrays))
    return subword_model.train(pa.array([], pa.string()), np.zeros(0, np.int64))


def save_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Write a model to a new directory as a single-row Parquet table."""
    arrays = model.subwords.view(np.int64), model.embeddings, model.weights, model.bias
    local_table(
        spark, _MODEL_SCHEMA, [tuple(array.tolist() for array in arrays)]
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> SubwordModel:
    """Load a model written by :func:`save_model`."""
    subwords, embeddings, weights, bias = read_parquet(
        spark, path, _MODEL_SCHEMA
    ).first()
    embeddings = np.array(embeddings).reshape(len(subwords), len(weights))
    return SubwordModel(
        np.array(subwords, np.int64).view(np.uint64),
        embeddings,
        np.array(weights),
        np.array(bias),
    )


def toxicity(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability (0 to 1) that a text is toxic. Null and empty texts score like a text of neutral words."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return map_texts(text, lambda: score, "double")


def score_documents(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id``, the :func:`toxicity` ``score`` and ``predicted`` (1 or 0) for every row, regardless of id.

    Empty input produces no rows, and other columns are ignored.
    """
    scored = documents.select("doc_id", toxicity("text", model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Filter out documents predicted to be toxic, keeping all columns."""
    return documents.filter(toxicity("text", model) < TOXICITY_THRESHOLD)
