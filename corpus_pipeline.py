"""Corpus pipeline: toxicity filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the data directory containing the labels and the
benchmark. All stages except the last preserve the input columns, regardless of their names.

Null or empty texts pass every filter and encode to zero tokens. Near-duplicate removal leaves one row per ``doc_id``;
rows with a null ID are retained. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from passbook.llm import byte_bpe, decontamination, jaccard_join, line_dedup, toxicity
from passbook.llm.queries import (
    read_corpus_table,
    train_toxicity_model,
    with_token_digests,
)
from passbook.sources.scratch import compute_once, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and update ``n_chars``. No documents are dropped."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and digests of the token IDs and decoded bytes."""
    return with_token_digests(
        byte_bpe.encode_and_decode(docs, byte_bpe.BpeModel.from_file())
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Results are written under ``out``, which defaults to a new shared scratch subdirectory. Reusing the ``out`` of an
    interrupted run resumes after its last completed stage, so use a new ``out`` when the inputs change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    out = out or scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = compute_once(spark, f"{out}/{name}", partial(stage, spark, docs, sf_dir))
    return docs
