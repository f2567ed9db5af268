"""Corpus jobs that read Parquet tables and write to a new output directory: ``python -m passbook.llm JOB ...``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, inline

from passbook.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    jaccard_join,
    line_dedup,
    secret_scan,
    substring_dedup,
    threshold_search,
    toxicity,
    warc,
)
from passbook.sources.tables import write_new_table


def cut_repeated_passages(
    spark: SparkSession,
    documents: str,
    out: str,
    min_words: int = 50,
    similarity: float = 0.8,
) -> None:
    """Write the repeated ``passages`` and the ``documents`` with those passages removed."""
    corpus = spark.read.parquet(documents)
    passages = write_new_table(
        substring_dedup.find_repeated_passages(corpus, min_words, similarity),
        f"{out}/passages",
    )
    substring_dedup.remove_passages(corpus, passages).write.parquet(f"{out}/documents")


def drop_repeated_lines(
    spark: SparkSession, documents: str, out: str, min_chars: int = 10
) -> None:
    """Remove lines that appear in an earlier document and write the result."""
    line_dedup.drop_repeated_lines(
        spark.read.parquet(documents), min_chars
    ).write.parquet(out)


def drop_near_duplicates(
    spark: SparkSession, documents: str, out: str, percent: int = 80
) -> None:
    """Write one document per near-duplicate group."""
    jaccard_join.drop_near_duplicates(
        spark.read.parquet(documents), percent
    ).write.parquet(out)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, out: str, window: int = 13
) -> None:
    """Filter out documents contaminated by benchmark data and write the rest."""
    corpus = spark.read.parquet(documents)
    benchmark_items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(corpus, benchmark_items, window).write.parquet(
        out
    )


def learn_toxicity(spark: SparkSession, documents: str, labels: str, out: str) -> None:
    """Train a toxicity model on labelled documents and save it."""
    model = toxicity.learn_toxicity(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    toxicity.save_model(spark, model, out)


def drop_toxic(spark: SparkSession, documents: str, model: str, out: str) -> None:
    """Filter out documents that a saved model classifies as toxic and write the rest."""
    toxicity.drop_toxic(
        spark.read.parquet(documents), toxicity.load_model(spark, model)
    ).write.parquet(out)


def find_secrets(spark: SparkSession, documents: str, out: str) -> None:
    """Write the document id, kind and span of every detected secret."""
    secret_scan.find_secrets(spark.read.parquet(documents)).select(
        "doc_id", inline("secrets")
    ).write.parquet(out)


def tokenize(
    spark: SparkSession, documents: str, out: str, ranks: str | None = None
) -> None:
    """Write each document's token ids."""
    byte_bpe.encode_documents(
        spark.read.parquet(documents), byte_bpe.BpeModel.from_file(ranks)
    ).write.parquet(out)


def format_chats(spark: SparkSession, conversations: str, out: str) -> None:
    """Write conversations as training text with a loss mask. Turns may have typed ``parts`` or plain ``text``."""
    turns = spark.read.parquet(conversations)
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", chat_format.text_parts("text"))
    chat_format.format_conversations(turns).write.parquet(out)


def archive_pages(
    spark: SparkSession, pages: str, out: str, min_payload_bytes: int = 0
) -> None:
    """Write pages to WARC archives with deduplicated payloads."""
    captures = spark.read.parquet(pages).select(
        "page_id", "url", col("html").alias("payload")
    )
    warc.write_archives(captures, out, min_payload_bytes)


def search(
    spark: SparkSession, queries: str, candidates: str, out: str, k: int = 5
) -> None:
    """Write the top ``k`` candidates for each query vector, ranked by inner product."""
    threshold_search.find_top_k_matches(
        spark.read.parquet(queries), spark.read.parquet(candidates), k
    ).write.parquet(out)


JOBS: dict[str, Callable] = {
    "cut-repeated-passages": cut_repeated_passages,
    "drop-repeated-lines": drop_repeated_lines,
    "drop-near-duplicates": drop_near_duplicates,
    "decontaminate": decontaminate,
    "learn-toxicity": learn_toxicity,
    "drop-toxic": drop_toxic,
    "find-secrets": find_secrets,
    "tokenize": tokenize,
    "format-chats": format_chats,
    "archive-pages": archive_pages,
    "deduplicate-archives": warc.deduplicate_archives,
    "search": search,
}
