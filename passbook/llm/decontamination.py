"""Measure and remove overlap between a corpus and evaluation benchmarks using :mod:`passbook.llm.winnowing`.

A small benchmark is indexed once and broadcast, so the corpus is read once and never shuffled. A larger benchmark
uses a shuffle join on the fingerprints of both sides. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from passbook.llm.arrays import distinct, to_list_array, offsets_of, owners
from passbook.llm.columns import join_document_results, text_key
from passbook.llm.kernels import Kernel, map_texts
from passbook.llm.winnowing import FingerprintIndex, fingerprints, split_words
from passbook.llm.words import split_text_batches
from passbook.operators.joins import join_skewed
from passbook.sources.scratch import materialize

# Maximum benchmark size to broadcast. The broadcast index is about twice the size of the benchmark.
BROADCAST_BENCHMARK_BYTES = 16 * 2**20
_ITEM_BYTES = 32

_DOCUMENT_KEYS = ["doc_id", "text_key"]


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BENCHMARK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` and ``contaminated`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each ``benchmark`` item is
    split into n-grams of ``window`` words, or used whole if it is shorter. A document word counts as a hit if it lies
    within an occurrence of any such n-gram. A document is contaminated if it has at least one hit and at least
    ``min_percent`` percent of its words are hits. ``item_ids`` are deduplicated and sorted as strings.

    Null text has no words in either input. Items with a null id produce hits but are not listed. Rows with a null or
    duplicate ``doc_id`` are each evaluated on their own text. An empty benchmark produces no hits. Other columns are
    ignored.
    """
    overlaps_df = _compute_overlaps(
        documents.select("doc_id", "text"), benchmark, window, broadcast_bytes
    )
    metrics_df = overlaps_df.select("document.doc_id", "n_words", "n_hit", "item_ids")
    return metrics_df.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`measure_contamination` flags as contaminated, preserving all columns."""
    return (
        _compute_overlaps(documents, benchmark, window, broadcast_bytes)
        .filter(~_is_contaminated(min_percent))
        .select("document.*")
    )


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``n_words``, ``n_hit`` and ``item_ids``."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    size_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws("", "item_id", "text")) + _ITEM_BYTES)
        ).first()[0]
        or 0
    )
    return (
        _overlaps_by_broadcast
        if size_bytes <= broadcast_bytes
        else _overlaps_by_shuffle
    )(documents, items, window)


def _overlaps_by_broadcast(
    documents: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    table = items.toArrow().sort_by("item_id")
    ids = table["item_id"].combine_chunks().dictionary_encode()
    payload = (
        vars(FingerprintIndex.build(table["text"], window)),
        ids.indices.fill_null(-1).to_numpy(),
        ids.dictionary,
    )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(payload)

    def create_kernel() -> Kernel:
        index_fields, id_codes, id_dictionary = broadcast_index.value
        index = FingerprintIndex(**index_fields)

        def measure_overlap(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            is_hit, text_idx, item_idx = index.match(words)
            pair_keys = distinct(
                (text_idx << 32 | id_codes[item_idx])[id_codes[item_idx] >= 0]
            )
            item_ids = to_list_array(
                pair_keys >> 32,
                id_dictionary.take(pair_keys.astype(np.uint32)),
                len(texts),
            )
            fields = [
                words.counts,
                np.diff(offsets_of(is_hit)[words.offsets]),
                item_ids,
            ]
            return pa.StructArray.from_arrays(fields, ["n_words", "n_hit", "item_ids"])

        return measure_overlap

    overlap = map_texts(
        "text",
        create_kernel,
        "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>>",
    )
    return documents.select(
        struct("*").alias("document"), overlap.alias("overlap")
    ).select("document", "overlap.*")


def _overlaps_by_shuffle(
    documents: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    texts_df = documents.select("doc_id", text_key(), "text")
    items = items.withColumn("item_key", xxhash64("item_id", "text")).distinct()

    def index_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            index = FingerprintIndex.build(batch["text"], window)
            for guarantee, (hashes, word_idx) in index.tiers.items():
                yield _build_fingerprint_batch(
                    batch.select(["item_key"]).take(index.item_of(word_idx)),
                    guarantee,
                    hashes,
                )

    fingerprint_ddl = "guarantee bigint, fingerprint bigint"
    index_df = materialize(
        items.mapInArrow(index_items, f"item_key bigint, {fingerprint_ddl}").distinct(),
        "fingerprints",
    )
    guarantees = [
        row.guarantee for row in index_df.select("guarantee").distinct().collect()
    ]

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            for guarantee in guarantees:
                hashes, word_idx = fingerprints(words, guarantee)
                yield _build_fingerprint_batch(
                    batch.select(_DOCUMENT_KEYS).take(owners(words.offsets)[word_idx]),
                    guarantee,
                    hashes,
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each text is matched against every item in its batch; any additional hits this produces are also valid.
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            item_texts = batch["item_text"].dictionary_encode()
            is_hit, text_idx, item_idx = FingerprintIndex.build(
                item_texts.dictionary, window
            ).match(words)
            hit_idx = np.flatnonzero(is_hit)
            hit_rows = owners(words.offsets)[hit_idx]
            result = batch.select([*_DOCUMENT_KEYS, "item_id"])
            result = result.append_column(
                "hit",
                to_list_array(hit_rows, hit_idx - words.offsets[hit_rows], len(batch)),
            )
            yield result.take(
                text_idx[item_idx == item_texts.indices.to_numpy()[text_idx]]
            )

    key_ddl = f"doc_id {dict(texts_df.dtypes)['doc_id']}, text_key bigint"
    pairs_df = texts_df.mapInArrow(
        fingerprint_texts, f"{key_ddl}, {fingerprint_ddl}"
    ).join(index_df, ["guarantee", "fingerprint"])
    pairs_df = materialize(
        pairs_df.select(struct(*_DOCUMENT_KEYS).alias("key"), "item_key").distinct(),
        "pairs",
    )
    pairs_df = join_skewed(
        pairs_df, items.withColumnRenamed("text", "item_text"), "item_key", "key"
    )
    pairs_df = pairs_df.join(
        texts_df.distinct().withColumn("key", struct(*_DOCUMENT_KEYS)), "key"
    ).drop("key", "item_key")
    hits_df = pairs_df.mapInArrow(
        verify_candidates, f"{key_ddl}, item_id string, hit array<bigint>"
    ).withColumn("hit", explode("hit"))
    hits_df = hits_df.groupBy(_DOCUMENT_KEYS).agg(
        size(collect_set("hit")).cast("bigint").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_words = map_texts(
        "document.text",
        lambda: lambda batch: pa.array(split_words(batch).counts),
        "bigint",
    )
    return join_document_results(documents, hits_df).select(
        "document",
        n_words.alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _build_fingerprint_batch(
    key_batch: pa.RecordBatch, guarantee: int, hashes: np.ndarray
) -> pa.RecordBatch:
    with_guarantee = key_batch.append_column(
        "guarantee", pa.array(np.full(len(hashes), guarantee))
    )
    return with_guarantee.append_column("fingerprint", pa.array(hashes.view(np.int64)))
