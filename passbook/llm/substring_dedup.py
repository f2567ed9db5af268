"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

:mod:`passbook.llm.compact_windows` generates candidate span pairs with matching min-hashes. This module joins each
pair to its texts and verifies the passages within them by exact Jaccard similarity.

Each passage is compared with the first document that has its min-hashes, so a passage shared by a million documents
yields a million rows rather than one per pair. That first document may contain only part of the passage. Spans left
unresolved for this reason are matched exactly by hashing each run of ``min_words`` words. The first document may also
contain a variant below the similarity threshold, so :mod:`passbook.llm.shared_stretches` compares any text that is
still uncovered with all other documents that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    substring,
    transform,
)

from passbook.llm.arrays import (
    distinct,
    lookup_sorted,
    offsets_of,
    owners,
    run_offsets,
    sliding_minima,
)
from passbook.llm.census import run_map_reduce
from passbook.llm.columns import join_document_results, text_key
from passbook.llm.compact_windows import MAX_HASH_FUNCTIONS, WindowMatchJob
from passbook.llm.kernels import release_memory
from passbook.llm.shared_stretches import DenseSpanSearch, find_remaining_passages
from passbook.llm.words import Words, split_text_batches, rolling_hash
from passbook.operators.groups import OrderedGroups
from passbook.operators.joins import join_skewed
from passbook.sources.scratch import compute_once, materialize, scratch_folder

_DOCUMENT = ["doc_id", "text_key"]
_PASSAGE = [
    *_DOCUMENT,
    "start",
    "end",
    "n_words",
    "source_doc_id",
    "source_start",
    "source_end",
    "similarity",
]

# Schema for verified passages and groups of consecutive unresolved word runs; only groups set the last four columns.
# The runs in a group share the same minimum shingle hash (``anchor``), and the first run starts at ``word_no``.
_VERIFIED = (
    "doc_id bigint, text_key bigint, start bigint, end bigint, n_words bigint, source_doc_id bigint, "
    "source_start bigint, source_end bigint, similarity double, anchor bigint, word_no bigint, covered boolean, "
    "runs struct<run_hash: array<bigint>, start: array<int>, end: array<int>>"
)


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    similarity: float = 0.8,
    shingle_words: int = 5,
    hash_functions: int = 8,
    agreeing: int = 4,
) -> DataFrame:
    """Return one row per passage of at least ``min_words`` words that duplicates one from a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Each row has ``doc_id``, ``text_key``, the
    passage's ``start`` and ``end`` in code points, ``n_words``, the earlier passage's ``source_doc_id``,
    ``source_start`` and ``source_end``, and the Jaccard ``similarity`` of the two shingle sets. Passages may
    overlap.

    Every row is verified, and the rows cover every word of every ``min_words``-word run that also occurs under a
    smaller ``doc_id``. A near-duplicate candidate is compared with the first document that matches on ``agreeing`` of
    the ``hash_functions`` and, if duplicate words remain uncovered, with every distinct earlier span that contains at
    least a ``similarity`` fraction of its shingles.

    Null, empty and short texts, rows with a null ``doc_id`` and duplicates within one document produce no rows. Rows
    that share a ``doc_id`` count as one document, whose identical passages are listed once. Other columns are ignored.
    """
    if not (
        1 <= agreeing <= hash_functions <= MAX_HASH_FUNCTIONS
        and 1 <= shingle_words <= min_words
    ):
        raise ValueError(
            f"Need agreeing <= hash_functions <= {MAX_HASH_FUNCTIONS} and shingle_words <= min_words."
        )
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    match_job = WindowMatchJob(min_words, shingle_words, hash_functions, agreeing)
    verifier = _PassageVerifier(min_words, shingle_words, similarity)
    spark = documents.sparkSession
    known = compute_once(
        spark,
        scratch_folder(spark, "known"),
        lambda: _match_first_occurrences(texts, match_job, verifier),
    )
    search = DenseSpanSearch(
        min_words, shingle_words, similarity, verifier.passages, verifier.longest_gap
    )
    new_passages = find_remaining_passages(texts, known, search)
    return known.unionByName(_drop_nested_passages(new_passages, known))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from ``text``, keeping all rows and columns."""
    preceding = (
        Window.partitionBy(_DOCUMENT)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = passages.withColumn(
        "cut_until", coalesce(F.max("end").over(preceding), lit(0))
    )
    retained_spans = gaps.groupBy(_DOCUMENT).agg(
        sort_array(
            collect_list(expr("if(start > cut_until, struct(cut_until, start), NULL)"))
        ).alias("gaps"),
        F.max("end").alias("last_end"),
    )
    text = col("document.text")

    def extract_gap(gap: Column) -> Column:
        return substring(text, gap["cut_until"] + 1, gap["start"] - gap["cut_until"])

    deduped_text = concat(
        array_join(transform("gaps", extract_gap), ""),
        substr(text, col("last_end") + 1),
    )
    updated_document = col("document").withField("text", coalesce(deduped_text, text))
    return join_document_results(documents, retained_spans).select(
        inline(array(updated_document))
    )


def _match_first_occurrences(
    texts: DataFrame, match_job: WindowMatchJob, verifier: _PassageVerifier
) -> DataFrame:
    """Return passages that match the first document with their min-hashes, plus all remaining exact duplicates."""
    spans = materialize(run_map_reduce(texts, match_job), "stretches")

    sources = texts.toDF("source_doc_id", "source_text")
    excerpt = substring(
        "source_text", col("source_start") + 1, col("source_end") - col("source_start")
    )
    candidates = spans.filter("source_doc_id IS NOT NULL")
    by_source = OrderedGroups.profile(
        candidates, ["source_doc_id"], ["doc_id", "source_start"]
    )
    candidates = by_source.lookup(candidates, sources, "inner").withColumn(
        "source_text", excerpt
    )
    spans = candidates.unionByName(
        spans.filter("source_doc_id IS NULL"), allowMissingColumns=True
    )
    span = struct("start", "end", "source_doc_id", "source_start", "source_text")
    to_verify = texts.join(
        spans.groupBy("doc_id").agg(collect_list(span).alias("stretches")), "doc_id"
    )

    verified = materialize(
        to_verify.select("*", text_key()).mapInArrow(verifier.verify, _VERIFIED),
        "passages",
    )
    passages = verified.filter("anchor IS NULL").select(_PASSAGE).distinct()
    return passages.unionByName(
        _find_exact_repeats(verified.filter("anchor IS NOT NULL"), verifier.min_words)
    )


def _find_exact_repeats(run_groups: DataFrame, min_words: int) -> DataFrame:
    """Build passages from runs that occur in an earlier document, merging runs that are consecutive in both.

    A run fully covered by verified passages needs no row of its own, but may still be the source of a later one.
    Identical runs have the same anchor, so only groups with a duplicate anchor are exploded.
    """
    runs = _filter_uncovered_repeats(
        run_groups.select(*_DOCUMENT, "anchor", "word_no", "covered", "runs"), "anchor"
    )
    runs = runs.select("*", posexplode("runs.run_hash").alias("place", "run_hash"))
    bounds = [f"bigint(runs.{bound}[place]) AS {bound}" for bound in ("start", "end")]
    runs = runs.selectExpr(
        *_DOCUMENT, *bounds, "run_hash", "word_no + place AS word_no", "covered"
    )
    runs = _filter_uncovered_repeats(runs, "run_hash")
    first_runs = runs.groupBy("run_hash").agg(
        F.min(struct("doc_id", "word_no", "start", "end")).alias("source")
    )
    matches = join_skewed(runs, first_runs, "run_hash", "doc_id").filter(
        "doc_id > source.doc_id AND NOT covered"
    )
    matches = matches.withColumns(
        {
            "source_doc_id": col("source.doc_id"),
            "shift": expr("word_no - source.word_no"),
        }
    )
    alignment_keys = [*_DOCUMENT, "source_doc_id", "shift"]
    run_rank = dense_rank().over(Window.partitionBy(alignment_keys).orderBy("word_no"))
    merged = matches.groupBy(*alignment_keys, "word_no").agg(
        F.min(struct("start", "end", "source")).alias("run")
    )
    merged = merged.withColumn("passage", col("word_no") - run_rank).groupBy(
        *alignment_keys, "passage"
    )
    return merged.agg(
        F.min("run.start").alias("start"),
        F.max("run.end").alias("end"),
        (count("*") + min_words - 1).alias("n_words"),
        F.min("run.source.start").alias("source_start"),
        F.max("run.source.end").alias("source_end"),
        lit(1.0).alias("similarity"),
    ).select(_PASSAGE)


def _filter_uncovered_repeats(runs: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is uncovered in some document later than the first one that contains it."""
    key_flags = runs.groupBy(key).agg(
        expr("min(doc_id) < max(if(covered, NULL, doc_id)) AS several")
    )
    duplicate_keys = materialize(
        key_flags.filter("several").select(key), "repeated-runs"
    )
    return materialize(
        join_skewed(runs, duplicate_keys, key, "doc_id", "left_semi"), "runs"
    )


def _drop_nested_passages(new_passages: DataFrame, known: DataFrame) -> DataFrame:
    """Return the new passages that are not contained in any other passage, each with its earliest source."""
    source = struct("source_doc_id", "source_start", "source_end", "similarity")
    new_passages = new_passages.groupBy(*_DOCUMENT, "start", "end", "n_words").agg(
        F.min(source).alias("source")
    )
    new_passages = new_passages.selectExpr(
        "* EXCEPT (source)", "source.*", "true AS is_new"
    )
    combined = new_passages.unionByName(known.withColumn("is_new", lit(False)))
    window = Window.partitionBy(_DOCUMENT).orderBy("start", desc("end"), "is_new")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        combined.withColumn("reached", prev_max_end)
        .filter("is_new AND end > coalesce(reached, 0)")
        .select(_PASSAGE)
    )


@dataclass(frozen=True)
class _PassageVerifier:
    """Finds duplicate passages within candidate spans. Spans are half-open ranges of shingles."""

    min_words: int
    shingle_words: int
    similarity: float

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def longest_gap(self) -> int:
        return self.min_shingles // 2

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's verified passages and unresolved runs, flagging runs the passages fully cover."""
        for batch in split_text_batches(batches):
            yield from self._verify_batch(batch).to_batches()
        release_memory()

    def _verify_batch(self, batch: pa.RecordBatch) -> pa.Table:
        spans = batch["stretches"].flatten()
        words = Words.split(batch["text"])
        source_words = Words.split(spans.field("source_text"))
        shingles, source_shingles = (
            rolling_hash(side.hashes, self.shingle_words)
            for side in (words, source_words)
        )
        (start, end), (source_start, source_end) = (
            words.code_points(),
            source_words.code_points(),
        )
        word_rows = owners(words.offsets)
        span_rows = pc.list_parent_indices(batch["stretches"]).to_numpy()
        span_starts = (word_rows << 32 | start).searchsorted(
            span_rows << 32 | spans.field("start").to_numpy()
        )
        span_ends = (word_rows << 32 | end).searchsorted(
            span_rows << 32 | spans.field("end").to_numpy(), "right"
        )
        is_unresolved = (
            spans.field("source_doc_id").is_null().to_numpy(zero_copy_only=False)
        )
        overlap = self.shingle_words - 1

        matches, scores = [], []
        is_run_start, covered = np.zeros((2, len(start)), bool)
        for span_idx in np.flatnonzero(
            is_unresolved & (span_ends - span_starts >= self.min_words)
        ):
            is_run_start[
                span_starts[span_idx] : span_ends[span_idx] - self.min_words + 1
            ] = True
        for span_idx in np.flatnonzero(
            (source_words.counts > overlap)
            & (span_ends - span_starts >= self.min_words)
        ):
            base = span_starts[span_idx]
            source_base = source_words.offsets[span_idx]
            target = shingles[base : span_ends[span_idx] - overlap]
            source = source_shingles[
                source_base : source_words.offsets[span_idx + 1] - overlap
            ]
            for low, high, source_low, source_high, score in self.passages(
                target, source
            ):
                matches.append(
                    (
                        span_idx,
                        base + low,
                        base + high,
                        source_base + source_low,
                        source_base + source_high,
                    )
                )
                scores.append(score)
                covered[base + low : base + high + overlap] = True

        def build_span_columns(first: np.ndarray, last: np.ndarray) -> dict:
            document = {name: batch[name].take(word_rows[first]) for name in _DOCUMENT}
            return document | {
                "start": start[first],
                "end": end[last],
                "n_words": last - first + 1,
            }

        span_idx, low, high, source_low, source_high = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        source_offset = spans.field("source_start").take(span_idx).to_numpy()
        passages = build_span_columns(low, high + overlap - 1) | {
            "source_doc_id": spans.field("source_doc_id").take(span_idx),
            "source_start": source_offset + source_start[source_low],
            "source_end": source_offset + source_end[source_high + overlap - 1],
            "similarity": np.array(scores, np.float64),
        }
        run_starts = np.flatnonzero(is_run_start)
        covered_before = offsets_of(covered)
        is_covered = (
            covered_before[run_starts + self.min_words] - covered_before[run_starts]
            == self.min_words
        )
        anchor = sliding_minima(shingles, self.min_shingles)[run_starts].view(np.int64)
        run_hash = rolling_hash(words.hashes, self.min_words)[run_starts].view(np.int64)
        fields = (
            run_hash,
            start[run_starts].astype(np.int32),
            end[run_starts + self.min_words - 1].astype(np.int32),
        )
        offsets = run_offsets(
            anchor,
            is_covered,
            word_rows[run_starts],
            run_starts - np.arange(len(run_starts)),
        )
        first_idx = offsets[:-1]
        runs = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), field)
            for field in fields
        ]
        run_groups = build_span_columns(
            run_starts[first_idx], run_starts[offsets[1:] - 1] + self.min_words - 1
        ) | {
            "anchor": anchor[first_idx],
            "word_no": run_starts[first_idx]
            - words.offsets[word_rows[run_starts[first_idx]]],
            "covered": is_covered[first_idx],
            "runs": pa.StructArray.from_arrays(runs, ["run_hash", "start", "end"]),
        }
        return pa.concat_tables(
            [pa.table(passages), pa.table(run_groups)], promote_options="default"
        )

    def passages(
        self, target: np.ndarray, source: np.ndarray, wanted: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield the target span, source span and similarity of each duplicate passage.

        A chain of shared shingles that falls below the similarity threshold is split at its widest gap and retried.
        If ``wanted``, a boolean mask over the target shingles, is given, chains with no flagged shingle are skipped.
        """
        shared = np.flatnonzero(lookup_sorted(np.sort(source), target)[0])
        chains = _split_at_gaps(shared, self.longest_gap, self.min_shingles)
        while chains:
            chain = chains.pop()
            low, high = chain[0], chain[-1] + 1
            if high - low < self.min_shingles or not (
                wanted is None or wanted[low:high].any()
            ):
                continue
            has_gaps = len(chain) < high - low
            score, *bounds = self._best_match(
                distinct(target[low:high]), source, self.longest_gap if has_gaps else 0
            )
            if score >= self.similarity:
                yield low, high, *bounds, score
            elif has_gaps:
                gaps = np.diff(chain)
                widest = np.flatnonzero(gaps == gaps.max())
                chains += np.split(chain, [widest[len(widest) // 2] + 1])
            else:
                yield from self._exact_matches(target[low:high], source, low)

    def _best_match(
        self, passage: np.ndarray, source: np.ndarray, max_gap: int
    ) -> tuple[float, int, int]:
        """Return the Jaccard similarity and span of the source chain most similar to the shingle set ``passage``."""
        best = (0.0, 0, 0)
        shared = np.flatnonzero(lookup_sorted(passage, source)[0])
        for chain in _split_at_gaps(
            shared, max_gap, int(self.similarity * len(passage))
        ):
            candidate = distinct(source[chain[0] : chain[-1] + 1])
            n_shared = np.count_nonzero(lookup_sorted(passage, candidate)[0])
            if (score := n_shared / (len(passage) + len(candidate) - n_shared)) > best[
                0
            ]:
                best = (score, chain[0], chain[-1] + 1)
        return best

    def _exact_matches(
        self, target: np.ndarray, source: np.ndarray, target_offset: int
    ) -> Iterator[tuple]:
        """Yield exact matches within a target span whose shingles all occur in the source, but not contiguously."""
        source_runs, first_idx = np.unique(
            rolling_hash(source, self.min_shingles), return_index=True
        )
        is_shared, match_idx = lookup_sorted(
            source_runs, rolling_hash(target, self.min_shingles)
        )
        pos = target_offset + np.flatnonzero(is_shared)
        source_pos = first_idx[match_idx[is_shared]]
        offsets = run_offsets(pos - source_pos, pos - np.arange(len(pos)))
        for first, last in zip(offsets[:-1], offsets[1:] - 1):
            yield pos[first], pos[last] + self.min_shingles, source_pos[
                first
            ], source_pos[last] + self.min_shingles, 1.0


def _split_at_gaps(
    positions: np.ndarray, max_gap: int, min_span: int
) -> list[np.ndarray]:
    """Split sorted positions wherever more than ``max_gap`` are missing, keeping parts spanning ``min_span`` or more."""
    if not len(positions):
        return []
    bounds = [
        0,
        *(np.flatnonzero(positions[1:] - positions[:-1] > max_gap + 1) + 1).tolist(),
        len(positions),
    ]
    parts = (positions[low:high] for low, high in zip(bounds, bounds[1:]))
    return [part for part in parts if part[-1] - part[0] + 1 >= min_span]
