"""Find duplicate passages whose source is not the first document to contain their MinHash values.

A passage and its source both lie in *dense spans* (``stretches``), where a high fraction of shingles occur more than
once. A map-reduce job over all shingles finds these spans, and exact copies are deduplicated to the earliest document.
If a span shares a shingle with an earlier document and no known passage covers it, the span is paired with every
earlier span that contains that shingle and enough of its others. Candidate generation is exhaustive, not hash-sampled.

Shingles that occur in the same spans form a *shingle group* (``crowd``) and are looked up once. Each span probes only
as many of its rarest groups as are needed to reach every possible source (prefix filtering), so a common line or
passage alone does not generate pairs. Pairs are compared in tiles of bounded size. Searches for the same sources form
a *family* and share tiles, which limits how many blocks each source is replicated to. The number of pairs is quadratic
in the size of a cluster of near-duplicates that remain uncovered.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from passbook.llm.arrays import (
    distinct,
    lookup_sorted,
    offsets_of,
    owners,
    concat_ranges,
    run_offsets,
)
from passbook.llm.census import run_map_reduce
from passbook.llm.columns import text_key
from passbook.llm.crowds import SharedShingleJob
from passbook.llm.words import TEXT_BATCH_BYTES, Words, split_text_batches, rolling_hash
from passbook.operators.joins import broadcast_if_small, join_skewed
from passbook.sources.scratch import compute_once, materialize, scratch_folder

_DOCUMENT = ["doc_id", "text_key"]
_KEYS = {name: pa.int64() for name in _DOCUMENT}
_EXCERPT = _KEYS | {"start": pa.int64(), "text": pa.string()}
_NUMBERS = pa.list_(pa.int64())
_MARKS = pa.list_(pa.bool_())

_SPANS = pa.schema(_KEYS | {"lows": _NUMBERS, "highs": _NUMBERS})
_STRETCHES = pa.schema(_EXCERPT | {"wording": pa.int64(), "uncovered": _MARKS})
_SEARCHES = pa.schema(
    _EXCERPT
    | {"family": pa.int64(), "crowds": _NUMBERS, "probes": _NUMBERS, "wanted": _MARKS}
)
_PLACES = ("start", "end", "n_words", "source_doc_id", "source_start", "source_end")
_PASSAGES = pa.schema(
    _KEYS | dict.fromkeys(_PLACES, pa.int64()) | {"similarity": pa.float64()}
)

# Target text size of each block. A tile pairs one block of searches with one block of their sources.
_SEARCH_BYTES = TEXT_BATCH_BYTES
_BLOCK_BYTES = 2 * TEXT_BATCH_BYTES
_MIN_BLOCKS = 3

# Nearly all pairs in a large family are compared, so it gets dedicated blocks capped at roughly this much text.
_FAMILY_BYTES = TEXT_BATCH_BYTES // 8

# A search scans its sources in growing batches: the initial batch size, and the approximate shingle limit per batch.
_FIRST_SOURCES = 16
_STEP_SHINGLES = 2**18

# Takes search shingles, source shingles and the wanted mask; yields each passage's span, source span and similarity.
VerifyFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, int, int, int, float]]
]

# Floating-point tolerance, so rounding does not reject a span that is exactly at the minimum density.
_SLACK = 1e-4


def dense_spans(
    mask: np.ndarray, min_length: int, min_density: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return merged starts and ends of ``mask`` spans that meet the minimum length and density, with both ends true."""
    return _dense_spans_from_positions(np.flatnonzero(mask), min_length, min_density)


def find_remaining_passages(
    texts: DataFrame, known: DataFrame, search: DenseSpanSearch
) -> DataFrame:
    """Return verified passages with repeated words not covered by ``known``. The result may contain duplicates."""
    spark, texts = texts.sparkSession, texts.select("*", text_key())
    folder = scratch_folder(spark, "distinct-stretches")
    stretches = compute_once(
        spark, folder, lambda: _find_distinct_dense_spans(texts, known, search)
    )
    shared = run_map_reduce(
        stretches.select("stretch", "doc_id", "text"),
        SharedShingleJob(search.shingle_words),
    )
    shared = materialize(shared.dropDuplicates(["stretch"]), "shared-shingles")
    later_spans_df = shared.where("array_min(shared.first_doc_id) < doc_id").select(
        "stretch", "shared"
    )
    uncovered_df = stretches.where("array_contains(uncovered, true)").join(
        later_spans_df, "stretch"
    )
    searches = uncovered_df.mapInArrow(search.plan, from_arrow_schema(_SEARCHES))
    searches = materialize(
        searches.withColumn("stretch", xxhash64(*_DOCUMENT, "start")), "searches"
    )
    tiles = _tiles(searches, stretches.select("stretch", *_EXCERPT), shared)
    return tiles.applyInArrow(
        lambda tile: search.compare(tile), from_arrow_schema(_PASSAGES)
    )


def _tiles(searches: DataFrame, stretches: DataFrame, shared: DataFrame) -> GroupedData:
    """Group rows by search block and source block, replicating a search to the tiles with a shingle group it probes."""
    probes_df = _assign_search_blocks(searches).withColumn("crowd", explode("crowds"))
    sources_df, num_tiles = _assign_source_blocks(probes_df, shared)
    tile_groups_df = sources_df.selectExpr(
        "ours", "theirs", "explode(crowds) AS crowd"
    ).distinct()
    matched_df = probes_df.join(tile_groups_df, ["ours", "crowd"])

    def replicate(df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        assignments_df = assignments_df.groupBy("stretch").agg(
            collect_set(struct("ours", "theirs")).alias("tiles")
        )
        return df.join(assignments_df, "stretch").selectExpr(
            "* EXCEPT (stretch, tiles)", "inline(tiles)"
        )

    tiled_df = replicate(searches.drop("family", "crowds"), matched_df).unionByName(
        replicate(stretches, sources_df), allowMissingColumns=True
    )
    # Tiles are compute-heavy relative to their size, so their partitions must not be coalesced.
    num_partitions = max(
        int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_tiles
    )
    return tiled_df.repartition(num_partitions, "ours", "theirs").groupBy(
        "ours", "theirs"
    )


def _assign_search_blocks(searches: DataFrame) -> DataFrame:
    """Assign each search a block ID, ``ours``. Small families are hash-bucketed whole, and large ones are salted."""
    sizes_df = searches.selectExpr(
        "stretch", "doc_id", "family", "crowds", "octet_length(text) AS text_bytes"
    )
    families_df = materialize(
        sizes_df.groupBy("family").agg(F.sum("text_bytes").alias("family_bytes")),
        "families",
    )
    total_bytes = families_df.agg(F.sum("family_bytes")).first()[0] or 0
    num_splits = ceil(col("family_bytes") / _FAMILY_BYTES)
    bucket = pmod(
        xxhash64("family"), lit(max(-(-total_bytes // _SEARCH_BYTES), _MIN_BLOCKS))
    )
    block_id = (
        when(num_splits > 1, xxhash64("family", pmod("stretch", num_splits)))
        .otherwise(bucket)
        .alias("ours")
    )
    blocks_df = join_skewed(sizes_df, families_df, "family", "stretch").select(
        "stretch", "doc_id", "crowds", block_id
    )
    return materialize(blocks_df, "search-blocks")


def _assign_source_blocks(
    probes_df: DataFrame, shared: DataFrame
) -> tuple[DataFrame, int]:
    """Return the probed ``crowds`` and source block ID ``theirs`` per source and search block, plus the tile count."""
    groups_df = probes_df.groupBy("crowd", "ours").agg(F.max("doc_id").alias("by"))
    groups_df = materialize(
        groups_df.groupBy("crowd").agg(
            collect_list(struct("ours", "by")).alias("blocks")
        ),
        "probed",
    )
    sources_df = shared.selectExpr(
        "stretch",
        "doc_id",
        "text_bytes",
        "explode(array_distinct(shared.crowd)) AS crowd",
    )
    sources_df = join_skewed(sources_df, groups_df, "crowd", "stretch").select(
        "*", inline("blocks")
    )
    sources_df = sources_df.where(col("doc_id") < col("by")).groupBy(
        "stretch", "text_bytes", "ours"
    )
    sources_df = materialize(
        sources_df.agg(collect_list("crowd").alias("crowds")), "sources"
    )
    num_blocks = greatest(ceil(F.sum("text_bytes") / _BLOCK_BYTES), lit(_MIN_BLOCKS))
    counts_df = materialize(
        sources_df.groupBy("ours").agg(num_blocks.alias("blocks")), "source-blocks"
    )
    sources_df = sources_df.join(broadcast_if_small(counts_df), "ours").withColumn(
        "theirs", pmod("stretch", "blocks")
    )
    return sources_df, counts_df.agg(F.sum("blocks")).first()[0] or 0


def _find_distinct_dense_spans(
    texts: DataFrame, known: DataFrame, search: DenseSpanSearch
) -> DataFrame:
    """Return the dense spans that have no word-for-word copy in an earlier document, each with the ID ``stretch``."""
    coverage_df = known.groupBy(_DOCUMENT).agg(
        collect_list(array("start", "end")).alias("covers")
    )
    spans_df = materialize(
        run_map_reduce(texts, search).join(coverage_df, _DOCUMENT, "left"),
        "dense-spans",
    )
    stretches = texts.join(spans_df, _DOCUMENT).mapInArrow(
        search.excerpt, from_arrow_schema(_STRETCHES)
    )
    stretches = materialize(
        stretches.withColumn("stretch", xxhash64(*_DOCUMENT, "start")),
        "dense-stretches",
    )
    first_docs_df = materialize(
        stretches.groupBy("wording").agg(F.min("doc_id").alias("first_doc_id")),
        "wordings",
    )
    stretches = join_skewed(stretches, first_docs_df, "wording", "stretch").where(
        "doc_id = first_doc_id"
    )
    return stretches.drop("wording", "first_doc_id")


@dataclass(frozen=True)
class DenseSpanSearch:
    """Map-reduce job that finds dense spans, plus the Arrow kernels that process them. Spans are shingle ranges.

    ``longest_gap`` is the longest run of unmatched source shingles that ``verify`` bridges in a passage with gaps.
    """

    min_words: int
    shingle_words: int
    similarity: float
    verify: VerifyFn
    longest_gap: int

    # 31 bits of the shingle hash, then one bit flagging a duplicate within the batch. A collision can only widen a span.
    question = np.dtype("u4")
    reply = np.dtype("?")
    schema = "doc_id bigint, text_key bigint, lows array<bigint>, highs array<bigint>"

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_common(self) -> int:
        return math.ceil(self.similarity * self.min_shingles - _SLACK)

    def ask(
        self, batch: pa.RecordBatch, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Map step: emit one request per distinct shingle in the batch."""
        shingles, offsets = Words.split(batch["text"]).shingles(self.shingle_words)
        is_emitted, is_repeated = _mark_distinct_and_repeated(shingles)
        bucket = (shingles[is_emitted] >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
        bucket = bucket.astype(np.min_scalar_type(num_buckets))
        keys = {name: batch[name].to_numpy() for name in _DOCUMENT}
        state = keys, offsets, bucket, np.packbits([is_emitted, is_repeated], axis=1)
        return (
            shingles[is_emitted].astype(np.uint32) << 1 | is_repeated[is_emitted],
            bucket,
            state,
        )

    def answer(
        self, requests: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce step: return whether each shingle occurs more than once, in request order."""
        return (
            _mark_distinct_and_repeated(requests >> 1)[1] | (requests & 1).astype(bool),
            batch,
        )

    def conclude(
        self, responses: np.ndarray, bucket: np.ndarray, state: tuple
    ) -> pa.Table:
        """Return the dense spans of each text, omitting texts that have none."""
        keys, offsets, request_buckets, flags = state
        is_emitted, is_shared = np.unpackbits(flags, axis=1, count=offsets[-1]).astype(
            bool
        )
        is_shared[
            np.flatnonzero(is_emitted)[np.argsort(request_buckets, kind="stable")]
        ] = responses
        records = []
        for row in np.flatnonzero(
            np.diff(offsets_of(is_shared)[offsets]) >= self.min_common
        ):
            lows, highs = dense_spans(
                is_shared[offsets[row] : offsets[row + 1]],
                self.min_common,
                self.similarity,
            )
            if len(lows):
                records.append(
                    {name: keys[name][row] for name in _DOCUMENT}
                    | {"lows": lows, "highs": highs}
                )
        return pa.Table.from_pylist(records, _SPANS)

    def excerpt(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract each span's text, a hash of its shingles, and a mask of shingles with a word no passage covers."""
        overlap = self.shingle_words - 1
        for batch in split_text_batches(batches):
            words, records = Words.split(batch["text"]), []
            (shingles, offsets), bounds = words.shingles(self.shingle_words), np.stack(
                words.code_points()
            )
            for i, row in enumerate(batch.to_pylist()):
                start, end = bounds[:, words.offsets[i] : words.offsets[i + 1]]
                is_uncovered_word = np.ones(len(start), bool)
                for covered_range in row["covers"] or ():
                    is_uncovered_word[slice(*start.searchsorted(covered_range))] = False
                uncovered_before = offsets_of(is_uncovered_word)
                uncovered = (
                    uncovered_before[self.shingle_words :]
                    > uncovered_before[: -self.shingle_words]
                )
                for low, high in zip(row["lows"], row["highs"]):
                    span = {
                        "start": start[low],
                        "text": row["text"][start[low] : end[high + overlap - 1]],
                        "wording": xxhash.xxh3_64_intdigest(
                            shingles[offsets[i] :][low:high]
                        )
                        - 2**63,
                        "uncovered": uncovered[low:high],
                    }
                    records.append(row | span)
            yield pa.RecordBatch.from_pylist(records, _STRETCHES)

    def plan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a search for each subspan that is dense in shingles from earlier documents and not yet covered."""
        for batch in split_text_batches(batches):
            words, records = Words.split(batch["text"]), []
            start, end = words.code_points()
            for i, row in enumerate(batch.select(list(_EXCERPT)).to_pylist()):
                uncovered = batch["uncovered"][i].values.to_numpy(zero_copy_only=False)
                run_starts, run_lengths, *run_stats = map(
                    np.asarray, batch["shared"][i].values.flatten()
                )
                _, frequencies, first_doc_id = shingle_stats = np.zeros(
                    (len(run_stats), len(uncovered)), np.int64
                )
                shingle_stats[:, concat_ranges(run_starts, run_lengths)] = np.repeat(
                    run_stats, run_lengths, axis=1
                )
                frequencies[first_doc_id >= row["doc_id"]] = 0
                seen_earlier = frequencies > 0
                wanted = uncovered & seen_earlier
                for low, high in zip(
                    *dense_spans(seen_earlier, self.min_shingles, self.similarity)
                ):
                    if wanted[low:high].any():
                        first, last = words.offsets[i] + (
                            low,
                            high + self.shingle_words - 2,
                        )
                        subspan = {
                            "start": row["start"] + start[first],
                            "text": row["text"][start[first] : end[last]],
                        }
                        records.append(
                            row
                            | subspan
                            | self._lookups(
                                *shingle_stats[:, low:high], wanted[low:high]
                            )
                        )
            yield pa.RecordBatch.from_pylist(records, _SEARCHES)

    def _lookups(
        self,
        crowd: np.ndarray,
        holders: np.ndarray,
        first_doc_id: np.ndarray,
        wanted: np.ndarray,
    ) -> dict:
        """Select shingle groups (``crowds``) that reach every source of a span, and one position in each (``probes``).

        ``wanted`` marks shingles that still need a source. Their groups are used unless a prefix of the rarest groups
        has a lower total frequency (``holders``). That prefix is the shortest whose removal leaves no wanted shingle
        in a dense span. ``family`` is the document where most of the span's shingles first appeared, weighted by
        frequency; it only affects partitioning.
        """
        shared_pos = np.flatnonzero(holders)
        groups, first_idx, group_idx = np.unique(
            crowd[shared_pos], return_index=True, return_inverse=True
        )
        frequencies = holders[shared_pos[first_idx]]
        rank = np.full(len(crowd), -1)
        frequency_order = np.lexsort((groups, frequencies))
        rank[shared_pos] = np.argsort(frequency_order)[group_idx]

        def is_sufficient_prefix(prefix_length: int) -> bool:
            remaining_before = offsets_of(wanted & (rank >= prefix_length))
            low, high = dense_spans(
                rank >= prefix_length, self.min_shingles, self.similarity
            )
            return bool(np.all(remaining_before[low] == remaining_before[high]))

        wanted_groups = distinct(group_idx[wanted[shared_pos]])
        rarest_groups = frequency_order[
            : bisect_left(range(len(groups)), True, key=is_sufficient_prefix)
        ]
        probes = min(
            wanted_groups, rarest_groups, key=lambda indices: frequencies[indices].sum()
        )
        families, family_idx = np.unique(first_doc_id[shared_pos], return_inverse=True)
        family = families[
            np.bincount(
                family_idx, np.minimum(holders[shared_pos], frequencies[probes].max())
            ).argmax()
        ]
        return {
            "family": family,
            "crowds": groups[probes],
            "probes": shared_pos[first_idx[probes]],
            "wanted": wanted,
        }

    def compare(self, tile: pa.Table) -> pa.Table:
        """Compare each search in a tile with its sources, earliest first, while they can cover a wanted shingle."""
        is_search = tile["wanted"].is_valid()
        overlap = self.shingle_words - 1
        searches = tile.filter(is_search)
        sources = tile.filter(pc.invert(is_search)).sort_by(
            [(name, "ascending") for name in (*_DOCUMENT, "start")]
        )
        search_spans, source_spans = (
            _ShingledSpan.of(table, self.shingle_words) for table in (searches, sources)
        )
        index = _SourceShingleIndex(source_spans)
        source_ids = sources["doc_id"].to_numpy()
        records = []
        for i, (row, search_span) in enumerate(
            zip(searches.select(_DOCUMENT).to_pylist(), search_spans)
        ):
            probes, wanted = (
                np.array(searches[name][i].values) for name in ("probes", "wanted")
            )
            shingle_ids = index.numbers_of(search_span.shingles)
            candidates = index.holders_of(shingle_ids[probes])
            candidates = candidates[source_ids[candidates] < row["doc_id"]]
            for source, positions in self._dense_matches(
                search_span.shingles, shingle_ids, wanted, index, candidates
            ):
                source_span = source_spans[source]
                window = slice(positions[0], positions[-1] + 1)
                passages = self.verify(
                    search_span.shingles[window], source_span.shingles, wanted[window]
                )
                for low, high, source_low, source_high, score in passages:
                    low = positions[0] + low
                    high = positions[0] + high
                    if wanted[low:high].any():
                        wanted[low:high] = False
                        passage_fields = (
                            search_span.start[low],
                            search_span.end[high - 1],
                            high - low + overlap,
                        )
                        source_fields = (
                            source_ids[source],
                            source_span.start[source_low],
                            source_span.end[source_high - 1],
                        )
                        records.append(
                            row
                            | dict(zip(_PLACES, passage_fields + source_fields))
                            | {"similarity": score}
                        )
        return pa.Table.from_pylist(records, _PASSAGES)

    def _dense_matches(
        self,
        shingles: np.ndarray,
        shingle_ids: np.ndarray,
        wanted: np.ndarray,
        index: _SourceShingleIndex,
        candidates: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the candidate and matched search positions for each dense match that still has a wanted shingle."""
        cumulative_cost = offsets_of(index.lengths[candidates] + len(shingle_ids))
        cursor = 0
        (distinct_before, repeats_before), seen_alignments = (
            map(offsets_of, _mark_distinct_and_repeated(shingles)),
            set(),
        )
        while cursor < len(candidates) and wanted.any():
            batch_end = min(
                4 * cursor + _FIRST_SOURCES,
                cumulative_cost.searchsorted(cumulative_cost[cursor] + _STEP_SHINGLES),
            )
            sources = candidates[cursor:batch_end]
            cursor = batch_end
            position_matrix = index.places_in(sources, shingle_ids)
            is_match = position_matrix >= 0
            row, search_pos = np.nonzero(
                is_match & is_match[:, wanted].any(axis=1, keepdims=True)
            )
            source_pos = position_matrix[row, search_pos]
            repeats = [
                repeats_before[search_pos + offset]
                + index.repeats_before[source_pos + offset]
                for offset in (0, 1)
            ]
            matches = _ShingleMatches(
                row,
                search_pos,
                source_pos,
                distinct_before[search_pos],
                distinct_before[search_pos + 1],
                *repeats,
            )
            for low, high, is_ambiguous in zip(*self._promising(matches, wanted)):
                positions = search_pos[low:high]
                if not wanted[positions].any():
                    continue
                if not is_ambiguous:
                    # A source with the same alignment as an earlier one cannot yield new passages.
                    alignment = xxhash.xxh3_128_digest(
                        np.append(positions, source_pos[low:high] - source_pos[low])
                    )
                    if alignment in seen_alignments:
                        continue
                    seen_alignments.add(alignment)
                yield sources[row[low]], positions

    def _promising(
        self, matches: _ShingleMatches, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return dense match ranges, pruning those where no span with a wanted shingle can be similar enough.

        Two upper bounds on similarity prune most pairs in a near-duplicate cluster before verification. A range is
        flagged as *ambiguous* if it contains a repeated shingle or its matches are not sequential in both texts.
        """
        # Flatten all candidates' positions onto one axis, with a stride large enough that no dense span crosses two.
        min_density = max(self.similarity, 1 / len(wanted))
        stride = int(2 * len(wanted) / min_density) + len(wanted)
        flat_positions = matches.row * stride + matches.place
        wanted_before = offsets_of(wanted)
        starts, ends = _dense_spans_from_positions(
            flat_positions, self.min_shingles, min_density
        )
        lows = flat_positions.searchsorted(starts)
        highs = flat_positions.searchsorted(ends)
        if min_density > self.similarity or not len(starts):
            return lows, highs, np.ones(len(lows), bool)

        def stays_dense(gap_penalties: np.ndarray) -> np.ndarray:
            low, high = _dense_spans_from_positions(
                flat_positions,
                self.min_shingles,
                min_density,
                offsets_of(gap_penalties),
            )
            low = low[wanted_before[low % stride] < wanted_before[high % stride]]
            return low.searchsorted(starts) < low.searchsorted(ends)

        # For unambiguous ranges, the positions alone determine the size of every union.
        source_gaps = np.diff(matches.there) - 1
        is_sequential = (source_gaps >= 0) & (
            source_gaps <= self.longest_gap * (np.diff(flat_positions) > 1)
        )
        jumps = offsets_of(~is_sequential)
        last = highs - 1
        is_ambiguous = (jumps[lows] < jumps[last]) | (
            matches.repeats_before[lows] < matches.repeats_after[last]
        )
        keep = stays_dense(source_gaps * is_sequential) | is_ambiguous
        if is_ambiguous.any():
            # No passage can bridge a gap with too many distinct shingles even relative to the pair's full intersection.
            num_common = np.bincount(
                matches.row, matches.distinct_after - matches.distinct_before
            )[matches.row[1:]]
            num_missing = matches.distinct_before[1:] - matches.distinct_after[:-1]
            keep &= stays_dense(
                stride
                * (num_common + _SLACK < min_density * (num_common + num_missing))
            )
        return lows[keep], highs[keep], is_ambiguous[keep]


class _ShingleMatches(NamedTuple):
    """Shingle matches for a search: candidate index (``row``), search position (``place``), source position (``there``).

    Two cumulative counts are stored before and after each match: distinct search shingles, and repeats in either text.
    """

    row: np.ndarray
    place: np.ndarray
    there: np.ndarray
    distinct_before: np.ndarray
    distinct_after: np.ndarray
    repeats_before: np.ndarray
    repeats_after: np.ndarray


class _ShingledSpan(NamedTuple):
    """A span's shingles, with the start and end offset of each in its document."""

    shingles: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, stretches: pa.Table, width: int) -> list[_ShingledSpan]:
        spans = []
        for batch in split_text_batches(stretches.to_batches()):
            words = Words.split(batch["text"])
            shingles, base_offsets = rolling_hash(words.hashes, width), np.repeat(
                batch["start"].to_numpy(), words.counts
            )
            start, end = (
                (base_offsets + offsets).astype(np.int32)
                for offsets in words.code_points()
            )
            for low, high in zip(words.offsets, words.offsets[1:] - width + 1):
                spans.append(
                    cls(shingles[low:high], start[low:high], end[width - 1 :][low:high])
                )
        return spans


class _SourceShingleIndex:
    """Inverted index of a tile's source shingles. IDs follow sort order, with one sentinel ID for unknown shingles."""

    def __init__(self, stretches: list[_ShingledSpan]) -> None:
        self.lengths = np.array([len(span.shingles) for span in stretches])
        self._offsets = offsets_of(self.lengths)
        shingles = np.concatenate([span.shingles for span in stretches])
        self._shingles, self._numbers = np.unique(shingles, return_inverse=True)
        shingle_ids, positions = np.divmod(
            np.sort(self._numbers * len(shingles) + np.arange(len(shingles))),
            len(shingles),
        )
        sources = owners(self._offsets)[positions]
        is_repeated = np.ones(len(shingles), bool)
        runs = run_offsets(shingle_ids, sources)
        is_repeated[positions[runs[:-1]]] = np.diff(runs) > 1
        self.repeats_before = offsets_of(is_repeated)
        self._holder = sources[runs[:-1]]
        self._first_holder = offsets_of(
            np.bincount(shingle_ids[runs[:-1]], minlength=len(self._shingles) + 1)
        )
        self._column = np.zeros(len(self._shingles) + 1, np.int64)

    def numbers_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the ID of each shingle."""
        return np.where(*lookup_sorted(self._shingles, shingles), len(self._shingles))

    def holders_of(self, shingle_ids: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the sources that contain any of the shingles."""
        starts = self._first_holder[shingle_ids]
        has_match = np.zeros(len(self.lengths), bool)
        has_match[
            self._holder[
                concat_ranges(starts, self._first_holder[shingle_ids + 1] - starts)
            ]
        ] = True
        return np.flatnonzero(has_match)

    def places_in(self, sources: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
        """Return a source-by-shingle matrix of positions in the concatenation of all sources, or -1 where absent."""
        width = len(shingle_ids) + 1
        lengths = self.lengths[sources]
        positions = concat_ranges(self._offsets[sources], lengths)
        # Column 0 collects the shingles that were not requested.
        self._column[shingle_ids] = np.arange(1, width)
        search_columns = self._column[shingle_ids]
        source_columns = self._column[self._numbers[positions]]
        self._column[shingle_ids] = 0
        position_matrix = np.full(len(sources) * width, -1)
        position_matrix[
            np.repeat(np.arange(0, len(position_matrix), width), lengths)
            + source_columns
        ] = positions
        return position_matrix.reshape(-1, width).take(search_columns, axis=1)


def _dense_spans_from_positions(
    positions: np.ndarray,
    min_length: int,
    min_density: float,
    cumulative_penalty: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`dense_spans` from sorted positions. Penalties lower a span's density without adding length."""
    surplus = np.arange(len(positions)) - min_density * (positions + cumulative_penalty)
    start_idx = (-np.minimum.accumulate(surplus)).searchsorted(
        -(surplus + 1 - min_density + _SLACK)
    )
    is_long = positions + 1 - positions[start_idx] >= min_length
    low = np.minimum.accumulate(positions[start_idx[is_long]][::-1])[::-1]
    high = positions[is_long] + 1
    is_boundary = np.ones(len(low) + 1, bool)
    is_boundary[1:-1] = low[1:] > high[:-1]
    return low[is_boundary[:-1]], high[is_boundary[1:]]


def _mark_distinct_and_repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of duplicated values."""
    order = np.argsort(values)
    runs = run_offsets(values[order])
    is_representative, is_repeated = np.zeros((2, len(values)), bool)
    is_representative[order[runs[:-1]]] = True
    is_repeated[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
    return is_representative, is_repeated
