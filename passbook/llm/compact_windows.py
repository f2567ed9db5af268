"""Generate near-duplicate passage candidates using compact windows.

For a given hash function, the Cartesian tree of a text has the token with the minimum hash at its root, and the trees
of the tokens before and after it as children. A node is a *compact window*: every subsequence that lies within the
node's span and contains the node's token has that token as its min-hash. Only about ``2n / t`` nodes span ``t`` tokens
or more, and they represent all subsequences of that length or longer (Peng, Wang and Deng, "Near-Duplicate Sequence
Search at Scale for Large Language Model Memorization Evaluation", 2023).

Two similar passages have the same min-hash under most hash functions, so they are found where enough pairs of windows
with equal min-hashes overlap in both texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from passbook.llm.arrays import lookup_sorted, owners, run_offsets, sliding_minima
from passbook.llm.census import records
from passbook.llm.words import Words, mix64
from passbook.operators.search import nearest_at_least

_POSITION_MASK = (1 << 32) - 1

# The low byte of a window's min-hash stores the index of its hash function.
MAX_HASH_FUNCTIONS = 256

_WINDOW_DTYPE = [("min_hash", "u8"), ("doc_id", "i8"), ("start", "i4"), ("end", "i4")]


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, root and end positions of every Cartesian tree node spanning at least ``min_length`` tokens.

    The roots are the sliding-window minima for that length, and each spans up to the nearest smaller token on either
    side (its ancestors). With this approach a deep tree, such as that of a repetitive text, costs no more than a
    shallow one. Tokens are ordered by the high 32 bits of their hash, with ties broken from left to right.
    """
    sort_keys = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - min_length + 1, 0)
    minima = sliding_minima(sort_keys, min_length)
    within_text = np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
    minima = minima[within_text[: len(minima)]]
    nodes = minima[run_offsets(minima)[:-1]]
    root = (nodes & np.uint64(_POSITION_MASK)).astype(np.int64)
    text_idx = offsets.searchsorted(root, "right") - 1
    node_idx = np.arange(len(root))
    left = np.append(root, -1)[nearest_at_least(~nodes, node_idx, ~nodes)]
    right = np.append(root[::-1], len(hashes))[
        nearest_at_least(~nodes[::-1], node_idx, ~nodes[::-1])
    ][::-1]
    return (
        np.maximum(left + 1, offsets[text_idx]),
        root,
        np.minimum(right, offsets[text_idx + 1]),
    )


def find_overlaps(
    group: np.ndarray, start: np.ndarray, end: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Return the group, start and end of each maximal span covered by at least ``min_depth`` intervals of one group."""
    events = np.sort(
        np.concatenate([(group << 32 | start) << 1, (group << 32 | end) << 1 | 1])
    )
    boundaries = (
        events[np.diff(np.cumsum(1 - 2 * (events & 1)) >= min_depth, prepend=False)]
        >> 1
    )
    return (
        boundaries[0::2] >> 32,
        boundaries[0::2] & _POSITION_MASK,
        boundaries[1::2] & _POSITION_MASK,
    )


@dataclass(frozen=True)
class WindowMatchJob:
    """Matches each window to that of the first document with the same min-hash, and merges the matched intervals.

    Each result row pairs a span of one document with a span of an earlier one that matches under at least ``agreeing``
    of the ``hash_functions``. A row with a null source is an ambiguous span: all its min-hashes occur elsewhere, so it
    may duplicate a document other than those where they first occur. Offsets are in code points.
    """

    min_words: int
    shingle_words: int
    hash_functions: int
    agreeing: int

    question = np.dtype([*_WINDOW_DTYPE, ("repeated", "?")])
    reply = np.dtype(
        [
            *_WINDOW_DTYPE,
            ("source_doc_id", "i8"),
            ("source_start", "i4"),
            ("source_end", "i4"),
        ]
    )
    schema = "doc_id bigint, start int, end int, source_doc_id bigint, source_start int, source_end int"

    def ask(
        self, batch: pa.RecordBatch, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emit the batch's first window per min-hash as a request, and keep the remaining windows as local state."""
        windows = self._windows(batch)
        hash_offsets = run_offsets(windows["min_hash"])
        requests = windows.take(hash_offsets[:-1])
        requests["repeated"] = np.diff(hash_offsets) > 1
        bucket_ids = (requests["min_hash"] >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
        return requests, bucket_ids, np.delete(windows, hash_offsets[:-1])

    def answer(
        self, requests: np.ndarray, batch_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each window whose min-hash occurs in multiple documents with the window of the first such document."""
        order = np.argsort(requests["min_hash"])
        hash_counts = np.diff(run_offsets(requests["min_hash"][order]))
        shared_idx = order[
            np.repeat(hash_counts > 1, hash_counts) | requests["repeated"][order]
        ]
        shared_idx = shared_idx[
            np.lexsort(
                (requests["doc_id"][shared_idx], requests["min_hash"][shared_idx])
            )
        ]
        windows = requests.take(shared_idx)
        merged = _merge_document_windows(windows)
        sources = merged.take(merged["min_hash"].searchsorted(windows["min_hash"]))
        return (
            self._paired(windows, sources["doc_id"], sources["start"], sources["end"]),
            batch_ids[shared_idx],
        )

    def conclude(
        self, responses: np.ndarray, bucket_ids: np.ndarray, local_windows: np.ndarray
    ) -> pa.Table:
        """Merge the intervals of the batch's shared windows into candidate and ambiguous spans."""
        responses = responses.take(np.argsort(responses["min_hash"]))
        lookup = responses.take(
            responses["min_hash"].searchsorted(local_windows["min_hash"])
        )
        local_pairs = self._paired(
            local_windows,
            lookup["source_doc_id"],
            lookup["source_start"],
            lookup["source_end"],
        )
        shared = np.concatenate([responses, local_pairs])
        doc_ids, doc_idx = np.unique(shared["doc_id"], return_inverse=True)
        is_later = shared["source_doc_id"] != shared["doc_id"]
        later = shared[is_later]

        source_ids, source_idx = np.unique(later["source_doc_id"], return_inverse=True)
        pair_keys, pair_idx = np.unique(
            doc_idx[is_later] << 32 | source_idx, return_inverse=True
        )
        targets, start, end = self._agreed(
            pair_idx, later["min_hash"], later["start"], later["end"], self.agreeing
        )
        sources = self._agreed(
            pair_idx,
            later["min_hash"],
            later["source_start"],
            later["source_end"],
            self.agreeing,
        )
        sources, source_start, source_end = np.stack(sources)[
            :, lookup_sorted(targets, sources[0])[0]
        ]
        candidates = {
            "doc_id": doc_ids[pair_keys[sources] >> 32],
            "start": start[targets.searchsorted(sources)].astype(np.int32),
            "end": end[targets.searchsorted(sources, "right") - 1].astype(np.int32),
            "source_doc_id": source_ids[pair_keys[sources] & _POSITION_MASK],
            "source_start": source_start.astype(np.int32),
            "source_end": source_end.astype(np.int32),
        }

        all_shared = self._agreed(
            doc_idx,
            shared["min_hash"],
            shared["start"],
            shared["end"],
            self.hash_functions,
        )
        any_earlier = find_overlaps(doc_idx[is_later], later["start"], later["end"], 1)
        span_docs, start, end = self._long_enough(
            *find_overlaps(*map(np.concatenate, zip(all_shared, any_earlier)), 2)
        )
        ambiguous = {
            "doc_id": doc_ids[span_docs],
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
        return pa.concat_tables(
            [pa.table(candidates), pa.table(ambiguous)], promote_options="default"
        )

    def _windows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the windows of a batch sorted by ``doc_id``, and return them ordered by min-hash and document."""
        words = Words.split(batch["text"])
        shingles, offsets = words.shingles(self.shingle_words)
        word_start, word_end = words.code_points()
        shingle_to_text = owners(offsets)
        doc_ids = batch["doc_id"].to_numpy()
        word_shift = words.offsets - offsets
        multipliers = mix64(
            np.arange(1, self.hash_functions + 1, dtype=np.uint64)
        ) | np.uint64(1)
        window_chunks = []
        for hash_idx, multiplier in enumerate(multipliers):
            hashes = shingles * multiplier
            start, root, end = find_compact_windows(
                hashes, offsets, self.min_words - self.shingle_words + 1
            )
            text_idx = shingle_to_text[root]
            window_chunks.append(
                records(
                    self.question,
                    min_hash=mix64(hashes[root]) * np.uint64(MAX_HASH_FUNCTIONS)
                    + np.uint64(hash_idx),
                    doc_id=doc_ids[text_idx],
                    start=word_start[start + word_shift[text_idx]],
                    end=word_end[end + word_shift[text_idx] + self.shingle_words - 2],
                    repeated=False,
                )
            )
        windows = np.concatenate(window_chunks)
        return _merge_document_windows(
            windows.take(np.lexsort((windows["doc_id"], windows["min_hash"])))
        )

    def _paired(
        self,
        windows: np.ndarray,
        doc_id: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        window_fields = {name: windows[name] for name, _ in _WINDOW_DTYPE}
        return records(
            self.reply,
            **window_fields,
            source_doc_id=doc_id,
            source_start=start,
            source_end=end,
        )

    def _agreed(
        self,
        group: np.ndarray,
        min_hash: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        min_matches: int,
    ) -> tuple[np.ndarray, ...]:
        """Return each group's spans covered by windows from at least ``min_matches`` distinct hash functions."""
        hash_idx = (min_hash % np.uint64(MAX_HASH_FUNCTIONS)).astype(np.int64)
        composite_key, start, end = find_overlaps(
            group * self.hash_functions + hash_idx, start, end, 1
        )
        return self._long_enough(
            *find_overlaps(
                composite_key // self.hash_functions, start, end, min_matches
            )
        )

    def _long_enough(
        self, group: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        meets_min_length = end - start >= 2 * self.min_words - 1
        return group[meets_min_length], start[meets_min_length], end[meets_min_length]


def _merge_document_windows(windows: np.ndarray) -> np.ndarray:
    """Merge sorted windows with the same min-hash and document into a single window that spans them all."""
    group_starts = run_offsets(windows["min_hash"], windows["doc_id"])[:-1]
    merged = windows.take(group_starts)
    merged["start"] = np.minimum.reduceat(windows["start"], group_starts)
    merged["end"] = np.maximum.reduceat(windows["end"], group_starts)
    return merged
