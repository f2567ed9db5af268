"""Find shingles shared between text spans. Shingles that occur in the same set of spans get the same ``crowd`` id."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passbook.llm.arrays import distinct, to_list_array, owners, run_offsets
from passbook.llm.census import records
from passbook.llm.words import Words

# Merge function for each per-shingle statistic. ``crowd`` is the XOR of the ids of the spans containing the shingle.
_MERGE_UFUNCS = {"crowd": np.bitwise_xor, "holders": np.add, "first_doc_id": np.minimum}
_STATS_FIELDS = [(name, "i8") for name in _MERGE_UFUNCS]


@dataclass(frozen=True)
class SharedShingleJob:
    """Finds runs of ``shared`` shingles with the same ``crowd`` id in each text span, keyed by ``stretch``.

    Each run has its offset (``place``) and ``length`` in shingles, its ``crowd`` id, the number of spans containing
    its shingles (``holders``) and the lowest document id among those spans (``first_doc_id``).
    """

    shingle_words: int

    question = np.dtype([("shingle", "u8"), *_STATS_FIELDS])
    reply = np.dtype(_STATS_FIELDS)
    schema = (
        "stretch bigint, doc_id bigint, text_bytes bigint, "
        "shared array<struct<place: bigint, length: bigint, crowd: bigint, holders: bigint, first_doc_id: bigint>>"
    )

    def ask(
        self, batch: pa.RecordBatch, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Emit one request per distinct shingle, in sorted order, with its statistics pre-aggregated over the batch."""
        shingles, offsets = Words.split(batch["text"]).shingles(self.shingle_words)
        keys = {name: batch[name].to_numpy() for name in ("stretch", "doc_id")}
        keys["text_bytes"] = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        unique_shingles, inverse = np.unique(shingles, return_inverse=True)
        shingle_idx, row = np.divmod(
            distinct(inverse * len(batch) + owners(offsets)), len(batch)
        )
        stats = {
            "crowd": keys["stretch"][row],
            "holders": np.ones_like(row),
            "first_doc_id": keys["doc_id"][row],
        }
        requests = records(
            self.question,
            shingle=unique_shingles,
            **_merge_stats(stats, run_offsets(shingle_idx)),
        )
        bucket_ids = (unique_shingles >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
        return requests, bucket_ids, (keys, offsets, inverse.astype(np.uint32))

    def answer(
        self, requests: np.ndarray, batch_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate each shingle's statistics across all batches, and return them in request order."""
        order = np.argsort(requests["shingle"])
        sorted_requests = requests.take(order)
        inverse = np.empty_like(order)
        group_offsets = run_offsets(sorted_requests["shingle"])
        inverse[order] = owners(group_offsets)
        return (
            records(self.reply, **_merge_stats(sorted_requests, group_offsets)).take(
                inverse
            ),
            batch_ids,
        )

    def conclude(
        self, responses: np.ndarray, bucket_ids: np.ndarray, local_state: tuple
    ) -> pa.Table:
        """Split each text into runs. Buckets are range-partitioned by shingle, so responses are in request order."""
        keys, offsets, inverse = local_state
        stats = responses.take(inverse)
        row = owners(offsets)
        run_bounds = run_offsets(row, *[stats[name] for name in _MERGE_UFUNCS])
        is_shared = stats["holders"][run_bounds[:-1]] > 1
        run_starts = run_bounds[:-1][is_shared]
        shared = {
            "place": run_starts - offsets[row[run_starts]],
            "length": np.diff(run_bounds)[is_shared],
        }
        shared = pa.record_batch(
            shared | {name: stats[name][run_starts] for name in _MERGE_UFUNCS}
        ).to_struct_array()
        return pa.table(
            keys | {"shared": to_list_array(row[run_starts], shared, len(offsets) - 1)}
        )


def _merge_stats(
    stats: np.ndarray | dict[str, np.ndarray], group_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        name: ufunc.reduceat(stats[name], group_offsets[:-1])
        for name, ufunc in _MERGE_UFUNCS.items()
    }
