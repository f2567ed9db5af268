"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Each block of candidates is sorted along every dimension. A query scans each list from the end given by the sign of its
component, scores every vector it encounters, and stops once the upper bound for unseen vectors falls below its k-th
best score. Every query block searches every candidate block, and the per-block results are merged.

The scan terminates early when a few dimensions dominate the score. For vectors spread evenly over many dimensions it
visits nearly all candidates, at the cost of one matrix multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, least, lit, row_number

from passbook.llm.arrays import distinct

# Number of queries that scan the lists together and share the candidates that any of them encounters.
_QUERIES_PER_SCAN = 128

# Scores that overflow a bigint are clamped to +/-_MAX_SCORE. The minimum bigint is the sentinel for no result.
_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantised to
    ``floor(scale * x)``, and the score is the exact integer inner product, clamped to the bigint range.
    Ties go to the smaller ``vec_id``, and a query never matches its own id.

    Rows with a null id or vector, or a null or non-finite component, are skipped. Shorter vectors are zero-padded.
    Duplicate candidates are listed once per occurrence, duplicate queries are answered once, and different vectors
    with the same id are ranked separately. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)
    n_query_blocks, n_candidate_blocks = (
        max(-(-df.count() // block_rows), 1) for df in (queries, candidates)
    )
    # Collapse duplicate rows into a count, capped at k because no more can appear in a query's results.
    candidates = candidates.groupBy("vec_id", "embedding").agg(
        least(count("*"), lit(k)).alias("copies")
    )
    replicated_queries = queries.selectExpr(
        "*",
        "xxhash64(embedding) AS query_key",
        f"pmod(hash(vec_id, embedding), {n_query_blocks}) AS query_block",
        f"explode(sequence(0, {n_candidate_blocks - 1})) AS candidate_block",
    )
    replicated_candidates = candidates.selectExpr(
        "*",
        f"pmod(hash(vec_id, embedding), {n_candidate_blocks}) AS candidate_block",
        f"explode(sequence(0, {n_query_blocks - 1})) AS query_block",
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, k, scale)

    blocks = replicated_queries.unionByName(
        replicated_candidates, allowMissingColumns=True
    ).groupBy("query_block", "candidate_block")
    matches = blocks.applyInArrow(
        search, "query_id bigint, query_key bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Index over vectors ordered by ``ids``, with one sorted list per dimension. ``scored`` counts inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` vectors, in descending score order."""
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        unseen = np.ones(len(self.ids), bool)
        depth = 0
        while len(active) and unseen.any():
            weights, rows = queries[active], slice(
                depth, depth := min(2 * depth + 1, len(self.ids))
            )
            # Sorted access: read the next entries from a list's high end for positive weights, else from its low end.
            chunks = (
                self.order[::-1][rows, (weights > 0).any(axis=0)],
                self.order[rows, (weights <= 0).any(axis=0)],
            )
            new_idx = np.concatenate([chunk.ravel() for chunk in chunks])
            new_idx = distinct(new_idx[unseen[new_idx]])
            unseen[new_idx] = False

            # Random access: compute the full score of every newly seen vector.
            scores = _as_bigint(weights @ self.vectors[new_idx].T)
            scores[query_ids[active, None] == self.ids[new_idx]] = _NO_SCORE
            self.scored += scores.size
            top_ids[active], top_scores[active] = _merge(
                top_ids[active], top_scores[active], self.ids[new_idx], scores
            )

            # An unseen vector could win a tie with a smaller id, so the bound must fall strictly below the k-th score.
            frontier = np.where(
                weights > 0, self.values[-depth], self.values[depth - 1]
            )
            active = active[
                _as_bigint((weights * frontier).sum(axis=1)) >= top_scores[active, -1]
            ]
        return top_ids, top_scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "cast(vec_id AS bigint) AS vec_id",
        "cast(embedding AS array<double>) AS embedding",
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _search_block(block: pa.Table, k: int, scale: int) -> pa.Table:
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _quantise(block["embedding"].combine_chunks(), scale)
    copies = block["copies"].fill_null(0).to_numpy()
    query_idx = np.flatnonzero(copies == 0)
    candidate_idx = np.repeat(np.arange(len(block)), copies)
    index = SortedLists(ids[candidate_idx], vectors[candidate_idx])
    top_ids, scores = np.zeros((2, len(query_idx), k), np.int64)
    for start in range(0, len(query_idx), _QUERIES_PER_SCAN):
        batch = slice(start, start + _QUERIES_PER_SCAN)
        top_ids[batch], scores[batch] = index.search(
            ids[query_idx[batch]], vectors[query_idx[batch]], k
        )
    is_match = scores != _NO_SCORE
    row_idx = np.repeat(query_idx, is_match.sum(axis=1))
    keys = block["query_key"].take(row_idx)
    return pa.table(
        {
            "query_id": ids[row_idx],
            "query_key": keys,
            "vec_id": top_ids[is_match],
            "score": scores[is_match],
        }
    )


def _quantise(embeddings: pa.ListArray, scale: int) -> np.ndarray:
    """Quantise embeddings to an integer-valued matrix: doubles if every inner product stays exact, else Python ints."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = embeddings.flatten().to_numpy()
    width = max(lengths.max(), 1)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    if np.abs(matrix).max() < (np.sqrt(2.0**53 / width) - 1) / scale:
        return np.floor(scale * matrix)
    return np.frompyfunc(
        lambda x: int(x) * scale if x.is_integer() else int(np.floor(scale * x)), 1, 1
    )(matrix)


def _as_bigint(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)


def _merge(
    top_ids: np.ndarray, top_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new ``scores`` into each query's current top-k results. ``ids`` must be in ascending order."""
    k = top_scores.shape[1]
    query_idx = np.arange(len(top_scores))
    all_ids, all_scores = [top_ids], [top_scores]
    for _ in range(min(k, len(ids))):
        max_idx = scores.argmax(axis=1)
        all_ids.append(ids[max_idx])
        all_scores.append(scores[query_idx, max_idx])
        scores[query_idx, max_idx] = _NO_SCORE
    all_ids = np.column_stack(all_ids)
    all_scores = np.column_stack(all_scores)
    top_k_idx = np.lexsort((all_ids, ~all_scores))[:, :k]
    return np.take_along_axis(all_ids, top_k_idx, axis=1), np.take_along_axis(
        all_scores, top_k_idx, axis=1
    )
