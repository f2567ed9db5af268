"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are found and verified in count-vector R-trees (:mod:`passbook.llm.count_tree`). The corpus is too large for one
tree, so documents are first partitioned into overlapping *cells* such that every similar pair shares at least one:

- Prefix filtering: with shingles sorted by ascending document frequency, two similar sets share a shingle in roughly
  the first fifth of both. That shingle is also in the first ninth of the smaller set, so only that prefix is *indexed*.
- A shingle's cell is keyed by the first document that contains it. Near duplicates are therefore replicated to a few
  cells rather than one per shingle, and a document whose prefix has only unique shingles is assigned to none.

Exact duplicates are merged beforehand, and large cells are processed in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    least,
    min_by,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from passbook.llm.arrays import to_list_array, offsets_of, owners, run_offsets
from passbook.llm.census import records, run_map_reduce
from passbook.llm.count_tree import CountTree, TokenSets, build_postings
from passbook.llm.words import Words, mix64
from passbook.operators.components import label_components
from passbook.operators.joins import join_skewed
from passbook.sources.scratch import materialize

# Approximate word limit per tile side, which a single long text may exceed. Each text also adds a fixed overhead.
TILE_WORDS = 500_000
_TEXT_WORDS = 250

# Tile size is capped at the average workload per shuffle partition, but that cap never falls below this minimum.
_MIN_TILE_WORDS = 25_000


def group_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace and compared with A-Z lowercased. A text's set is its distinct shingles, or
    its whole word sequence if it is shorter than one shingle. Two documents match if their Jaccard similarity is at
    least ``percent`` percent. Already connected pairs are skipped, so a very large group of near duplicates is
    processed in linear time.

    A null text or one without words has an empty set and no matches. A row with a null ``doc_id`` has no matches and
    a null component. Rows that share a ``doc_id`` are one document, which can match through any of their texts. Other
    columns are ignored.
    """
    join = _JaccardJoin(percent, shingle_words, tile_words)
    profiles = join.profile(documents)
    distinct_profiles = _deduplicate_profiles(profiles)
    join = join.sized_for(distinct_profiles)
    members = join.fill_cells(documents, distinct_profiles)
    canonical_ids = distinct_profiles.filter("copies > 1").selectExpr(
        "digest", "doc_id AS low"
    )
    duplicates = join_skewed(
        profiles.filter("size(cells) > 0"), canonical_ids, "digest", "doc_id"
    ).filter("doc_id > low")
    edges = join.link(_split_cells(members), "doc_id")
    components = label_components(
        edges.unionByName(duplicates.selectExpr("doc_id AS high", "low"))
    )

    chunked = members.filter("chunks > 1")
    if (
        not chunked.isEmpty()
        and not (
            tasks := _plan_cross_chunk_tasks(_with_components(chunked, components))
        ).isEmpty()
    ):
        components = label_components(
            join.link(join.tiles(tasks), "component_id").union(components)
        )
    return _with_components(profiles.select("doc_id", "n_shingles"), components)


def similar_pairs(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return similar pairs of distinct texts: ``doc_id``, a smaller ``other_doc_id``, ``n_shared`` and ``n_either``.

    Exact duplicates are represented by their smallest id. Matching follows :func:`group_near_duplicates`. Prefer that
    function for groups with thousands of near duplicates, since the number of pairs grows quadratically.
    """
    join = _JaccardJoin(percent, shingle_words, tile_words)
    distinct_profiles = _deduplicate_profiles(join.profile(documents))
    join = join.sized_for(distinct_profiles)
    members = join.fill_cells(documents, distinct_profiles)
    tasks = members.selectExpr(
        "*",
        "0 AS task",
        "explode(if(indexed, array(true, false), array(false))) AS in_tree",
    )
    return join.pair(join.tiles(tasks)).distinct()


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. All rows with a null ``doc_id`` are kept.
    """
    groups = group_near_duplicates(documents, percent, shingle_words)
    with_ids = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("document")
    )
    deduplicated = with_ids.join(
        groups.filter("doc_id != component_id"), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("document.text"))
    )
    deduplicated = (
        deduplicated.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


@dataclass(frozen=True)
class _JaccardJoin:
    """The stages of the similarity join and their shared parameters."""

    percent: int
    shingle_words: int
    tile_words: int

    def profile(self, documents: DataFrame) -> DataFrame:
        """Materialize one row per document with its word count, shingle count and cell assignments."""
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100.")
        return materialize(
            run_map_reduce(
                _with_text_digest(documents),
                _PrefixFilterJob(self.percent, self.shingle_words),
            ),
            "profiles",
        )

    def sized_for(self, distinct_profiles: DataFrame) -> _JaccardJoin:
        """Return a copy of this join with tiles small enough to use all shuffle partitions."""
        num_partitions = int(
            distinct_profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        words_per_partition = (
            distinct_profiles.agg(
                F.sum((col("n_words") + _TEXT_WORDS) * size("cells"))
            ).first()[0]
            or 0
        ) // num_partitions
        return replace(
            self,
            tile_words=min(self.tile_words, max(words_per_partition, _MIN_TILE_WORDS)),
        )

    def fill_cells(
        self, documents: DataFrame, distinct_profiles: DataFrame
    ) -> DataFrame:
        """Materialize one row, including the text, per distinct text and cell in which it may have a match."""
        weight = (col("n_words") + _TEXT_WORDS).alias("weight")
        members = distinct_profiles.select(
            "doc_id", "digest", "own_share", weight, inline("cells")
        )
        cells = members.groupBy("cell").agg(
            self._part_count().alias("chunks"),
            min_by("doc_id", struct("own_share", "doc_id")).alias("pivot"),
            expr("count(*) > 1 AND any(indexed) AS has_pairs"),
        )
        members = join_skewed(
            members, cells.filter("has_pairs"), "cell", "doc_id"
        ).drop("own_share", "has_pairs")
        return materialize(
            members.join(_with_text_digest(documents), ["doc_id", "digest"]).drop(
                "digest"
            ),
            "cells",
        )

    def tiles(self, tasks: DataFrame) -> DataFrame:
        """Split each cell's tasks into tiles, one per combination of tree-side and probe-side partition."""
        tasks = tasks.withColumn("job", struct("cell", "task"))
        partition_counts = tasks.groupBy("job").agg(
            self._part_count(col("in_tree")).alias("trees"),
            self._part_count(~col("in_tree")).alias("probers"),
        )
        partition_expr = "pmod(hash(doc_id), if(in_tree, trees, probers))"
        tiled = join_skewed(
            tasks, partition_counts.filter("trees > 0 AND probers > 0"), "job", "doc_id"
        )
        tiled = tiled.selectExpr(
            "*",
            f"{partition_expr} AS own",
            "explode(sequence(0, if(in_tree, probers, trees) - 1)) AS other",
        )
        tile_expr = (
            "array(task, if(in_tree, own, other), if(in_tree, other, own)) AS tile"
        )
        return tiled.selectExpr("*", tile_expr, "NOT in_tree AS probes")

    def link(self, tiles: DataFrame, label_col: str) -> DataFrame:
        """Return ``high``/``low`` edges between labels with the same connectivity as each tile's similar pairs."""

        def find_edges(tile: pa.Table) -> pa.Table:
            tree, is_probe = self._plant(tile)
            old_labels = tile["label"].to_numpy()
            labels = old_labels.copy()
            # Probe with the pivot first: it is the most likely cluster center, so most other pairs can then be skipped.
            for probe_mask in (
                (is_probe & tile["is_pivot"].to_numpy(), is_probe) if tree else ()
            ):
                for probe, member, _ in tree.similar(
                    np.flatnonzero(probe_mask), labels
                ):
                    low, high = sorted((labels[probe], labels[member]))
                    labels[labels == high] = low
            return pa.table(
                {
                    "high": old_labels[old_labels != labels],
                    "low": labels[old_labels != labels],
                }
            )

        return _apply_per_tile(tiles, label_col, find_edges, "high bigint, low bigint")

    def pair(self, tiles: DataFrame) -> DataFrame:
        """Return all similar pairs in each tile."""
        columns = ["doc_id", "other_doc_id", "n_shared", "n_either"]

        def find_pairs(tile: pa.Table) -> pa.Table:
            tree, is_probe = self._plant(tile)
            ids, matches = tile["label"].to_numpy(), []
            for *pair, overlap in (
                tree.similar(np.flatnonzero(is_probe), ids) if tree else ()
            ):
                matches.append(
                    (
                        ids[pair].max(),
                        ids[pair].min(),
                        overlap,
                        tree.sets.sizes[pair].sum() - overlap,
                    )
                )
            return pa.table(
                list(np.array(matches, np.int64).reshape(-1, len(columns)).T), columns
            )

        return _apply_per_tile(
            tiles, "doc_id", find_pairs, ", ".join(f"{name} bigint" for name in columns)
        )

    def _plant(self, tile: pa.Table) -> tuple[CountTree | None, np.ndarray]:
        """Build a tile's tree (``None`` if no texts are indexed) and return it with the probe-side mask."""
        sets = TokenSets(
            *Words.split(tile["text"]).shingles(self.shingle_words, keep_short=True),
            self.percent,
        )
        indexed = np.flatnonzero(tile["in_tree"].to_numpy())
        return CountTree.build(sets, indexed) if len(indexed) else None, tile[
            "probes"
        ].to_numpy()

    def _part_count(self, condition: Column | None = None) -> Column:
        weight = col("weight") if condition is None else when(condition, col("weight"))
        return least(ceil(F.sum(weight) / self.tile_words), count(weight)).cast("int")


def _with_text_digest(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"), "text", unhex(sha2("text", 256)).alias("digest")
    )


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return one profile per distinct text assigned to at least one cell, keyed by its smallest id."""
    assigned = profiles.filter("doc_id IS NOT NULL AND size(cells) > 0")
    first_values = [
        first(name).alias(name) for name in ("n_words", "own_share", "cells")
    ]
    merged = assigned.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_values
    )
    return materialize(merged, "originals")


def _split_cells(members: DataFrame) -> DataFrame:
    """Split each cell into chunks for self-joining, replicating the pivot to every chunk to connect them."""
    tile_expr = "explode(if(doc_id = pivot, sequence(0, chunks - 1), array(pmod(hash(doc_id), chunks)))) AS tile"
    return members.selectExpr("*", tile_expr, "indexed AS in_tree", "true AS probes")


def _plan_cross_chunk_tasks(members: DataFrame) -> DataFrame:
    """Plan the remaining cross-chunk comparisons: every pair with a text outside its cell's largest component.

    Such texts are flagged ``stray``. In task 0 they probe all indexed texts, and in task 1 the largest component's
    texts probe the indexed ``stray`` texts.
    """
    members = materialize(members, "split-cells")
    component_sizes = members.groupBy("cell", "component_id").count()
    largest = F.max(struct("count", "component_id"))["component_id"].alias("largest")
    mixed_cells = (
        component_sizes.groupBy("cell")
        .agg(largest, count("*").alias("components"))
        .filter("components > 1")
    )
    flagged = join_skewed(members, mixed_cells, "cell", "doc_id")
    flagged = materialize(
        flagged.selectExpr(*members.columns, "component_id != largest AS stray"),
        "mixed-cells",
    )
    tasks_expr = """stack(4,
        0, true, indexed,            0, false, stray,
        1, true, indexed AND stray,  1, false, NOT stray) AS (task, in_tree, applies)"""
    return flagged.selectExpr("*", tasks_expr).filter("applies")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.select(
        *df.columns, coalesce("component", "doc_id").alias("component_id")
    )


def _apply_per_tile(
    tiles: DataFrame, label_col: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    columns = [
        "cell",
        "tile",
        f"{label_col} AS label",
        "doc_id = pivot AS is_pivot",
        "in_tree",
        "probes",
        "text",
    ]
    return tiles.selectExpr(*columns).groupBy("cell", "tile").applyInArrow(func, schema)


@dataclass(frozen=True)
class _PrefixFilterJob:
    """Computes each shingle's document frequency and assigns documents to the cells of their rarest shingles.

    Shingles are identified by their bucket and a 32-bit fingerprint. A hash collision only makes a shingle appear
    shared, which can add a cell but never lose a pair.
    """

    percent: int
    shingle_words: int

    question = np.dtype([("mark", "u4"), ("text", "u2"), ("more_holders", "u2")])
    reply = np.dtype(
        [("mark", "u4"), ("text", "u2"), ("holders", "f4"), ("cell", "i8")]
    )
    schema = (
        "doc_id bigint, digest binary, n_words bigint, n_shingles bigint, own_share double, "
        "cells array<struct<cell: bigint, indexed: boolean>>"
    )

    def ask(
        self, batch: pa.RecordBatch, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Map step: emit each shingle with its first document in the batch, and save its other postings as state."""
        words = Words.split(batch["text"])
        shingles, doc_idx = build_postings(
            *words.shingles(self.shingle_words, keep_short=True)
        )
        bucket_ids = (
            (shingles >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).astype(np.int64)
        fingerprints = shingles.astype(np.uint32)
        offsets = run_offsets(shingles)
        starts = offsets[:-1]
        sizes = {
            "n_words": words.counts,
            "n_shingles": np.bincount(doc_idx, minlength=len(batch)),
        }
        # take() copies the rows; pickling a slice would serialize Spark's entire underlying batch.
        id_columns = {
            name: batch[name].take(np.arange(len(batch)))
            for name in ("doc_id", "digest")
        }
        state = (
            id_columns | sizes,
            np.delete(bucket_ids << 32 | fingerprints, starts),
            np.delete(doc_idx, starts).astype(np.uint16),
        )
        requests = records(
            self.question,
            mark=fingerprints[starts],
            text=doc_idx[starts],
            more_holders=np.diff(offsets) - 1,
        )
        return requests, bucket_ids[starts], state

    def answer(
        self, requests: np.ndarray, batch_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce step: return each shared shingle with its document frequency and cell."""
        order = np.argsort(requests["mark"])
        requests = requests.take(order)
        batch_ids = batch_ids[order]
        offsets = run_offsets(requests["mark"])
        doc_freq = np.add.reduceat(
            requests["more_holders"].astype(np.int64) + 1, offsets[:-1]
        )[owners(offsets)]
        shared = np.flatnonzero(doc_freq > 1)
        requests = requests.take(shared)
        batch_ids = batch_ids[shared]
        doc_freq = doc_freq[shared]
        offsets = run_offsets(requests["mark"])
        doc_keys = (mix64(batch_ids.astype(np.uint64)) + requests["text"]).view(
            np.int64
        )
        cell_ids = np.minimum.reduceat(doc_keys, offsets[:-1])[owners(offsets)]
        return (
            records(
                self.reply,
                mark=requests["mark"],
                text=requests["text"],
                holders=doc_freq,
                cell=cell_ids,
            ),
            batch_ids,
        )

    def conclude(
        self, responses: np.ndarray, bucket_ids: np.ndarray, state: tuple
    ) -> pa.Table:
        """Rank each document's shingles by frequency, unique ones first, and list the cells of its prefix."""
        profile, saved_keys, saved_doc_idx = state
        sizes = profile["n_shingles"]
        keys = bucket_ids << 32 | responses["mark"]
        order = np.argsort(keys)
        postings = responses.take(
            np.concatenate(
                [np.arange(len(keys)), order[keys[order].searchsorted(saved_keys)]]
            )
        )
        doc_idx = np.concatenate([responses["text"], saved_doc_idx]).astype(np.int64)
        num_unique = sizes - np.bincount(doc_idx, minlength=len(sizes))
        # Maximum number of a set's shingles that can be missing from any match, and from a match at least as large.
        max_missing = sizes * (100 - self.percent) // 100
        max_missing_if_smaller = sizes * (100 - self.percent) // (100 + self.percent)

        candidates = np.flatnonzero((num_unique <= max_missing)[doc_idx])
        candidates = candidates[
            np.lexsort(
                (
                    postings["cell"][candidates],
                    postings["holders"][candidates],
                    doc_idx[candidates],
                )
            )
        ]
        doc_idx = doc_idx[candidates]
        cell_ids = postings["cell"][candidates]
        rank = (
            num_unique[doc_idx]
            + np.arange(len(doc_idx))
            - offsets_of(np.bincount(doc_idx, minlength=len(sizes)))[doc_idx]
        )
        prefix = np.flatnonzero(rank <= max_missing[doc_idx])
        prefix = prefix[np.lexsort((cell_ids[prefix], doc_idx[prefix]))]
        prefix = prefix[run_offsets(doc_idx[prefix], cell_ids[prefix])[:-1]]
        cells = pa.StructArray.from_arrays(
            [cell_ids[prefix], (rank <= max_missing_if_smaller[doc_idx])[prefix]],
            ["cell", "indexed"],
        )
        assignments = {
            "own_share": num_unique / np.maximum(sizes, 1),
            "cells": to_list_array(doc_idx[prefix], cells, len(sizes)),
        }
        return pa.table(profile | assignments)
