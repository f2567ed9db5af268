"""Line-level deduplication across documents, running entirely in the JVM.

Lines are shuffled only as 128-bit hashes. These are range-partitioned and sorted by document and position, so each
task streams through its lines and keeps those from the first document. The result is a run-length encoded bitmap per
document, a few bytes that can be stored alongside the corpus and applied on read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bit_get,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    rank,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from passbook.llm.columns import join_document_results, let, text_key
from passbook.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Number of salt values per shuffle partition, used to spread out documents that contain the same line.
_SLICES_PER_PARTITION = 4


def build_keep_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and the ``keep`` bitmap for each distinct ``doc_id`` and ``text_key``.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. For keys of at least ``min_chars`` code points, all occurrences in the smallest ``doc_id`` are kept
    and the rest dropped. ``keep`` lists the runs of kept lines by zero-based ``first`` line and ``length``.

    A null or empty text counts as one empty line. Rows that share a ``doc_id`` are one document, as are rows with a
    null ``doc_id``, which sort last. Empty input returns no rows, and other columns are ignored.
    """
    trimmed = btrim("line", lit(_WHITE_SPACE))
    dedup_key = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    lines = documents.select("doc_id", text_key(), "text")
    lines = lines.select(
        "doc_id",
        "text_key",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    lines = lines.withColumn(
        "hash", when(length(trimmed) >= min_chars, unhex(md5(dedup_key)))
    )
    lines = materialize(lines.drop("line"), "lines")

    # Deduplicate by salted key first to avoid skew: a line shared by a third of all documents would overload one task.
    num_salts = _SLICES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = lines.filter("hash IS NOT NULL").withColumn(
        "slice", pmod(F.hash("doc_id"), lit(num_salts))
    )
    deduplicated = _first_occurrences(
        _first_occurrences(salted, "hash", "slice").drop("slice"), "hash"
    )

    # Include every line for the line count, and flag those too short to deduplicate as kept.
    all_lines = lines.selectExpr(
        "doc_id", "text_key", "position", "hash IS NULL AS kept"
    )
    keep_flags = all_lines.unionByName(
        deduplicated.selectExpr("doc_id", "text_key", "position", "true AS kept")
    )
    bitmap_words = keep_flags.groupBy(
        "doc_id", "text_key", expr("shiftright(position, 6) AS word")
    ).agg(
        expr("bit_or(if(kept, shiftleft(1L, position % 64), 0L)) AS bits"),
        F.max("position").alias("last"),
    )
    bitmaps = bitmap_words.groupBy("doc_id", "text_key").agg(
        expr("max(last) + 1L AS n_lines"),
        expr("max(last) + 1L - sum(bit_count(bits)) AS n_dropped"),
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("bits"),
    )
    return bitmaps.withColumn("keep", _set_bit_runs(col("bits"))).drop("bits")


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines of ``text`` selected by ``bitmap``, joined by line feeds."""

    def select_lines(lines: Column) -> Column:
        return flatten(
            transform(
                bitmap, lambda run: F.slice(lines, run["first"] + 1, run["length"])
            )
        )

    return array_join(let(_split_lines(text), select_lines), "\n")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines seen in earlier documents from ``text``, preserving all rows and columns. Null text stays null."""
    text = col("document.text")
    deduplicated_text = when(
        col("n_dropped") > 0, apply_keep_bitmap(text, col("keep"))
    ).otherwise(text)
    joined = join_document_results(documents, build_keep_bitmaps(documents, min_chars))
    return joined.select(
        inline(array(col("document").withField("text", deduplicated_text)))
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _first_occurrences(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the lines with the smallest ``doc_id`` for each value of ``keys``."""
    doc_order = asc_nulls_last("doc_id")
    sorted_lines = lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, doc_order, "position"
    )
    ranked = sorted_lines.withColumn(
        "holder", rank().over(Window.partitionBy(*keys).orderBy(doc_order))
    )
    return ranked.filter("holder = 1").drop("holder")


def _set_bit_runs(words: Column) -> Column:
    """Run-length encode the set bits in an array of 64-bit words as ``first`` and ``length``."""

    def find_boundaries(bits: Column, word_idx: Column) -> Column:
        carry = shiftrightunsigned(
            coalesce(get(words, word_idx - 1), lit(0).cast("bigint")), 63
        )
        positions = sequence(word_idx * 64, word_idx * 64 + 63)
        transitions = bits.bitwiseXOR(shiftleft(bits, 1).bitwiseOR(carry))
        return let(
            transitions,
            lambda mask: F.filter(positions, lambda pos: bit_get(mask, pos % 64) == 1),
        )

    def build_runs(boundaries: Column) -> Column:
        starts = F.filter(boundaries, lambda _, i: i % 2 == 0)
        ends = F.filter(boundaries, lambda _, i: i % 2 == 1)

        def make_run(start: Column, end: Column) -> Column:
            return struct(
                start.alias("first"),
                (coalesce(end, size(words) * 64) - start).alias("length"),
            )

        return zip_with(starts, ends, make_run)

    return let(flatten(transform(words, find_boundaries)), build_runs)
