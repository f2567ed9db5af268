"""Column expressions shared by several corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so that array functions do not re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array by doubling strides; appending one at a time would be quadratic."""

    def add_stride(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(levels, values, add_stride)

    return let(numbers, scan)


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id``."""
    return xxhash64("text").alias("text_key")


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``documents`` on ``doc_id`` and ``text_key``.

    Document columns are nested in a ``document`` struct to avoid name collisions with the result columns.
    """
    nested_df = documents.select(
        struct("*").alias("document"), struct("doc_id", text_key()).alias("key")
    )
    keyed_results_df = results.withColumn("key", struct("doc_id", "text_key")).drop(
        "doc_id", "text_key"
    )
    return nested_df.join(keyed_results_df, "key", "left").drop("key")
