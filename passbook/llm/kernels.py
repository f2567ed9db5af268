"""Helpers for applying a batch kernel to a text column as an Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from passbook.llm.words import TEXT_BATCH_BYTES, text_batch_slices

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``TEXT_BATCH_BYTES``, unless the session already configures a size.

    Spark's default 64 MB batch is buffered several times, off-heap and in every Python worker. Spark reads the
    setting only at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(TEXT_BATCH_BYTES * 7 // 8))


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would retain it while others run."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel to a text column in size-bounded batches, calling ``kernel_factory`` once per task.

    Only the text column is sent to Python; other columns stay in the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            yield from (
                kernel(texts[batch_slice]) for batch_slice in text_batch_slices(texts)
            )
        del kernel
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Kernels are pure. asNondeterministic() only stops Spark from evaluating one twice when a filter uses its result.
    return arrow_udf(run, result_type).asNondeterministic()(text)
