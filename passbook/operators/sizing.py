"""Scale a job's shuffle partitions to its input size."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from passbook.operators.joins import estimated_bytes
from passbook.session import changed_settings

# On-disk bytes per shuffle partition. An event of about 12 bytes in Parquet takes hundreds of bytes in a task's sorts.
TASK_BYTES_SETTING = "spark.passbook.inputBytesPerTask"
_DEFAULT_TASK_BYTES = 4 * 2**20

# Approximate upper bound on the ratio of shuffled row size to on-disk row size.
_SHUFFLE_EXPANSION_FACTOR = 3

# Cap on the computed partition count. The session config can still set a higher one.
_MAX_PARTITIONS = 20_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def scale_shuffle_partitions(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales the shuffle partition count with the on-disk size of ``inputs``.

    AQE still coalesces small partitions, with a capped target size. Session settings for finer partitioning are kept.
    """
    spark = inputs[0].sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    num_partitions = min(
        -(-sum(map(estimated_bytes, inputs)) // bytes_per_task), _MAX_PARTITIONS
    )
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING)
        )
    )
    settings = {
        _SHUFFLE_PARTITIONS_SETTING: str(
            max(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), num_partitions)
        ),
        _ADVISORY_PARTITION_SIZE_SETTING: str(
            min(advisory_bytes, _SHUFFLE_EXPANSION_FACTOR * bytes_per_task)
        ),
    }
    return changed_settings(spark, settings)
