"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one row per key, no matter how many batches later its duplicates arrive.

    Spark's streaming deduplication has no map-side combine, so all duplicates of a key would be shuffled to one task.
    Each Arrow batch is therefore deduplicated before the shuffle. Only the key columns are sent to Python.
    """
    key_columns = list(key_columns)

    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        indexed = pa.table(
            [*columns, np.arange(len(columns[0]))], [*key_columns, "_row"]
        )
        keep_mask = np.zeros(len(indexed), bool)
        keep_mask[
            indexed.group_by(key_columns, use_threads=False)
            .aggregate([("_row", "min")])[-1]
            .to_numpy()
        ] = True
        return pa.array(keep_mask)

    return stream.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(*key_columns)
    ).dropDuplicates(key_columns)
