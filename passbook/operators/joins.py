"""Size-checked broadcasts and skew-tolerant joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

# Maximum size of a broadcast table.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 * 2**20

# Below this size, shuffling a table is cheaper than prefiltering it.
WORTH_NARROWING_BYTES = 256 * 2**20

# Maximum number of keys to look up with a filter that is pushed down to the file scan.
LOOKUP_KEYS = 200

_MIN_SALTS = 64


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's table size estimate, which it also uses to choose join strategies."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the limits; otherwise return it unchanged for a shuffle join.

    Rows and bytes are counted on the executors, so the check does not collect the table to the driver.
    """
    sizes = [
        f"coalesce(octet_length({name}), 0L)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{8 * len(rows.columns)}L", *sizes])
    num_rows, total_bytes = rows.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).first()
    return (
        broadcast(rows)
        if num_rows <= BROADCAST_ROWS and total_bytes <= BROADCAST_BYTES
        else rows
    )


def prefilter_by_keys(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Prefilter ``stored_df``, keeping at least all rows whose ``key`` is in ``incoming_df``. Keys must not be null.

    With a small incoming batch, a large stored table is scanned instead of shuffled. With a very small one,
    predicate pushdown reads only the pages that may hold its keys.
    """
    if estimated_bytes(stored_df) < WORTH_NARROWING_BYTES:
        return stored_df
    num_keys = incoming_df.agg(approx_count_distinct(key)).first()[0]
    keys = incoming_df.select(key).distinct()
    if (
        num_keys > BROADCAST_ROWS
        or (broadcast_keys := broadcast_if_small(keys)) is keys
    ):
        return stored_df
    if num_keys <= LOOKUP_KEYS:
        return stored_df.filter(col(key).isin([value for (value,) in keys.collect()]))
    return stored_df.join(broadcast_keys, key, "left_semi").select(*stored_df.columns)


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with one row per key.

    Unless Spark will broadcast the lookup table, rows are salted by ``salt_by`` and each lookup row is replicated
    only for the salts that occur with its key. This reads ``rows`` twice.
    """
    spark = rows.sparkSession
    if (
        estimated_bytes(lookup_df)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return rows.join(lookup_df, key, how)
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(max(num_salts, _MIN_SALTS)))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
