"""Account routing and storage keys: log partition, storage bucket and persistence ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, java_method, lit, substr

from passbook import defaults


def key_hash(key: Column | str) -> Column:
    """Hash a key with the JVM's ``String.hashCode`` to match existing producers. Null hashes to 0.

    Spark's built-in ``hash`` uses Murmur3 and would route accounts to different partitions.
    """
    return java_method(lit("java.util.Objects"), lit("hashCode"), key).cast("int")


def log_partition(
    hash_code: Column, num_partitions: int = defaults.LOG_PARTITIONS
) -> Column:
    """Return the log partition for a :func:`key_hash`. The bigint cast avoids ``abs`` overflow on the minimum int."""
    return (F.abs(hash_code.cast("bigint")) % num_partitions).cast("int")


def account_bucket(
    hash_code: Column, modulus: int = defaults.ACCOUNT_BUCKETS
) -> Column:
    """Return the storage bucket for a :func:`key_hash`. The sign is preserved, so modulus 30 gives 59 bucket IDs."""
    return hash_code % modulus


def persistence_id(prefix: str = defaults.LEDGER_PREFIX) -> Column:
    """Build the persistence ID under which events for ``account_no`` are stored."""
    return concat(lit(prefix), col("account_no"))


def parse_account_no(prefix: str = defaults.LEDGER_PREFIX) -> Column:
    """Extract the account number from ``persistence_id``."""
    return substr(col("persistence_id"), lit(len(prefix) + 1))
