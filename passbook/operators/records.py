"""Conversion between commands and the binary records of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, max_by, struct, when

from passbook import defaults
from passbook.functions import keys, wire
from passbook.functions.money import is_finite
from passbook.operators.groups import OrderedGroups, deduplicate_rows, running_count


def encode_records(commands: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``record_value`` to valid commands."""
    account_no = col("account_no")
    record_value = wire.encode_message(account_no, col("command"), col("amount"))
    return commands.withColumns(
        {"record_key": account_no.cast("binary"), "record_value": record_value}
    )


def assign_log_partitions(
    df: DataFrame, num_partitions: int = defaults.LOG_PARTITIONS
) -> DataFrame:
    """Add the ``key_hash`` of ``account_no`` and the ``log_partition`` that a producer would assign it to."""
    hashed = df.withColumn("key_hash", keys.key_hash("account_no"))
    return hashed.withColumn(
        "log_partition", keys.log_partition(col("key_hash"), num_partitions)
    )


def build_records_to_append(
    commands: DataFrame,
    log: DataFrame,
    topic: str = defaults.TOPIC,
    num_partitions: int = defaults.LOG_PARTITIONS,
) -> DataFrame:
    """Encode distinct, valid commands as records to append to a topic, in ``seq`` order within each partition.

    ``segment`` is the first new offset of the record's partition.
    """
    last_offsets = (
        log.filter(col("topic") == topic)
        .groupBy("log_partition")
        .agg(F.max("log_offset").alias("_last"))
    )
    routed = assign_log_partitions(commands, num_partitions)
    partition_groups = OrderedGroups.profile(routed, ["log_partition"], ["seq"])
    numbered = partition_groups.lookup(
        partition_groups.scan(routed, _turn=running_count()), last_offsets
    )
    metadata_cols = {
        "topic": lit(topic),
        "log_offset": expr("coalesce(_last, -1) + _turn"),
        "record_ts": col("ts"),
    }
    with_offsets = numbered.withColumns(
        metadata_cols | {"segment": expr("coalesce(_last, -1) + 1")}
    )
    return encode_records(with_offsets.drop("_last", "_turn", partition_groups.slice))


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``parsed``, ``account_no``, ``payload_case`` (0 for no payload) and ``amount`` to log records.

    For null values, malformed bytes or invalid UTF-8 in the account, ``parsed`` is false and the other three are null.
    """
    account_bytes = expr(
        "substring(record_value, int(_fields.account_at) + 1, int(_fields.account_size))"
    )
    with_fields = records.withColumn("_fields", wire.locate_fields("record_value"))
    with_fields = with_fields.withColumn("_account", account_bytes.cast("string"))
    return with_fields.withColumn(
        "parsed", expr("coalesce(is_valid_utf8(_account), false)")
    ).selectExpr(
        "* EXCEPT (_fields, _account)",
        "if(parsed, _account, NULL) AS account_no",
        "if(parsed, _fields.branch, NULL) AS payload_case",
        "if(parsed AND _fields.branch IN (1, 2), _fields.amount, NULL) AS amount",
    )


def translate_records(records: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Parse each log record into a command, adding ``ts``, ``account_no``, ``command``, ``amount`` and ``error``.

    ``error`` is ``bad_bytes``, ``no_payload``, ``bad_amount`` or null, and a record with an error has no command.
    The account comes from the message body, never from the key. With ``fail_fast``, an error fails the job.
    """
    error = (
        when(~col("parsed"), "bad_bytes")
        .when(col("payload_case") == 0, "no_payload")
        .when(~is_finite("amount"), "bad_amount")
    )
    validated = decode_records(records).withColumn("error", error)
    if fail_fast:
        validated = fail_on_errors(validated)
    command_cols = {
        "ts": col("record_ts"),
        "account_no": expr("if(error IS NULL, account_no, NULL)"),
        "command": when(isnull("error"), wire.command_name(col("payload_case"))),
        "amount": expr("if(error IS NULL, amount, NULL)"),
    }
    return validated.withColumns(command_cols).drop("parsed", "payload_case")


def fail_on_errors(translated: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the job and identifies the record when a row with an ``error`` is read."""
    error_message_sql = "format_string('%s in record %s/%d/%d', error, topic, log_partition, log_offset)"
    return translated.filter(f"assert_true(error IS NULL, {error_message_sql}) IS NULL")


def nullify_valid_record_bytes(translated: DataFrame) -> DataFrame:
    """Set the key and value of valid records to null. Raw bytes are only needed to quarantine invalid records."""
    return translated.withColumns(
        {
            col_name: expr(f"if(error IS NULL, NULL, {col_name})")
            for col_name in ("record_key", "record_value")
        }
    )


def extract_valid_commands(records: DataFrame) -> DataFrame:
    """Return the valid commands in log records with their topic, partition and offset. Duplicates are kept."""
    valid_records = translate_records(records).filter("error IS NULL")
    return valid_records.select(
        "topic", "log_partition", "log_offset", "ts", "account_no", "command", "amount"
    )


def find_misrouted_records(
    records: DataFrame, num_partitions: int = defaults.LOG_PARTITIONS
) -> DataFrame:
    """Find records of a single topic whose key or partition does not match the account in the message body.

    An account's commands are only guaranteed to stay in order within one partition.
    """
    key_state_sql = """CASE WHEN record_key IS NULL THEN 'missing'
                        WHEN record_key = binary(account_no) THEN 'same' ELSE 'different' END"""
    valid_records = translate_records(records).filter("error IS NULL")
    routing = valid_records.select(
        "log_partition",
        "log_offset",
        "account_no",
        expr(key_state_sql).alias("key_state"),
        keys.log_partition(keys.key_hash("account_no"), num_partitions).alias(
            "expected_partition"
        ),
    )
    return routing.filter(
        "key_state != 'same' OR log_partition != expected_partition"
    ).distinct()


def plan_partition_growth(
    records: DataFrame, old_num_partitions: int, new_num_partitions: int
) -> DataFrame:
    """Count the accounts and records per (old, new) partition pair if a topic's partition count were increased."""
    valid_records = deduplicate_rows(
        extract_valid_commands(records).select(
            "log_partition", "log_offset", "account_no"
        )
    )
    account_counts = (
        valid_records.groupBy("account_no")
        .count()
        .withColumn("key_hash", keys.key_hash("account_no"))
    )
    return account_counts.groupBy(
        keys.log_partition(col("key_hash"), old_num_partitions).alias("old_partition"),
        keys.log_partition(col("key_hash"), new_num_partitions).alias("new_partition"),
    ).agg(
        count("*").alias("accounts"),
        F.sum("count").alias("record_count"),
        F.max("count").alias("busiest_count"),
    )


def compute_bucket_load(
    commands: DataFrame, num_buckets: int = defaults.ACCOUNT_BUCKETS
) -> DataFrame:
    """Count accounts and commands per account bucket. Ties for ``busiest_account`` go to the higher account number."""
    account_counts = (
        deduplicate_rows(commands.select("seq", "account_no"))
        .groupBy("account_no")
        .count()
    )
    bucketed = account_counts.withColumn(
        "bucket", keys.account_bucket(keys.key_hash("account_no"), num_buckets)
    )
    return bucketed.groupBy("bucket").agg(
        count("*").alias("accounts"),
        F.sum("count").alias("command_count"),
        max_by("account_no", struct("count", "account_no")).alias("busiest_account"),
        F.max("count").alias("busiest_count"),
    )
