"""Queries that validate, encode, route and decode commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook import defaults
from passbook.operators import records
from passbook.operators.groups import deduplicate_rows
from passbook.plans import producer, repartition, round_trip
from passbook.queries import inputs
from passbook.queries.shared_sql import VALID_COMMANDS_CTE, key_hash
from passbook.schemas import RECORD_KEY
from passbook.sources.feeds import NUM_CHUNKS
from passbook.sources.log import LogSource
from passbook.sources.scratch import materialize, scratch_folder
from passbook.sources.tables import read_table, table_path

HEX_KEY_VALUE_EXPRS = (
    "lower(hex(record_key)) AS key_hex",
    "lower(hex(record_value)) AS value_hex",
)


def validate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw commands and return the union of the accepted and rejected tables, with rejection reasons."""
    store = producer.run_validation(
        spark, table_path(data_dir, "raw_commands"), scratch_folder(spark, "validation")
    )
    accepted = store.read(producer.ACCEPTED).drop("ts")
    rejected = store.read(producer.REJECTED).select("seq", "error")
    return accepted.unionByName(rejected, allowMissingColumns=True)


VALIDATE_COMMANDS_SQL = r"""
WITH stripped AS (SELECT *, regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare FROM raw_commands),
parsed AS (
    SELECT *, if(regexp_full_match(menu_option, '\+?0*[1-4]'), right(menu_option, 1), NULL)::INTEGER AS choice,
           if(regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?'),
              try_cast(rtrim(bare, 'dDfF') AS DOUBLE), NULL) AS number
    FROM stripped),
checked AS (
    SELECT *, CASE WHEN choice IS NULL THEN 'bad_option' WHEN choice = 4 THEN 'exit'
                   WHEN coalesce(account_no, '') = '' THEN 'bad_account'
                   WHEN choice < 3 AND NOT coalesce(isfinite(number), false) THEN 'bad_amount' END AS error
    FROM parsed)
SELECT seq, if(error IS NULL, account_no, NULL) AS account_no,
       if(error IS NULL, ['deposit', 'withdraw', 'get_balance'][choice], NULL) AS command,
       if(error IS NULL AND choice < 3, number, NULL) AS amount, error
FROM checked"""


def encode_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid command as a record key and value, returned as hex strings."""
    return records.encode_records(
        deduplicate_rows(inputs.commands(spark, data_dir).drop("ts"))
    ).selectExpr("seq", *HEX_KEY_VALUE_EXPRS)


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key hash and log partition for each command with a non-null account number."""
    keyed_commands = (
        read_table(spark, data_dir, "commands")
        .select("seq", "account_no")
        .filter("account_no IS NOT NULL")
    )
    return records.assign_log_partitions(deduplicate_rows(keyed_commands))


PARTITION_BY_KEY_SQL = f"""
SELECT DISTINCT seq, account_no, {key_hash("account_no")} AS key_hash,
       (abs(key_hash::BIGINT) % 5)::INTEGER AS log_partition
FROM commands WHERE account_no IS NOT NULL"""


def bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the command distribution across signed account hash buckets, with the busiest account in each."""
    return records.compute_bucket_load(inputs.commands(spark, data_dir))


BUCKET_LOAD_SQL = f"""
WITH {VALID_COMMANDS_CTE}, per_account AS (SELECT account_no, count(*) AS own FROM usable GROUP BY account_no)
SELECT {key_hash("account_no")} % 30 AS bucket, count(*) AS accounts, sum(own)::BIGINT AS command_count,
       last(account_no ORDER BY own, account_no) AS busiest_account, max(own) AS busiest_count
FROM per_account GROUP BY 1"""


def command_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the raw commands and return the appended log records joined with their receipts."""
    log_path, (raw_commands_path, archive_path) = scratch_folder(
        spark, "log"
    ), inputs.table_paths(data_dir, "raw_commands", "command_log")
    store = producer.run_producer(
        spark,
        raw_commands_path,
        log_path,
        scratch_folder(spark, "producer"),
        archive=archive_path,
    )
    produced_records = (
        LogSource(log_path)
        .read(spark)
        .join(store.read(producer.RECEIPTS).drop("record_ts"), list(RECORD_KEY))
    )
    return produced_records.selectExpr(
        "seq", *RECORD_KEY, "record_ts", *HEX_KEY_VALUE_EXPRS
    )


def command_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the raw commands through a working copy of the log and the running ledger, and return their outcomes."""
    log_path, ledger_dir, output_dir = (
        scratch_folder(spark, purpose) for purpose in ("log", "consumer", "producer")
    )
    LogSource(log_path).append(inputs.read_command_topic(spark, data_dir))
    store = round_trip.run_round_trip(
        spark,
        table_path(data_dir, "raw_commands"),
        log_path,
        ledger_dir,
        output_dir,
        increments=NUM_CHUNKS,
    )
    return store.read(round_trip.OUTCOMES)


def sink_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the decoded commands to a new log and read them back with their partitions and offsets."""
    log = LogSource(scratch_folder(spark, "log"))
    commands = materialize(
        deduplicate_rows(inputs.commands(spark, data_dir)), "commands"
    )
    log.append(records.build_records_to_append(commands, log.read_if_present(spark)))
    return records.extract_valid_commands(log.read(spark))


SINK_COMMANDS_SQL = f"""
WITH {VALID_COMMANDS_CTE}
SELECT 'account-commands' AS topic, log_partition,
       row_number() OVER (PARTITION BY log_partition ORDER BY seq) - 1 AS log_offset, ts, account_no, command, amount
FROM usable JOIN ({PARTITION_BY_KEY_SQL}) USING (seq, account_no)"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message in each log record, flagging malformed ones."""
    values = deduplicate_rows(
        read_table(spark, data_dir, "command_log").select(*RECORD_KEY, "record_value")
    )
    return records.decode_records(values).drop("record_value")


def translate_commands(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Translate each log record into a command, or report why translation failed."""
    unique_records = deduplicate_rows(
        read_table(spark, data_dir, "command_log").drop("record_key")
    )
    translated = records.translate_records(unique_records, fail_fast)
    return translated.select(
        *RECORD_KEY, "ts", "account_no", "command", "amount", "error"
    )


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose key or partition does not match the account in their payload."""
    return records.find_misrouted_records(inputs.read_command_topic(spark, data_dir))


def partition_growth_plan(
    spark: SparkSession, data_dir: str, new_partitions: int = 8
) -> DataFrame:
    """Report how accounts and load would be redistributed if the topic's partition count increased."""
    return records.plan_partition_growth(
        inputs.read_command_topic(spark, data_dir),
        defaults.LOG_PARTITIONS,
        new_partitions,
    )


def topic_repartition_job(
    spark: SparkSession, data_dir: str, num_partitions: int = 8
) -> DataFrame:
    """Repartition the command topic and return each record with its old and new partition and offset."""
    log_path = table_path(data_dir, "command_log")
    new_log_path = scratch_folder(spark, "log")
    store = repartition.run_repartition(
        spark,
        log_path,
        new_log_path,
        scratch_folder(spark, "repartition"),
        num_partitions,
    )
    repartitioned = (
        LogSource(new_log_path)
        .read(spark)
        .withColumnsRenamed(
            {"log_partition": "new_partition", "log_offset": "new_offset"}
        )
    )
    mapped_records = store.read(repartition.MOVES).join(
        repartitioned, ["new_partition", "new_offset"]
    )
    return mapped_records.selectExpr(
        *repartition.MOVES.columns, "record_ts", *HEX_KEY_VALUE_EXPRS
    )
