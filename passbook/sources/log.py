"""The partitioned message log: a Parquet directory, or Kafka if its location is ``kafka://host:port[,host:port]``.

Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from passbook import defaults, schemas
from passbook.sources import files
from passbook.sources.feeds import ParquetSource, append_segment
from passbook.sources.tables import empty_table, restore_empty_strings

# Maps (topic, partition) to an offset.
Offsets = dict[tuple[str, int], int]

# Optional columns that let a producer identify its own records: the producer name and a sequence number.
SIGNATURE_SCHEMA = "sender string, seq bigint"

# In a partitioned directory, up to this many partitions are scanned separately, each from its starting offset.
_MAX_SEPARATE_SCANS = 100

_KAFKA_PREFIX = "kafka://"
_KAFKA_BATCH_RECORDS = 500_000_000
_KAFKA_EARLIEST = -2

# Maps Kafka connector column names to log column names.
_KAFKA_COLUMNS = {
    "offset": "log_offset",
    "key": "record_key",
    "value": "record_value",
    "timestamp": "record_ts",
    "topic": "topic",
    "partition": "log_partition",
}


@dataclass(frozen=True)
class LogSource:
    """A message log, optionally restricted to one ``topic`` or to specific ``partitions`` of that topic.

    Each partition is read from its offset in ``start``, defaulting to the earliest offset.
    """

    location: str
    topic: str | None = defaults.TOPIC
    partitions: Sequence[int] | None = None
    start: Offsets = field(default_factory=dict)

    def __post_init__(self):
        if self.partitions is not None and self.topic is None:
            raise ValueError("Partitions can only be assigned within a topic.")

    @classmethod
    def covering(cls, location: str, sources: Sequence[LogSource]) -> LogSource:
        """Return the narrowest source that includes every record in ``sources``."""
        topics = {source.topic for source in sources}
        topic = topics.pop() if len(topics) == 1 else None
        all_assigned = topic is not None and all(
            source.partitions is not None for source in sources
        )
        partitions = (
            sorted({p for source in sources for p in source.partitions})
            if all_assigned
            else None
        )
        start_offsets = {}
        for topic_partition in {tp for source in sources for tp in source._start}:
            offsets = [
                source.start.get(topic_partition)
                for source in sources
                if source._includes(*topic_partition)
            ]
            if None not in offsets:
                start_offsets[topic_partition] = min(offsets)
        return cls(location, topic, partitions, start_offsets)

    def read(
        self, spark: SparkSession, located: bool = False, signed: bool = False
    ) -> DataFrame:
        """Read all records. ``located`` adds the source file; ``signed`` adds the :data:`SIGNATURE_SCHEMA` columns."""
        if self.is_kafka:
            return from_kafka(
                spark.read.format("kafka").options(**self.kafka_options()).load(),
                signed,
            )
        schema = (
            f"{SIGNATURE_SCHEMA}, {schemas.COMMAND_LOG}"
            if signed
            else schemas.COMMAND_LOG
        )
        records_df = ParquetSource(self.location, schema).read(spark, located)
        if 0 < len(self._start) <= _MAX_SEPARATE_SCANS and self._is_laid_out(spark):
            # A single predicate mixing partition columns and offsets would prevent partition pruning and pushdown.
            scans = [
                records_df.filter(condition)
                for condition in _build_offset_conditions(self._start)
            ]
            records_df = reduce(lambda left, right: left.union(right), scans)
        return self.select(records_df)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the log directory has been written to. Always true for Kafka."""
        return self.is_kafka or bool(files.list_names(spark, self.location))

    def read_if_present(self, spark: SparkSession, signed: bool = False) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the log does not exist yet."""
        if self.exists(spark):
            return self.read(spark, signed=signed)
        return empty_table(
            spark,
            (
                f"{SIGNATURE_SCHEMA}, {schemas.COMMAND_LOG}"
                if signed
                else schemas.COMMAND_LOG
            ),
        )

    def stream(
        self,
        spark: SparkSession,
        max_rows: int = _KAFKA_BATCH_RECORDS,
        located: bool = False,
    ) -> DataFrame:
        """Stream records from the starting offsets, or resume from the query's checkpoint."""
        if self.is_kafka:
            reader = spark.readStream.format("kafka").option(
                "maxOffsetsPerTrigger", max_rows
            )
            return from_kafka(reader.options(**self.kafka_options()).load())
        return self.select(
            ParquetSource(self.location, schemas.COMMAND_LOG).stream(spark, located)
        )

    def append(self, df: DataFrame) -> None:
        """Append each record to its topic and partition, including the signature if there is a ``sender`` column.

        For a directory, writing a ``segment`` named after its first offset raises ``FileExistsError`` if another
        producer has already written it. Kafka assigns offsets on arrival, so each key's records are sent in order
        by a single task. Delivery to Kafka is at-least-once: a retried task resends its records.
        """
        if self.is_kafka:
            sorted_df = df.repartition("record_key").sortWithinPartitions("log_offset")
            to_kafka(sorted_df).write.format("kafka").options(
                **self._kafka_servers()
            ).save()
        else:
            optional_columns = ["sender", "seq"] * ("sender" in df.columns) + [
                "segment"
            ] * ("segment" in df.columns)
            append_segment(
                df.select(*_KAFKA_COLUMNS.values(), *optional_columns),
                self.location,
                schemas.PARTITION_KEY,
            )

    def holds(self) -> Column:
        """Build a predicate for records in this source's topic and partitions, at or after the starting offsets."""
        condition = build_offset_filter(self._start)
        if self.topic is not None:
            condition &= _is_topic(self.topic)
        if self.partitions is not None:
            condition &= col("log_partition").isin(list(self.partitions))
        return condition

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to this source's records. The predicate is pushed down, so the scan skips unrelated files."""
        return restore_empty_strings(
            df.filter(self.holds()), [] if self.topic else ["topic"]
        )

    @property
    def is_kafka(self) -> bool:
        return self.location.startswith(_KAFKA_PREFIX)

    def kafka_options(self) -> dict[str, str]:
        """Build the Kafka connector options for reading this source.

        The connector requires starting offsets for all partitions or none. If ``partitions`` is unset, partitions
        up to the highest one with a saved offset are listed, and the connector fails to start if there are more.
        """
        offsets: dict[str, dict[int, int]] = {}
        for topic, max_partition in sorted(self._start):
            partition_ids = (
                range(max_partition + 1) if self.partitions is None else self.partitions
            )
            offsets[topic] = {
                p: self.start.get((topic, p), _KAFKA_EARLIEST) for p in partition_ids
            }
        starting_offsets = json.dumps(offsets) if offsets else "earliest"
        options = self._kafka_servers() | {
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        if self.topic is None:
            return options | {"subscribePattern": ".*"}
        if self.partitions is None:
            return options | {"subscribe": self.topic}
        return options | {"assign": json.dumps({self.topic: list(self.partitions)})}

    @property
    def _start(self) -> Offsets:
        return {tp: offset for tp, offset in self.start.items() if self._includes(*tp)}

    def _includes(self, topic: str, partition: int) -> bool:
        return self.topic in (None, topic) and (
            self.partitions is None or partition in self.partitions
        )

    def _is_laid_out(self, spark: SparkSession) -> bool:
        return any(
            name.startswith("topic=") for name in files.list_names(spark, self.location)
        )

    def _kafka_servers(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.location.removeprefix(_KAFKA_PREFIX)}


def build_offset_filter(offsets: Offsets) -> Column:
    """Build a predicate for records at or after their partition's offset. Unlisted partitions match in full."""
    return any_of(_build_offset_conditions(offsets))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree so that thousands of them do not overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def from_kafka(df: DataFrame, signed: bool = False) -> DataFrame:
    """Convert Kafka source rows to log records, preferring the producer's timestamp header to the broker timestamp."""

    def get_header(name: str) -> Column:
        header_expr = (
            f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"
        )
        return expr(header_expr if "headers" in df.columns else "string(NULL)")

    record_ts = coalesce(
        timestamp_micros(get_header("record_ts").try_cast("bigint")), "timestamp"
    )
    signature = [
        get_header("sender").alias("sender"),
        get_header("seq").try_cast("bigint").alias("seq"),
    ] * signed
    return (
        df.withColumn("timestamp", record_ts)
        .select(*signature, *_KAFKA_COLUMNS)
        .withColumnsRenamed(_KAFKA_COLUMNS)
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert log records to Kafka sink rows, preserving partitions. The timestamp and signature become headers."""
    header_values = {"record_ts": unix_micros("record_ts")}
    if "sender" in df.columns:
        header_values |= {"sender": col("sender"), "seq": col("seq")}
    headers = [
        struct(lit(name), value.cast("string").cast("binary"))
        for name, value in header_values.items()
    ]
    return df.select(
        *[
            col(_KAFKA_COLUMNS[name]).alias(name)
            for name in ("key", "value", "topic", "partition")
        ],
        array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def _build_offset_conditions(offsets: Offsets) -> list[Column]:
    """Build one starting-offset predicate per listed partition, followed by one matching all other partitions."""
    partition_filters = [
        _is_topic(topic) & expr(f"log_partition = {partition}")
        for topic, partition in offsets
    ]
    offset_filters = [
        f & expr(f"log_offset >= {offset}L")
        for f, offset in zip(partition_filters, offsets.values())
    ]
    return [*offset_filters, ~any_of(partition_filters)]


def _is_topic(topic: str) -> Column:
    """Build a null-safe topic predicate, since Spark reads an empty partition value as null."""
    return (
        col("topic").eqNullSafe(topic) if topic else expr("topic IS NULL OR topic = ''")
    )
