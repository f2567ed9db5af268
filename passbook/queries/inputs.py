"""Input helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators.commands import filter_valid_commands
from passbook.sources.log import LogSource
from passbook.sources.tables import read_table, table_path


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables in ``data_dir``."""
    return [table_path(data_dir, name) for name in names]


def commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the commands table, keeping only valid commands."""
    return filter_valid_commands(read_table(spark, data_dir, "commands"))


def read_command_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the command topic."""
    return LogSource(table_path(data_dir, "command_log")).read(spark)
