"""Reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passbook import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a directory that contains one ``<name>.parquet`` per table."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, dropping any undeclared partition columns."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df
        if tuple(df.columns) == column_names(schema)
        else df.select(*column_names(schema))
    )


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema string."""
    return tuple(_parse_schema(schema).fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table registered in :data:`passbook.schemas.BY_TABLE` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.BY_TABLE[name])


def write_new_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a path that must not exist yet and return the rows read back from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    # Spark puts partition columns last on read, so restore the original column order.
    return (
        restore_empty_strings(written_df, partition_by).select(*df.columns)
        if partition_by
        else written_df
    )


def restore_empty_strings(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Restore empty strings that Spark wrote to the null partition. Our partition columns are never null."""
    return df.fillna("", list(partition_columns)) if partition_columns else df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def local_table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small single-partition DataFrame (e.g. one row per log partition) that needs no Python worker."""
    records = [dict(zip(column_names(schema), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(_parse_schema(schema)))
    ).coalesce(1)


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
