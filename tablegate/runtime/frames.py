"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# DataFrames keyed by dataset name.
Tables = Mapping[str, DataFrame]


def get_tables_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of local rows. Using Arrow avoids a Spark job and a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, zip(*rows)))), schema.toNullable()
    )


def held(summary_df: DataFrame) -> DataFrame:
    """Collect a summary (one row per rule or dataset) to the driver and return it as a local DataFrame for reuse."""
    return create_small_df(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )


def to_single_partition(summary_df: DataFrame) -> DataFrame:
    """Coalesce a summary (one row per rule or dataset) to one partition so aggregations and sorts need no shuffle."""
    return summary_df.coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
