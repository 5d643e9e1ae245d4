"""File stream readers and exactly-once micro-batch writes."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import create_small_df
from tablegate.runtime.workspace import scratch_scope
from tablegate.sources.tables import dataset_path, replace_partitions

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream with an explicit schema."""
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or glob, so convert the file path to a glob matching only that file.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_bronze_stream(
    spark: SparkSession, data_dir: str, dataset: str, files_per_batch: int
) -> DataFrame:
    """Read one of the shop's bronze tables as a stream."""
    path = dataset_path(spark, data_dir, "bronze", dataset)
    return read_parquet_stream(
        spark, path, shop.bronze_schema(dataset), files_per_batch
    )


def drain(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available data with ``process_batch(batch_df, batch_id)``, then stop."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def append_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append a micro-batch partitioned by ``batch_id``, so a replay overwrites its rows instead of duplicating them."""
    replace_partitions(
        df.withColumn("batch_id", F.lit(batch_id)), path, [*partition_by, "batch_id"]
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written by ``append_batch``, including the ``batch_id`` column."""
    schema = f"{schema}, batch_id bigint"
    if not StoragePath(spark, path).exists():
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
