"""Small-file compaction for date-partitioned tables."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import create_small_df
from tablegate.sources.swaps import (
    REPLACED,
    STAGING,
    recover_pending_appends,
    move_files,
    unique_name,
)
from tablegate.sources.tables import list_files


def file_stats_by_day(spark: SparkSession, path: str, date_column: str) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) per partition. Only the file listing is read."""
    day = (
        F.regexp_extract("path", rf"/{date_column}=([^/]+)/[^/]+$", 1)
        .try_cast("date")
        .alias(date_column)
    )
    return (
        list_files(spark, path)
        .groupBy(day)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact_daily_partitions(
    spark: SparkSession, path: str, date_column: str, target_bytes: int
) -> None:
    """Compact partitions that have more files than their size requires, skipping the latest. Rows are unchanged.

    Compacted files compress better, so a large partition may then need even fewer files. Compaction repeats until
    it converges, which makes a second call a no-op.
    """
    while True:
        stats = sorted(file_stats_by_day(spark, path, date_column).dropna().collect())[
            :-1
        ]
        target_counts = {
            day: target
            for day, count, size in stats
            if count > (target := -(-size // target_bytes))
        }
        if not target_counts:
            return
        _rewrite_partitions(spark, path, date_column, target_counts)


def recover_compactions(spark: SparkSession, path: str) -> None:
    """Finish swapping partitions whose old files an interrupted compaction moved out. The others were not modified."""
    recover_pending_appends(spark, path)
    for run_id in StoragePath(spark, f"{path}/{STAGING}").names():
        for partition in StoragePath(spark, f"{path}/{REPLACED}/{run_id}").names():
            move_files(
                spark, f"{path}/{STAGING}/{run_id}/{partition}", f"{path}/{partition}"
            )


def _rewrite_partitions(
    spark: SparkSession, path: str, date_column: str, file_counts: dict[date, int]
) -> None:
    partitions = [f"{date_column}={day}" for day in file_counts]
    run_id = unique_name()
    df = spark.read.options(basePath=path, mergeSchema=True).parquet(
        *(f"{path}/{name}" for name in partitions)
    )
    # Assign one task per output file. The lookup table has one row per date partition.
    task_ranges = zip(
        file_counts, file_counts.values(), accumulate(file_counts.values(), initial=0)
    )
    tasks_df = F.broadcast(
        create_small_df(
            spark, task_ranges, f"{date_column} date, _files int, _first_task int"
        )
    )
    salted_df = df.withColumn(
        "_place", F.hash("_metadata.file_name", "_metadata.row_index")
    ).join(tasks_df, date_column)
    repartitioned_df = salted_df.repartitionById(
        sum(file_counts.values()), F.expr("_first_task + pmod(_place, _files)")
    )

    staging_dir = f"{path}/{STAGING}/{run_id}"
    writer = repartitioned_df.drop("_place", "_files", "_first_task").write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(staging_dir, partitionBy=date_column)
    for name in partitions:
        StoragePath(spark, f"{path}/{name}").rename(
            StoragePath(spark, f"{path}/{REPLACED}/{run_id}/{name}")
        )
        if (compacted_path := StoragePath(spark, f"{staging_dir}/{name}")).exists():
            compacted_path.rename(StoragePath(spark, f"{path}/{name}"))
    StoragePath(spark, staging_dir).remove()
