"""Compact bronze tables to maintain read performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.runtime.workspace import materialize
from tablegate.sources.compaction import (
    compact_daily_partitions,
    file_stats_by_day,
    recover_compactions,
)


def compact_bronze_table(
    spark: SparkSession, path: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Compact the small files left by frequent loads in a table's completed ``ingest_date`` partitions.

    The latest partition is skipped because it may still receive loads. Returns daily row and file counts before and after.
    """

    def get_partition_stats(suffix: str) -> DataFrame:
        counts_df = (
            spark.read.schema("ingest_seq bigint, ingest_date date")
            .parquet(path)
            .groupBy("ingest_date")
            .count()
        )
        stats_df = counts_df.join(
            file_stats_by_day(spark, path, "ingest_date"), "ingest_date"
        )
        return materialize(
            stats_df.selectExpr(
                "ingest_date", f"count AS rows_{suffix}", f"files AS files_{suffix}"
            )
        )

    recover_compactions(spark, path)
    before_df = get_partition_stats("before")
    compact_daily_partitions(spark, path, "ingest_date", target_bytes)
    is_complete = (
        F.col("ingest_date") < before_df.agg(F.max("ingest_date")).scalar()
    ).alias("finished")
    comparison_df = before_df.join(get_partition_stats("after"), "ingest_date")
    return comparison_df.select(
        "ingest_date",
        is_complete,
        "rows_before",
        "rows_after",
        "files_before",
        "files_after",
    )
