"""Size estimates used for query planning. They do not affect results."""

from pyspark.sql import DataFrame, SparkSession

# In-memory bytes per field. Each row needs one extra slot of this size for its null bitmap.
_FIELD_BYTES = 8
_MAX_COMPRESSION = 50


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame based on its compressed size."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold`` once they are in memory.

    Sorted keys compress to a fraction of a byte each, so rows that look small but not tiny are counted.
    """
    size_bytes = estimated_bytes(df)
    threshold = _broadcast_threshold(df.sparkSession)
    if size_bytes > threshold or size_bytes * _MAX_COMPRESSION <= threshold:
        return size_bytes <= threshold
    return df.count() * _FIELD_BYTES * (len(df.columns) + 1) <= threshold


def max_broadcast_rows(spark: SparkSession, fields: int) -> int:
    """Return how many rows with ``fields`` columns pass ``fits_broadcast``, or 0 if broadcasting is disabled."""
    return max(_broadcast_threshold(spark), 0) // (_FIELD_BYTES * (fields + 1))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster size rather than table size, without a shuffle.

    Each task produces one partial sketch and a single task merges them, so the task count must stay bounded.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
