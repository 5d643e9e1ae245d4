"""Detect duplicate records loaded under the same id or under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.layout import get_business_columns
from tablegate.operators.duplicates import (
    find_duplicate_clusters,
    find_version_conflicts,
)
from tablegate.runtime.frames import union_all
from tablegate.runtime.session import parallel_map


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicated primary key, distinguishing exact duplicates from conflicting versions.

    ``differing_columns`` lists the columns that would lose values if only the first row were kept.
    """

    def find_dataset_conflicts(dataset: str) -> DataFrame:
        df = shop.bronze(spark, data_dir, dataset)
        conflicts = find_version_conflicts(
            df, shop.KEYS[dataset], get_business_columns(df)
        )
        return conflicts.select(F.lit(dataset).alias("dataset"), "*")

    return union_all(
        parallel_map(spark, shop.DATASETS, find_dataset_conflicts).values()
    )


def duplicate_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids that are retries of the same order, with each cluster's minimum id and size.

    Ids are in the same cluster if any of their versions share a natural key, directly or transitively.
    """
    return find_duplicate_clusters(
        shop.bronze(spark, data_dir, "orders"), "order_id", shop.NATURAL_KEYS["orders"]
    )
