"""Aggregate by a nearly unique key while keeping task size independent of table size."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import column, nan_to_null
from tablegate.operators.joins import HotKeys
from tablegate.runtime.sizes import get_shuffle_partitions

ROWS_PER_TASK = 500_000


def reduce_by_key(
    rows: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce_fn(rows)`` for an aggregation whose groups never span keys. Scans the input several times.

    Map-side aggregation would hold a whole input split in memory while barely reducing it, and Spark sizes
    post-shuffle tasks by compressed bytes. The input is therefore repartitioned by key first, with the number of
    partitions based on row count. Only hot keys, which do benefit, are aggregated before the shuffle.
    """
    num_partitions = ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return reduce_fn(rows)
    hot_hashes = HotKeys(rows, key).hashes
    is_hot = F.xxhash64(*(nan_to_null(rows, name) for name in key)).isin(hot_hashes)
    repartitioned_df = rows.where(~is_hot).repartition(
        max(num_partitions, get_shuffle_partitions(rows.sparkSession)),
        *map(column, key),
    )
    return (
        reduce_fn(repartitioned_df).union(reduce_fn(rows.where(is_hot)))
        if hot_hashes
        else reduce_fn(repartitioned_df)
    )
