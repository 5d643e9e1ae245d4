"""Promote a large stored table to the next layer, shuffling only the rows that require it.

A row requires a shuffle if it may have a duplicate key or an orphaned foreign key, or if it is not co-located with the
rest of its partition. All three conditions are detected from the data, so the result does not depend on input order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.values import column, row_hash
from tablegate.operators.duplicates import find_duplicate_keys
from tablegate.operators.joins import find_orphan_keys
from tablegate.operators.sieves import CANDIDATE_FLAG, mark_candidates, split_candidates
from tablegate.runtime.sizes import max_broadcast_rows, is_estimated_small
from tablegate.runtime.workspace import materialize_counting
from tablegate.sources.tables import IN_PLACE

# A chunk is the set of rows from one partition within one row range of a file.
_ROWS_PER_RANGE = 1 << 20
# A chunk is large enough for its own output file if it reaches this row count or this fraction of its partition.
_PIECE_ROWS, _PIECE_SHARE = 50_000, 0.25


class Reference(NamedTuple):
    """A foreign key column that references a parent table's ``key``. Nulls are allowed if it is ``optional``."""

    name: str
    parent: DataFrame
    key: Sequence[str]
    optional: bool


def carried_over(
    rows: DataFrame,
    partition_by: Sequence[str],
    screen: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    key: Sequence[str] = (),
    references: Sequence[Reference] = (),
) -> DataFrame:
    """Return ``screen(rows)`` prepared for ``write_table``. ``rows`` must be read directly from Parquet files.

    ``screen`` may only drop or modify rows with a duplicate ``key`` or an orphaned foreign key in ``references``.
    """
    if is_estimated_small(rows) or not max_broadcast_rows(rows.sparkSession, fields=2):
        return screen(rows)
    marked_df = (
        _mark_small_partition_rows(rows, partition_by)
        if partition_by
        else rows.withColumn(CANDIDATE_FLAG, F.lit(False))
    )
    if key:
        marked_df = mark_candidates(marked_df, key, find_duplicate_keys(rows, key))
    for name, parent, parent_key, optional in references:
        child_df = rows.where(F.isnotnull(column(name))) if optional else rows
        marked_df = mark_candidates(
            marked_df,
            [name],
            find_orphan_keys(child_df, [name], parent, parent_key or [name]),
        )
    passthrough_df, candidates_df = split_candidates(marked_df)
    if not partition_by:
        return passthrough_df.unionByName(screen(candidates_df))
    return passthrough_df.withColumn(IN_PLACE, F.lit(True)).unionByName(
        screen(candidates_df).withColumn(IN_PLACE, F.lit(False))
    )


def _mark_small_partition_rows(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Flag rows in small chunks as shuffle candidates."""
    range_index = F.expr(f"_metadata.row_index div {_ROWS_PER_RANGE}")
    chunked_df = rows.withColumn(
        "_piece", F.xxhash64("_metadata.file_path", range_index, row_hash(partition_by))
    )
    partition_cols = [column(name) for name in partition_by]
    chunk_sizes_df = chunked_df.groupBy("_piece", *partition_cols).agg(
        F.count("*").alias("_rows")
    )
    min_rows = F.least(
        F.lit(_PIECE_ROWS),
        _PIECE_SHARE * F.sum("_rows").over(Window.partitionBy(*partition_cols)),
    )
    large_chunks_df = (
        chunk_sizes_df.withColumn("_enough", min_rows)
        .where("_rows >= _enough")
        .selectExpr("_piece AS _large")
        .distinct()
    )
    large_chunks_df, chunk_count = materialize_counting(large_chunks_df, F.lit(True))
    if not 0 < chunk_count <= max_broadcast_rows(rows.sparkSession, fields=1):
        return rows.withColumn(CANDIDATE_FLAG, F.lit(True))
    joined_df = chunked_df.join(
        F.broadcast(large_chunks_df), F.col("_piece") == F.col("_large"), "left"
    )
    return joined_df.withColumn(CANDIDATE_FLAG, F.isnull("_large")).drop(
        "_piece", "_large"
    )
