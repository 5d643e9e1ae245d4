"""Many-to-one joins for skewed data, where one key, such as a guest account or null, dominates a table.

Broadcast joins are never forced. Spark broadcasts a side that is within the session's broadcast threshold,
which makes skew harmless. Above the threshold, hot keys are salted. Adaptive query execution (AQE) is not
sufficient, because it does not split a skewed join whose other side comes directly from an aggregate.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablegate.functions.values import column, nan_to_null
from tablegate.operators.sieves import bit_mask, mark_candidates, split_candidates
from tablegate.runtime.sizes import (
    fits_broadcast,
    coalesce_for_sketching,
    is_estimated_small,
    get_shuffle_partitions,
)
from tablegate.runtime.workspace import materialize

# A key is hot if its row count exceeds the average rows per shuffle partition divided by this factor.
_HOT_KEY_SPLIT_FACTOR = 4
# Minimum and maximum number of keys tracked by Spark's frequent-items sketch.
_TRACKED_KEY_LIMITS = (10_000, 1_000_000)


class HotKeys:
    """Skewed keys that would overload a shuffle task, detected lazily in one pass over the key columns.

    The estimate only affects how rows are partitioned, never the results.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows, self._columns = rows, columns

    @cached_property
    def hashes(self) -> list[int]:
        """Hashes of the hot keys. There are at most four per task, and the sketch is sized to find them all."""
        hashes_df = self._rows.select(
            F.xxhash64(
                *(nan_to_null(self._rows, name) for name in self._columns)
            ).alias("key")
        )
        max_hot_keys = _HOT_KEY_SPLIT_FACTOR * get_shuffle_partitions(
            hashes_df.sparkSession
        )
        sketch_size = min(
            max(10 * max_hot_keys, _TRACKED_KEY_LIMITS[0]), _TRACKED_KEY_LIMITS[1]
        )
        sketch_sql = (
            f"approx_top_k(key, {min(max_hot_keys, sketch_size)}, {sketch_size})"
        )
        row_count, top_keys = (
            coalesce_for_sketching(hashes_df).selectExpr("count(*)", sketch_sql).first()
        )
        return [
            key for key, count in top_keys if count > max(1, row_count / max_hot_keys)
        ]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_on: Sequence[str] | None = None,
    *,
    how: str = "left",
    null_matches: bool = False,
    hot: HotKeys | None = None,
    fits: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, adding its non-key columns. ``lookup_df`` must have unique join keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. NaN keys are treated as null, and ``null_matches``
    makes the join null-safe. Pass ``hot`` to detect hot keys in a DataFrame that is cheaper to scan than ``rows``,
    and ``fits`` if ``lookup_df`` has already passed ``fits_broadcast``.
    """
    lookup_on = lookup_on or on
    key_aliases = [f"_key{index}" for index in range(len(on))]
    lookup_df = lookup_df.withColumns(
        {key: nan_to_null(lookup_df, name) for key, name in zip(key_aliases, lookup_on)}
    ).drop(*lookup_on)
    key_pairs = [
        (nan_to_null(rows, name), F.col(key)) for name, key in zip(on, key_aliases)
    ]
    join_conditions = [
        left.eqNullSafe(right) if null_matches else left == right
        for left, right in key_pairs
    ]

    hot = hot or HotKeys(rows, on)
    fits = fits or fits_broadcast(lookup_df)
    if not fits and is_estimated_small(lookup_df):
        lookup_df = lookup_df.hint("merge")
    if fits or not hot.hashes:
        return rows.join(lookup_df, join_conditions, how).drop(*key_aliases)

    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot_key = F.xxhash64(*(left for left, _ in key_pairs)).isin(hot.hashes)
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot_key, _salt(rows, on, num_salts)).otherwise(0)
    )
    cast_keys = [
        F.col(key).try_cast(rows.schema[name].dataType)
        for name, key in zip(on, key_aliases)
    ]
    max_salt = F.when(F.xxhash64(*cast_keys).isin(hot.hashes), num_salts - 1).otherwise(
        0
    )
    replicated_df = lookup_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(
        replicated_df, [*join_conditions, F.col("_salt") == F.col("_copy")], how
    ).drop(*key_aliases, "_salt", "_copy")


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    null_matches: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a left ``lookup`` that shuffles only the rows that may match.

    ``lookup_df`` should be materialized and contain a small subset of the keys in ``rows``.
    """
    fits = fits_broadcast(lookup_df)
    if fits or is_estimated_small(rows):
        return lookup(
            rows, lookup_df, on, null_matches=null_matches, hot=hot, fits=fits
        )
    unmatched_df, candidates_df = split_candidates(mark_candidates(rows, on, lookup_df))
    joined_df = lookup(candidates_df, lookup_df, on, null_matches=null_matches, hot=hot)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _salt(rows: DataFrame, key_columns: Sequence[str], num_salts: int) -> Column:
    """Return a salt below ``num_salts`` that varies within a key but, unlike a random salt, is stable across task retries.

    The input partition ID spreads even exact duplicates. The first non-key integer column, usually an ID, spreads
    rows from the same partition.
    """
    integer_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    non_key_columns = [
        column(name) for name in integer_columns if name not in key_columns
    ]
    return F.pmod(
        F.hash(F.spark_partition_id(), *non_key_columns[:1]), F.lit(num_salts)
    )


def _select_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*(nan_to_null(rows, name).alias(name) for name in columns))


def distinct_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct keys, treating NaN as null."""
    return _select_keys(rows, columns).distinct()


def _find_unmatched_keys(rows: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct keys of ``rows`` missing from the parent, using one pre-aggregated shuffle of both sides' keys.

    If ``rows`` is small, as in a micro-batch, the parent is first filtered to its keys to avoid a full shuffle.
    """
    columns = parent_keys.columns
    if fits_broadcast(child_keys := distinct_keys(rows, columns)):
        parent_keys = lookup(
            parent_keys, child_keys, columns, how="left_semi", null_matches=True
        )
    all_keys = (
        _select_keys(rows, columns)
        .withColumn("_known", F.lit(False))
        .union(parent_keys.withColumn("_known", F.lit(True)))
    )
    if len(columns) == 1 and isinstance(all_keys.schema[0].dataType, IntegralType):
        return _find_unmatched_integer_keys(all_keys, columns[0])
    return (
        all_keys.groupBy(*map(column, columns))
        .agg(F.max("_known").alias("_known"))
        .where("NOT _known")
        .drop("_known")
    )


def _find_unmatched_integer_keys(all_keys: DataFrame, key_column: str) -> DataFrame:
    """Return the integer keys that have no ``_known`` row.

    Each range of 64 consecutive keys is shuffled as a single bitmap. Null gets its own bitmap.
    """
    key = column(key_column).cast("long")
    in_parent = F.col("_known")
    mask = bit_mask(F.coalesce(key, F.lit(0)))
    unmatched_bits = F.bit_or(mask).bitwiseXOR(
        F.bit_or(F.when(in_parent, mask).otherwise(0))
    )
    bitmaps_df = (
        all_keys.groupBy(F.shiftright(key, 6).alias("_word"))
        .agg(unmatched_bits.alias("_bits"))
        .where("_bits <> 0")
    )
    offsets_df = bitmaps_df.withColumn(
        "_place", F.expr("explode(sequence(0, 63))")
    ).where("getbit(_bits, _place) = 1")
    return offsets_df.select(
        F.expr("shiftleft(_word, 6) + _place")
        .cast(all_keys.schema[key_column].dataType)
        .alias(key_column)
    )


def find_orphan_keys(
    rows: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Materialize and return the distinct keys of ``rows`` missing from ``parent``. Matching is null-safe."""
    return materialize(
        _find_unmatched_keys(rows, _select_keys(parent, parent_columns).toDF(*columns))
    )


def _choose_orphan_filter_keys(
    source: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] | None,
) -> tuple[DataFrame, bool]:
    """Return the keys used to detect orphans, and whether they are orphan keys rather than parent keys.

    When the parent is large, the orphan keys are usually few enough to broadcast, which avoids shuffling full rows.
    """
    parent_keys = _select_keys(parent, parent_columns or columns).toDF(*columns)
    if fits_broadcast(parent_keys):
        return parent_keys.distinct(), False
    return find_orphan_keys(source, columns, parent, parent_columns or columns), True


def mark_orphans(
    rows: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] | None = None,
    *,
    flag: str = "orphan",
    optional: bool = False,
    source: DataFrame | None = None,
    sift: bool = False,
) -> DataFrame:
    """Add the Boolean column ``flag``, which is true if the row's key is missing from ``parent``.

    Matching is null-safe, but a null key is never an orphan if the foreign key is ``optional``. ``source`` is a
    cheaper table to scan that contains all the keys of ``rows``, such as the upstream raw table. With ``sift``,
    if the orphan keys are too large to broadcast, the rows are scanned a second time to avoid a full shuffle.
    """
    source = rows if source is None else source
    filter_keys, are_orphan_keys = _choose_orphan_filter_keys(
        source, columns, parent, parent_columns
    )
    hot_keys = HotKeys(source, columns)
    is_orphan = F.isnotnull("_listed") if are_orphan_keys else F.isnull("_listed")
    for name in columns if optional else ():
        is_orphan &= F.isnotnull(nan_to_null(rows, name))
    lookup_df = filter_keys.withColumn("_listed", F.lit(True))
    if sift and are_orphan_keys:
        joined_df = sparse_lookup(
            rows, lookup_df, columns, null_matches=not optional, hot=hot_keys
        )
    else:
        joined_df = lookup(
            rows,
            lookup_df,
            columns,
            null_matches=not optional,
            hot=hot_keys,
            fits=not are_orphan_keys,
        )
    return joined_df.withColumn(flag, is_orphan).drop("_listed")


def drop_orphans(
    rows: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] | None = None,
    *,
    optional: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Filter out the rows that ``mark_orphans`` would flag."""
    source = rows if source is None else source
    if optional:
        flagged_df = mark_orphans(
            rows,
            columns,
            parent,
            parent_columns,
            flag="_orphan",
            optional=True,
            source=source,
        )
        return flagged_df.where("NOT _orphan").drop("_orphan")
    filter_keys, are_orphan_keys = _choose_orphan_filter_keys(
        source, columns, parent, parent_columns
    )
    hot_keys = HotKeys(source, columns)
    how = "left_anti" if are_orphan_keys else "left_semi"
    return lookup(
        rows,
        filter_keys,
        columns,
        how=how,
        null_matches=True,
        hot=hot_keys,
        fits=not are_orphan_keys,
    )
