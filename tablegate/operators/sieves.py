"""Shuffle-free prefiltering of rows against a key set that is too large to broadcast.

Uses a Bloom filter stored as a table that fits within the broadcast threshold. It has no false negatives, so only
the *candidate* rows need the exact join or window. False positives do not affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablegate.functions.values import column
from tablegate.runtime.sizes import max_broadcast_rows
from tablegate.runtime.workspace import materialize

CANDIDATE_FLAG = "_suspect"
# Above this many keys per 64-bit word, the Bloom filter excludes too few rows to justify a second scan.
_MOST_KEYS_PER_WORD = 32


def mark_candidates(
    df: DataFrame, key_columns: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Set ``CANDIDATE_FLAG`` on rows that may match the materialized ``keys_df`` or are already flagged.

    The keys come from ``key_columns``, possibly with widened types. If a Bloom filter would be ineffective, every
    row is flagged.
    """
    key_types = [keys_df.schema[name].dataType for name in key_columns]
    is_hashable = all(
        isinstance(dtype, IntegralType) or dtype == StringType() for dtype in key_types
    )
    num_keys = max(keys_df.count(), 1)
    num_words = min(num_keys, max_broadcast_rows(df.sparkSession, fields=2))
    if not is_hashable or num_keys > _MOST_KEYS_PER_WORD * num_words:
        return df.withColumn(CANDIDATE_FLAG, F.lit(True))

    key_hash = F.xxhash64(
        *(column(name).try_cast(dtype) for name, dtype in zip(key_columns, key_types))
    )
    word_index = F.pmod(key_hash, F.lit(num_words))
    key_mask = bit_mask(F.shiftright(key_hash, 52)).bitwiseOR(
        bit_mask(F.shiftright(key_hash, 58))
    )
    bloom_filter_df = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    is_candidate = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    if CANDIDATE_FLAG in df.columns:
        is_candidate |= F.col(CANDIDATE_FLAG)
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    return joined_df.withColumn(CANDIDATE_FLAG, is_candidate).drop("_word", "_bits")


def split_candidates(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(non-candidates, candidates)``. Each DataFrame scans the input separately."""
    return flagged_df.where(~F.col(CANDIDATE_FLAG)).drop(
        CANDIDATE_FLAG
    ), flagged_df.where(F.col(CANDIDATE_FLAG)).drop(CANDIDATE_FLAG)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, indexed by the lowest six bits of ``position``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
