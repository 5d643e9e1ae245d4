"""Compute order-independent fingerprints of table contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import column, row_hash
from tablegate.layout import get_business_columns
from tablegate.runtime.frames import Tables, union_all

_HASH_SEEDS = (1, 2)


def fingerprint_table(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and a hexadecimal SHA-256 ``digest`` of the multiset of rows.

    Each row is hashed to 128 bits and the hashes are summed. The sum is independent of row order and file layout,
    shuffles no data rows and, unlike XOR, does not cancel out duplicates. The digest detects accidental changes
    but is not secure against deliberately crafted collisions.
    """
    columns = sorted(df.columns)
    hash_sums = [
        F.sum(row_hash(columns, seed).cast("decimal(28,0)")) for seed in _HASH_SEEDS
    ]
    digest_input = F.concat_ws(
        "|",
        F.lit(",".join(columns)),
        *(agg.cast("string") for agg in (F.count("*"), *hash_sums))
    )
    return df.agg(
        F.count("*").alias("row_count"), F.sha2(digest_input, 256).alias("digest")
    )


def fingerprint_tables(tables: Tables, name_col: str) -> DataFrame:
    """Apply ``fingerprint_table`` to each table's business columns, adding the table name as ``name_col``."""
    return union_all(
        fingerprint_table(df.select(*map(column, get_business_columns(df)))).select(
            F.lit(name).alias(name_col), "*"
        )
        for name, df in tables.items()
    )


def compare_versions(versions: Tables, base_version: str) -> DataFrame:
    """Return the fingerprint of each version of a table, with ``version_name`` and ``same_as_base``."""
    fingerprints_df = fingerprint_tables(versions, "version_name")
    base_digest = F.max(F.when(F.col("version_name") == base_version, F.col("digest")))
    with_base_df = fingerprints_df.agg(
        F.inline(F.collect_list(F.struct("*"))), base_digest.alias("base_digest")
    )
    return with_base_df.withColumn(
        "same_as_base", F.col("digest") == F.col("base_digest")
    ).drop("base_digest")
