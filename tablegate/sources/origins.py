"""Row-level lineage for Parquet tables: source file, file version and ingestion sequence number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import row_hash
from tablegate.operators.joins import lookup
from tablegate.operators.ordering import add_running_totals
from tablegate.runtime.workspace import materialize


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row`` (zero-based index in the file). ``df`` must be read directly from files."""
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "source_row": F.col("_metadata.row_index"),
        }
    )


def with_file_digest(df: DataFrame) -> DataFrame:
    """Append a content digest to ``source_file`` to distinguish different uploads with the same file name."""
    # Each hash includes the row index, so duplicate rows do not cancel out in the XOR.
    digest = F.format_string("%016x", F.bit_xor(row_hash(df.columns))).alias("_digest")
    joined_df = lookup(
        df, materialize(df.groupBy("source_file").agg(digest)), ["source_file"]
    )
    return joined_df.withColumn(
        "source_file", F.concat_ws("#", "source_file", "_digest")
    ).drop("_digest")


def with_ingest_seq(df: DataFrame, first: int) -> DataFrame:
    """Add ``ingest_seq``, a gapless sequence starting at ``first``, ordered by ``source_file`` and ``source_row``.

    Only the per-file row counts are sorted, which avoids a global sort of the rows.
    """
    file_counts = add_running_totals(
        df.groupBy("source_file").agg(F.count("*").alias("rows")),
        [],
        ["source_file"],
        ["rows"],
    )
    offsets = materialize(
        file_counts.selectExpr(
            "source_file", f"{first} + rows_so_far - rows AS ingest_seq"
        )
    )
    # The aggregation hides the materialized table's ``_metadata`` column, so the name still resolves to that of ``df``.
    joined_df = lookup(
        df,
        offsets.groupBy("source_file").agg(F.min("ingest_seq").alias("ingest_seq")),
        ["source_file"],
    )
    return joined_df.withColumn("ingest_seq", F.col("ingest_seq") + F.col("source_row"))
