"""Ingestion metadata columns added to raw tables, and helpers for partition columns.

``ingest_seq`` is a row's position in its table's ingestion log: lower values come first, and rows with the
same value are exact duplicates. ``ingested_at`` is the timestamp of the load that ingested the row.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablegate.functions.values import column

TECHNICAL_COLUMNS = (
    "ingest_seq",
    "ingested_at",
    "ingest_date",
    "source_file",
    "source_row",
)


def get_business_columns(df: DataFrame) -> list[str]:
    """Return the columns supplied by the source system, in schema order."""
    return [name for name in df.columns if name not in TECHNICAL_COLUMNS]


def with_partition_columns(
    df: DataFrame, partition_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and its partition column names, partitioning by a derived date column for each timestamp.

    ``event_timestamp`` maps to ``event_date``. ``ingested_at`` maps to ``ingest_date`` and can be given by either name.
    """
    names = []
    for name in (
        "ingested_at" if name == "ingest_date" else name for name in partition_by
    ):
        names.append(name)
        if isinstance(df.schema[name].dataType, (TimestampType, TimestampNTZType)):
            names[-1] = (
                "ingest_date"
                if name == "ingested_at"
                else re.sub("_(timestamp|time|at)$", "", name) + "_date"
            )
            df = df.withColumn(names[-1], column(name).cast("date"))
    return df, names
