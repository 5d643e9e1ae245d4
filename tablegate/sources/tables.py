"""Readers and writers for Parquet and CSV tables.

A table is stored in a directory as ``<name>.parquet`` or ``<name>/``. A layer's datasets are named
``<layer>_<dataset>``, so one job's output directory can be the next job's input directory. A layer can also
be read from its own subdirectory, as ``<layer>/<dataset>``.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.functions.values import column
from tablegate.runtime.files import StoragePath
from tablegate.runtime.session import default_setting, parallel_map
from tablegate.runtime.sizes import estimated_bytes
from tablegate.sources.origins import with_source_metadata, with_ingest_seq
from tablegate.sources.swaps import WriteFn, add_files, replace_folder

# Below this size, file-open overhead dominates a partitioned write. Rebalancing would assign every file to
# a single task, while using more than a few tasks only adds contention.
_SMALL_WRITE_BYTES = 16 << 20
_SMALL_WRITE_TASKS = 4
# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
_OPEN_PARTITIONS = 32

# Temporary boolean column marking rows that are already clustered by output partition. It is not persisted.
IN_PLACE = "_in_place"

# Standard CSV dialect: quotes are escaped by doubling, backslashes are literal, and timestamps keep full precision.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Uncompressed CSV is about seven times the size of Parquet. The fastest gzip level removes most of that overhead.
_CSV_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def table_path(spark: SparkSession, base_dir: str, *names: str) -> str:
    """Return the path of the first existing table in ``names``, or raise ``FileNotFoundError``."""
    for path in (
        f"{base_dir}/{name}{suffix}" for name in names for suffix in (".parquet", "")
    ):
        if StoragePath(spark, path).exists():
            return path
    raise FileNotFoundError(f"no table {names[0]} in {base_dir}")


def dataset_path(spark: SparkSession, base_dir: str, layer: str, dataset: str) -> str:
    return table_path(spark, base_dir, f"{layer}_{dataset}", f"{layer}/{dataset}")


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a Parquet table with the given schema, or with its stored schema if none is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(spark, base_dir, name))


def read_dataset(
    spark: SparkSession, base_dir: str, layer: str, dataset: str
) -> DataFrame:
    """Read one dataset of a layer with its stored schema, so checks run against the actual columns and types.

    Missing ingestion columns are derived from file metadata, for both single-file and multi-file tables: ``ingest_seq``
    numbers the rows from 0 by file name and row index, and ``ingested_at`` is the file's modification time.
    """
    df = spark.read.parquet(dataset_path(spark, base_dir, layer, dataset))
    columns = list(dict.fromkeys([*df.columns, "ingest_seq", "ingested_at"]))
    if columns == df.columns:
        return df
    if "ingested_at" not in df.columns:
        df = df.withColumn(
            "ingested_at",
            F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
        )
    if "ingest_seq" not in df.columns:
        df = with_ingest_seq(with_source_metadata(df), first=0)
    return df.select(*map(column, columns))


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of data files without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.select("path", "length", "modificationTime")


def read_layer(
    spark: SparkSession, base_dir: str, layer: str, datasets: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several datasets in parallel with ``read_dataset`` and return them keyed by name."""
    return parallel_map(
        spark, datasets, lambda dataset: read_dataset(spark, base_dir, layer, dataset)
    )


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition, so each partition gets a few large files instead of one per task.

    Rebalancing splits skewed partitions that are too large for one task, such as a peak day. Rows flagged as
    ``IN_PLACE`` are not shuffled.
    """
    if IN_PLACE in df.columns:
        clustered_df, unclustered_df = (
            df.where(cond).drop(IN_PLACE)
            for cond in (F.col(IN_PLACE), ~F.col(IN_PLACE))
        )
        return clustered_df.union(rebalance_by_partition(unclustered_df, partition_by))
    if estimated_bytes(df) < _SMALL_WRITE_BYTES:
        return df.repartition(_SMALL_WRITE_TASKS, *partition_by)
    return df.hint("rebalance", *partition_by)


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> WriteFn:
    """Return a function that writes ``df`` to a path as Parquet without repartitioning it."""
    writer = df.write.option("compression", "zstd").partitionBy(*partition_by)

    def write_unsorted(path: str) -> None:
        with default_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            _OPEN_PARTITIONS,
        ):
            writer.parquet(path)

    return write_unsorted if partition_by else writer.parquet


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = True
) -> None:
    """Overwrite the Parquet table at ``path``, leaving it unchanged if the write fails.

    For tables with only a few partitions, ``cluster=False`` avoids both the shuffle and the sort.
    """
    output_df = (
        rebalance_by_partition(df, partition_by) if partition_by and cluster else df
    )
    replace_folder(df.sparkSession, path, parquet_writer(output_df, partition_by))


def append_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append ``df`` to a partitioned Parquet table using ``add_files``."""
    add_files(
        df.sparkSession,
        path,
        rebalance_by_partition(df, partition_by)
        .write.partitionBy(*partition_by)
        .parquet,
    )


def store(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = True
) -> DataFrame:
    """Write ``df`` with ``write_table`` and read it back."""
    write_table(df, path, partition_by, cluster)
    return read_like(df.drop(IN_PLACE), path)


def store_with_csv(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write a table with ``store`` and export a copy under ``csv/`` for tools that cannot read Parquet."""
    stored_df = store(df, f"{base_dir}/{name}")
    write_csv(stored_df, f"{base_dir}/csv/{name}")
    return stored_df


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=list(partition_by))


def read_like(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema and column order of ``df``, even if it has no data files."""
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite the CSV table at ``path``. Nulls and empty strings are both written as empty fields.

    With ``gzip=True``, the same content is compressed into ``.csv.gz`` files.
    """
    options = _CSV_DIALECT | (_CSV_GZIP if gzip else {})
    replace_folder(
        df.sparkSession, path, df.write.options(**options, emptyValue="").csv
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``write_csv``, failing on any header or value that does not match the schema."""
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**_CSV_DIALECT, **strict_options).csv(path)
