"""Streaming ingestion of uploads: each file is written to bronze exactly once, unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.plans.layers.ingest import land, read_landed
from tablegate.runtime.workspace import resolve_output_dir, scratch_scope
from tablegate.sources.merged import MergedTable
from tablegate.sources.origins import with_source_metadata
from tablegate.sources.tables import list_files, literal_path, table_path
from tablegate.streaming.feeds import FILES_PER_BATCH, drain, read_parquet_stream

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")
_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


def stream_ingest_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Add upload files to ``bronze_uploaded_orders`` as they arrive, and return that table.

    A file stream never looks at a name twice. So the size and time of each file are noted, and any file that differs
    from its note afterwards is landed too.
    """
    output_root = resolve_output_dir(spark, output_dir)
    source_path = table_path(spark, data_dir, "landing_orders")
    bronze_path = f"{output_root}/bronze_uploaded_orders"
    schema = shop.upload_schema("orders")
    manifest = MergedTable(
        spark,
        f"{output_root}/uploaded_order_files",
        _FILE_SCHEMA,
        lambda df: df.distinct(),
    )

    def ingest_batch(records_df: DataFrame, file_metadata_df: DataFrame) -> None:
        land(records_df, bronze_path)
        manifest.merge(file_metadata_df, manifest.next_number())

    uploads_df = read_parquet_stream(spark, source_path, schema, files_per_batch)
    stream_df = with_source_metadata(
        uploads_df.withColumn(
            "file", F.struct(*(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS))
        )
    )
    checkpoint_path = f"{output_root}/checkpoints/bronze_uploaded_orders"
    drain(
        stream_df,
        checkpoint_path,
        lambda batch_df, _: ingest_batch(
            batch_df.drop("file"), batch_df.select("file.*")
        ),
    )

    source_files_df = list_files(spark, source_path).select(
        "path", *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS)
    )
    while (
        changed_files := source_files_df.join(
            manifest.read(), list(_FILE_METADATA_COLUMNS), "left_anti"
        )
        .limit(files_per_batch)
        .toArrow()
    ):
        with scratch_scope():
            changed_df = spark.read.schema(schema).parquet(
                *map(literal_path, changed_files["path"].to_pylist())
            )
            ingest_batch(
                with_source_metadata(changed_df),
                spark.createDataFrame(
                    changed_files.select(list(_FILE_METADATA_COLUMNS))
                ),
            )
    return read_landed(spark, bronze_path, schema)
