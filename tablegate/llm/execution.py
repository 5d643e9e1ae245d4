"""Spark execution helpers for the text operators: memory-bounded Arrow UDFs, row keys and materialization."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tablegate.functions.values import column
from tablegate.llm.arrays import to_python_list, slice_by_size
from tablegate.runtime.files import StoragePath
from tablegate.runtime.workspace import (
    materialize_counting,
    materialize_steps,
    resolve_output_dir,
)

# Bytes of text a task processes at a time. Intermediate arrays can be up to 50x the size of the text.
SLICE_BYTES = 2 << 20
# Fixed per-row overhead, which caps the row count of a slice of short texts.
_ROW_BYTES = 256

ROW_KEY_TYPE = "struct<doc_id: long, content: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Equal id and text give equal keys."""
    # Match the type of a materialized key exactly, so joins need no cast and can reuse an existing shuffle by key.
    return F.struct("doc_id", F.xxhash64(text())).cast(ROW_KEY_TYPE)


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the original columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(
        row_key().alias("key"), F.struct(*map(column, docs.columns)).alias("row")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), text().alias("text"))


def unwrap_with_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Flatten the ``row`` struct and add a column, replacing any existing column with the same name."""
    retained_fields = [
        field
        for field in rows.schema["row"].dataType.names
        if field.lower() != name.lower()
    ]
    return rows.select(
        *(F.col("row")[field].alias(field) for field in retained_fields),
        value.alias(name),
    )


def digest(content: Column | str) -> Column:
    """Return a SHA-256 digest truncated to 128 bits, enough to identify content in a corpus of any size."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def materialize_with_row_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_counting(rows, F.lit(True))


def _slice_by_bytes(columns: Iterable[pa.Array], budget: int) -> Iterator[slice]:
    """Split rows into slices of about ``budget`` bytes. Integers are treated as sizes; nested columns are ignored."""
    flat_columns = (values for values in columns if not pa.types.is_nested(values.type))
    sizes = (
        values if pa.types.is_integer(values.type) else pc.binary_length(values)
        for values in flat_columns
    )
    return slice_by_size(
        sum(size.to_numpy().astype(np.int64) for size in sizes) + _ROW_BYTES, budget
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Decode invalid UTF-8, which Spark allows in string columns, as replacement characters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in to_python_list(texts.cast(pa.binary()))
            ],
            texts.type,
        )
    return texts


def apply_text_udf(
    function: Callable, return_type: str, *input_cols: Column, budget: int = SLICE_BYTES
) -> Column:
    """Apply ``function`` as an Arrow UDF to ``input_cols`` (the document text by default), one slice at a time."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = (
            function(*(_sanitize_utf8(values[row_slice]) for values in columns))
            for row_slice in _slice_by_bytes(columns, budget)
        )
        result = pa.chunked_array(
            [_as_array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()
        release_memory()
        return result

    return F.arrow_udf(apply_in_slices, data_type)(*(input_cols or [text()]))


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes a slice of rows and returns columns keyed by name.

    The ``sized_by`` column holds each row's text, bytes or size, and must not be null.
    """
    build_batch = make_batch_builder(schema)

    def apply_in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, sized_by):
            yield build_batch(function(batch_slice))

    return rows.mapInArrow(apply_in_slices, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[..., Mapping],
    schema: str,
    cogroup_df: DataFrame | None = None,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that takes the rows for one key and returns columns keyed by name.

    If ``cogroup_df`` is given, the function also receives its rows for that key, and either side may be empty. Each
    group is loaded into memory, so the caller must bound its size.
    """
    build_batch = make_batch_builder(schema)

    def apply_to_group(*tables: pa.Table) -> pa.Table:
        batches = (
            pa.record_batch(
                [values.combine_chunks() for values in table.columns], table.schema
            )
            for table in tables
        )
        result = pa.table(build_batch(function(*batches)))
        release_memory()
        return result

    if cogroup_df is None:
        return rows.groupBy(key).applyInArrow(
            lambda group: apply_to_group(group), schema
        )
    return (
        rows.groupBy(key)
        .cogroup(cogroup_df.groupBy(key))
        .applyInArrow(lambda left, right: apply_to_group(left, right), schema)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.set_column(
            batch.schema.get_field_index(sized_by),
            sized_by,
            _sanitize_utf8(batch[sized_by]),
        )
        for row_slice in _slice_by_bytes([batch[sized_by]], SLICE_BYTES):
            yield batch[row_slice]
        release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_batch_builder(schema: str) -> Callable[[Mapping], pa.RecordBatch]:
    """Return a function, for use inside a task, that orders and casts named columns to match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [_as_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _as_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step pipeline and free the disk space used by its intermediate steps.

    Scratch tables are deleted once the result is persisted. Shuffle files are deleted as each step finishes, rather
    than at a later garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_steps(build)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@cache
def ship_library(spark: SparkSession) -> None:
    """Make a source checkout of the library importable on the executors. No-op for a zip passed to ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    with io.BytesIO() as buffer:
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{resolve_output_dir(spark, None)}.zip"
        StoragePath(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
