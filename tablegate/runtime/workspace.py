"""Scratch tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

An intermediate result that is needed twice, or that feeds a loop, is written there as Parquet. Unlike
a cache it outlives any executor, and Spark plans the next step from its true size. A scratch table is removed
when its ``scratch_scope`` ends or, outside of one, when the program does.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablegate.runtime.files import StoragePath

_unscoped_tables: list[StoragePath] = []
_scope_tables: ContextVar[list[StoragePath]] = ContextVar(
    "scope_tables", default=_unscoped_tables
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode, fall back to a temp directory without modifying the session."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="tablegate-")


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/tablegate-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or, for a trial run without one, a unique path under the shared directory."""
    return output_dir or _new_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, computing it once and truncating its lineage."""
    spark = rows.sparkSession
    path = _new_folder(spark, "scratch")
    rows.write.parquet(path)
    _scope_tables.get().append(StoragePath(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Results must be consumed inside the block."""
    scratch_tables: list[StoragePath] = []
    token = _scope_tables.set(scratch_tables)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for table in scratch_tables:
            table.remove()


def materialize_steps(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


@atexit.register
def _remove_unscoped_tables() -> None:
    # Best-effort cleanup: the tables cannot be deleted if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        for table in _unscoped_tables:
            table.remove()
