"""Test helpers for comparing results and inspecting output files and query plans."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablegate import shop
from tablegate.specs import expected_sql
from tests.awkward_shop import CONFIG_TABLES

SHOP_TABLES = (
    *(f"bronze_{dataset}" for dataset in shop.DATASETS),
    *("landing_orders", "order_reviews", "quality_runs", "audit_runs"),
    *CONFIG_TABLES,
)

# Make Spark execute small tables like large ones: no broadcast joins, and multiple tasks per stage.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
}


@cache
def duck(folder: str):
    """Return an in-memory DuckDB connection containing the folder's tables.

    The tables are materialized because Parquet statistics make DuckDB miss NaN values when it scans files directly.
    """
    connection = duckdb.connect()
    for name in SHOP_TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (2 if value is None else 1,)
        return 0, float(f"{value:.7g}") if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, job: Callable, folder: str) -> None:
    """Assert that the DataFrame matches the result of the job's reference SQL on the folder's tables."""
    expected = duck(folder).sql(expected_sql(job))
    assert df.columns == list(expected.columns)
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of all data files under a folder. Spark gives every file it writes a unique name."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def count_parquet_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet files under a folder."""
    return sum(
        pq.read_metadata(Path(folder, name)).num_rows
        for name in list_data_files(folder)
    )


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a ConnectionError in place of a function's n-th call, and assert that it aborts the block."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise ConnectionError
        return original(*args)

    with patch.object(owner, name, fail_on_nth_call), pytest.raises(ConnectionError):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan for a fresh execution of the DataFrame."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected, counted or written inside the block, in any thread."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    actions = {
        name: with_plan_capture(getattr(dataframe_cls, name))
        for name in ("collect", "count", "toArrow")
    }
    with patch.multiple(
        dataframe_cls,
        write=property(with_plan_capture(dataframe_cls.write.fget)),
        **actions,
    ):
        yield plans


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
