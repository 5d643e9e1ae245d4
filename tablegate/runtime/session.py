"""Helpers for creating a SparkSession and sharing it across threads."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

# These settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A suite generates a few hundred classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job runs in its own Spark application, so its cloned sessions can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each column expression slows down building a suite's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tablegate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Set a Spark config unless the caller already has, and revert it when the last thread exits the block."""
    with _defaults_lock:
        is_managed = (spark, key) in _default_ref_counts or spark.conf.get(
            key, None
        ) is None
        if is_managed:
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _defaults_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so one table's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_in_parallel(spark, *(partial(action, item) for item in items)))
    )
