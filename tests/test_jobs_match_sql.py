"""Compare each job's output with its reference SQL on sample, edge-case and empty datasets.

Jobs without reference SQL are only smoke-tested here; their accuracy is covered by other test modules.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tablegate.cli import Job, find_jobs
from tablegate.specs import expected_sql, has_sql
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    configured,
    duck,
    executed_plans,
    collect_sorted_rows,
)

JOBS = find_jobs()
SPARK_CONF_BY_SHOP = {
    "small_shop": {},
    "awkward_shop": LARGE_TABLE_CONF,
    "empty_shop": {},
}
# These jobs write hundreds of files, which is much faster on a local file system when they run serially.
DATE_PARTITIONED_JOBS = {
    *(
        "ingest_bronze",
        "stream_ingest_bronze",
        "conform_silver_orders",
        "refresh_late_partitions",
    ),
    *("publish_star_schema", "refresh_all_layers", "partition_all_layers"),
}


class JobResult(NamedTuple):
    folder: str
    columns: list[str]
    rows: list[tuple]


@pytest.fixture(scope="module")
def plans(spark):
    with executed_plans(spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module", params=SPARK_CONF_BY_SHOP)
def outcomes(request, spark, plans) -> dict[Job, Future[JobResult]]:
    """Run the selected jobs on one shop dataset. Small jobs spend most of their time waiting, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(job: Job) -> JobResult:
        result_df = job(spark, data_dir)
        if "error_detail" in result_df.columns:
            result_df = result_df.withColumn(
                "error_detail", F.when(F.length("error_detail") > 0, "unusable")
            )
        return JobResult(data_dir, result_df.columns, collect_sorted_rows(result_df))

    futures = {}
    for max_workers, job_names in (
        (4, JOBS.keys() - DATE_PARTITIONED_JOBS),
        (1, DATE_PARTITIONED_JOBS),
    ):
        with configured(spark, SPARK_CONF_BY_SHOP[request.param]), ThreadPoolExecutor(
            max_workers
        ) as pool:
            futures |= {
                job: pool.submit(run_job, job)
                for name, job in JOBS.items()
                if name in job_names and job in selected_jobs
            }
    return futures


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS.keys())
def test_job_matches_reference_sql(outcomes, job):
    actual = outcomes[job].result()
    if has_sql(job):
        expected = duck(actual.folder).sql(expected_sql(job))
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual.rows, expected.fetchall())


def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    outcomes, plans
):
    assert [
        plan
        for plan in plans
        if re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    ] == []
