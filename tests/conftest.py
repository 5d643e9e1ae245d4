import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tablegate.runtime.frames import create_small_df
from tablegate.runtime.session import start_session
from tests.awkward_shop import generate_edge_case_rows, write_tables
from tests.support import LARGE_TABLE_CONF, configured

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent behavior."""
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            # On tiny tables, compiling and loading generated code takes longer than running it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the default config and the large-table config (``as_if_large``)."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory, ``table(schema, *rows)``. Single-column rows may be passed as scalars."""
    return lambda schema, *rows: create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def make_shop(tmp_path_factory, small_shop):
    """Return a data directory factory, ``make_shop(bronze_orders=[...], ...)``. Omitted data tables are empty."""
    empty_tables = dict.fromkeys(generate_edge_case_rows(seed=1), [])
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("shop"), empty_tables | rows_by_table, Path(small_shop)
    )


@pytest.fixture(scope="session")
def awkward_shop(make_shop) -> str:
    return make_shop(**generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_shop(make_shop) -> str:
    return make_shop()
