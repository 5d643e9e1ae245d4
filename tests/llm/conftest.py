import pytest

from tablegate.llm.execution import ship_library
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(spark, table):
    """Return a DataFrame factory, ``documents((doc_id, text), ...)``.

    The result has up to three partitions and extra columns whose names collide with internal column names.
    """
    ship_library(spark)
    conflicting_columns = [
        f"'mine' AS `{name}`"
        for name in ("key", "row", "bucket", "start", "group", "ids", "a.b")
    ]
    return (
        lambda *rows: table("doc_id long, text string", *rows)
        .selectExpr("*", "'en' AS lang", *conflicting_columns)
        .coalesce(3)
    )


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(*EDGE_CASE_ROWS)
