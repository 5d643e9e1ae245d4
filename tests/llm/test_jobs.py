"""Smoke tests that run every job on tables containing only edge-case rows."""

import pytest

from tablegate.cli import get_module_jobs, main
from tablegate.llm import jobs

JOBS = get_module_jobs(jobs)
CONFLICTING_COLUMNS = (
    "held_out",
    "score",
    "language",
    "quality",
    "fertility",
    "repeats",
    "count",
    "length",
    "ids",
    "key",
)


@pytest.fixture(scope="module")
def blank_corpus(table, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("blank")
    tables = {
        "documents": table(
            "doc_id long, text string, lang string",
            (1, None, "en"),
            (1, "", None),
            (None, None, None),
        ),
        "labels": table("doc_id long, quality int", (1, 1), (1, None), (None, 0)),
    }
    for name, df in tables.items():
        extra_columns = [
            f"'x' AS {column}"
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        ]
        df.selectExpr("*", *extra_columns).write.parquet(f"{data_dir}/{name}")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_returns_one_row_per_document_with_blank_text_and_conflicting_columns(
    spark, blank_corpus, name
):
    assert len(JOBS[name](spark, blank_corpus).collect()) == 3


def test_jobs_run_from_the_command_line(spark, blank_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("tablegate.cli.start_session", lambda master: spark)
    assert (
        main(
            [
                "packing_layout",
                blank_corpus,
                "--capacity",
                "2",
                "--save-to",
                f"{tmp_path}/layout",
            ],
            JOBS,
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/layout")
        .select("sequence_id")
        .distinct()
        .count()
        == 2
    )
