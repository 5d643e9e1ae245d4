"""Each stream, fed in pieces and stopped at the worst moments, ends with the result of its batch SQL."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablegate.plans.layers.ingest import ingest_bronze
from tablegate.shop import PERIOD_END
from tablegate.streaming import alerts, events, feeds, orders, payments, uploads
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    duck,
    collect_sorted_rows,
    count_parquet_rows,
)

STREAMING_JOBS = [
    (orders, orders.stream_incremental_suite, ["bronze_orders"]),
    (orders, orders.stream_gold_orders, ["bronze_orders"]),
    (events, events.stream_event_dedup, ["bronze_events"]),
    (events, events.stream_event_windows, ["bronze_events"]),
    (payments, payments.stream_payment_quarantine, ["bronze_payments"]),
    (payments, payments.stream_payment_matching, ["bronze_payments", "bronze_orders"]),
    (alerts, alerts.stream_rule_alerts, ["quality_runs"]),
]
QUARANTINE_BY_JOB = {
    events.stream_event_dedup: ("quarantine_unique_events", "event_id IS NULL"),
    events.stream_event_windows: (
        "quarantine_event_windows",
        f"coalesce(event_timestamp > '{PERIOD_END}', true)",
    ),
}
NUM_BATCHES = 4


def create_landing_dir(source: str, inbox: Path, streamed: list[str]) -> None:
    """A copy of the source in which the streamed tables are folders without files."""
    shutil.copytree(
        source, inbox, ignore=lambda *_: [f"{name}.parquet" for name in streamed]
    )
    for name in streamed:
        (inbox / name).mkdir()


def write_batch_file(
    source: str, inbox: Path, name: str, piece: int, sort_by: str | None = None
) -> None:
    rows = pq.read_table(f"{source}/{name}.parquet")
    rows, size = rows.sort_by(sort_by) if sort_by else rows, len(
        rows
    ) // NUM_BATCHES + 1
    pq.write_table(
        rows.slice(piece * size, size), inbox / name / f"piece-{piece}.parquet"
    )


@pytest.mark.parametrize(
    "module, job, streamed",
    STREAMING_JOBS,
    ids=[job.__name__ for _, job, _ in STREAMING_JOBS],
)
def test_restarts_neither_lose_nor_double_rows(
    spark, awkward_shop, tmp_path, monkeypatch, module, job, streamed
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    create_landing_dir(awkward_shop, inbox, streamed)

    def run(*pieces: int):
        for name in streamed:
            for piece in pieces:
                write_batch_file(awkward_shop, inbox, name, piece)
        return job(spark, str(inbox), output, files_per_batch=1)

    def drain_but_stop_before_committing(stream, checkpoint, process):
        def process_then_stop(batch, batch_id):
            process(batch, batch_id)
            raise ConnectionError

        feeds.drain(stream, checkpoint, process_then_stop)

    assert run().isEmpty()
    run(0)
    with monkeypatch.context() as stopped, pytest.raises(
        StreamingQueryException, match="ConnectionError"
    ):
        stopped.setattr(module, "drain", drain_but_stop_before_committing)
        run(1, 2)
    # The piece after the last one is a file without rows.
    assert_matches_sql(run(3, NUM_BATCHES), job, awkward_shop)

    if job in QUARANTINE_BY_JOB:
        name, condition = QUARANTINE_BY_JOB[job]
        expected = (
            duck(awkward_shop)
            .sql(f"SELECT count(*) FROM bronze_events WHERE {condition}")
            .fetchall()
        )
        assert [(spark.read.parquet(f"{output}/{name}").count(),)] == expected


def test_rule_states_carry_over_when_results_come_in_time_order(
    spark, awkward_shop, tmp_path
):
    inbox = tmp_path / "inbox"
    create_landing_dir(awkward_shop, inbox, ["quality_runs"])
    for piece in range(NUM_BATCHES):
        write_batch_file(
            awkward_shop, inbox, "quality_runs", piece, sort_by="executed_at"
        )
        states = alerts.stream_rule_alerts(spark, str(inbox), str(tmp_path / "output"))
    assert_matches_sql(states, alerts.stream_rule_alerts, awkward_shop)


@pytest.mark.parametrize(
    "job, streamed, key",
    [
        (events.stream_event_dedup, ["bronze_events"], "event_id"),
        (orders.stream_gold_orders, ["bronze_orders"], "order_id"),
        (
            payments.stream_payment_matching,
            ["bronze_payments", "bronze_orders"],
            "order_id",
        ),
    ],
)
def test_late_rows_cost_a_few_written_rows_even_with_a_null_key(
    spark, awkward_shop, tmp_path, job, streamed, key
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    create_landing_dir(awkward_shop, inbox, streamed)
    for name in streamed:
        shutil.copyfile(f"{awkward_shop}/{name}.parquet", inbox / name / "all.parquet")
    job(spark, str(inbox), str(output))
    before = count_parquet_rows(output)
    for name in streamed:
        late = (
            f"SELECT DISTINCT ON ({key}) * FROM {name} WHERE coalesce({key} = 20, true)"
        )
        duck(awkward_shop).sql(late).write_parquet(str(inbox / name / "late.parquet"))
    job(spark, str(inbox), str(output))
    assert before > 300 and 0 < count_parquet_rows(output) - before <= 5


def test_uploads_land_once_across_a_stop_and_under_a_used_name(
    spark, awkward_shop, tmp_path, monkeypatch
):
    inbox = tmp_path / "in box"
    output = str(tmp_path / "output")
    create_landing_dir(awkward_shop, inbox, ["landing_orders"])
    land = uploads.land
    expected = duck(awkward_shop).sql("FROM landing_orders")

    def run(*pieces: int):
        for piece in pieces:
            write_batch_file(awkward_shop, inbox, "landing_orders", piece)
        return uploads.stream_ingest_bronze(
            spark, str(inbox), output, files_per_batch=1
        )

    assert run().isEmpty()
    with monkeypatch.context() as stopped, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        stopped.setattr(uploads, "land", lambda *arguments: land(*arguments) or 1 / 0)
        run(0, 1)
    run(2, NUM_BATCHES)
    write_batch_file(awkward_shop, inbox, "landing_orders", 3)
    (inbox / "landing_orders/piece-3.parquet").replace(
        inbox / "landing_orders/piece-0.parquet"
    )
    landed = run()
    assert_same_rows(
        collect_sorted_rows(landed, *expected.columns), expected.fetchall()
    )
    assert landed.select("source_file", "source_row").distinct().count() == len(
        expected
    )

    files = list_data_files(f"{output}/bronze_uploaded_orders")
    run(1)
    assert list_data_files(f"{output}/bronze_uploaded_orders") == files


def test_the_stream_and_the_batch_job_know_a_single_file_by_the_same_name(
    spark, awkward_shop, tmp_path
):
    streamed = collect_sorted_rows(
        uploads.stream_ingest_bronze(spark, awkward_shop, str(tmp_path))
    )
    assert len(streamed) == len(duck(awkward_shop).sql("FROM landing_orders"))
    assert (
        collect_sorted_rows(ingest_bronze(spark, awkward_shop, str(tmp_path)))
        == streamed
    )
