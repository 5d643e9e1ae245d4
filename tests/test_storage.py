import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablegate.runtime.files import StoragePath
from tablegate.runtime.session import run_in_parallel
from tablegate.runtime.workspace import materialize, scratch_scope, shared_folder
from tablegate.sources import swaps
from tablegate.sources.history import HISTORY_SCHEMA, RunHistory
from tablegate.sources.merged import MergedTable
from tablegate.sources.tables import (
    append_table,
    read_csv,
    read_dataset,
    store_with_csv,
    write_csv,
    write_table,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
    count_parquet_rows,
)

RESULTS_SCHEMA = "run_id string, dataset string, rule string, executed_at string"


@given(
    st.lists(
        st.text(st.sampled_from('a ,"\\\r\n\t#é\0')) | st.text() | st.none(),
        min_size=15,
    )
)
@example(["a\r\nb", "\r", '""', '\\"', " x ", "#x", 'a\0"b', "null", "x" * 50_000])
def test_csv_round_trip_preserves_text(spark, table, tmp_path, texts):
    df = table(
        "text string, i int, again string",
        *((text, index, text) for index, text in enumerate(texts)),
    )
    write_csv(df, str(tmp_path))
    expected = [(index, text or None, text or None) for index, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            read_csv(spark, str(tmp_path), df.schema), "i", "text", "again"
        )
        == expected
    )

    stdlib_values = {}
    for name in list_data_files(tmp_path):
        with open(tmp_path / name, newline="", encoding="utf-8") as csv_file:
            stdlib_values |= {
                int(row["i"]): row["text"] for row in csv.DictReader(csv_file)
            }
    assert stdlib_values == {index: text or "" for index, text in enumerate(texts)}


def test_csv_round_trip_preserves_numeric_and_temporal_precision(
    spark, table, tmp_path
):
    df = table(
        "x double, at timestamp_ntz, day date, price decimal(18,2)",
        (
            0.1 + 0.2,
            datetime(2025, 3, 9, 2, 30, 0, 1),
            date(1970, 1, 1),
            Decimal("1.10"),
        ),
        (float("nan"), None, None, None),
        (float("-inf"), None, None, None),
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(read_csv(spark, str(tmp_path), df.schema)),
        collect_sorted_rows(df),
    )


def test_read_dataset_adds_ingest_metadata_to_plain_parquet_file(
    spark, table, tmp_path
):
    (tmp_path / "bronze").mkdir()
    table("x string", "b", "a").toPandas().to_parquet(
        tmp_path / "bronze/things.parquet"
    )
    things_df = read_dataset(spark, str(tmp_path), "bronze", "things")
    assert things_df.dtypes == [
        ("x", "string"),
        ("ingest_seq", "bigint"),
        ("ingested_at", "timestamp_ntz"),
    ]
    assert collect_sorted_rows(things_df, "ingest_seq", "x") == [(0, "b"), (1, "a")]
    with pytest.raises(FileNotFoundError, match="gold_things"):
        read_dataset(spark, str(tmp_path), "gold", "things")


def test_history_append_is_idempotent_and_keeps_duplicates_within_a_batch(
    spark, either_size, table, tmp_path
):
    history = RunHistory(spark, str(tmp_path))
    first_run = ("run 1", "d", "r", "now")
    second_run = ("run 2", "d", "r", "now")
    history.append(table(RESULTS_SCHEMA, first_run, first_run))
    initial_files = list_data_files(tmp_path)
    history.append(table(RESULTS_SCHEMA, first_run, second_run))
    all_files = list_data_files(tmp_path)
    history.append(table(RESULTS_SCHEMA, second_run))

    assert initial_files < all_files == list_data_files(tmp_path)
    assert collect_sorted_rows(history.read(), "run_id") == [
        ("run 1",),
        ("run 1",),
        ("run 2",),
    ]
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/csv/quality_runs/*", HISTORY_SCHEMA)
    ) == collect_sorted_rows(history.read())


def test_history_append_retry_completes_csv_export(spark, table, tmp_path, monkeypatch):
    history = RunHistory(spark, str(tmp_path))
    results_df = table(RESULTS_SCHEMA, ("run", "d", "r", "now"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tablegate.sources.history.write_csv", lambda *_: 1 / 0)
        history.append(results_df)
    history.append(results_df)
    assert (
        history.read().count()
        == read_csv(spark, f"{tmp_path}/csv/quality_runs/*", HISTORY_SCHEMA).count()
        == 1
    )


def test_corrupt_history_raises_and_is_not_overwritten(spark, table, tmp_path):
    # The bytes are arbitrary; they only need to be invalid Parquet.
    corrupt_file = tmp_path / "quality_runs.parquet"
    corrupt_file.write_bytes(b"damaged")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        RunHistory(spark, str(tmp_path)).append(
            table(RESULTS_SCHEMA, ("run", "d", "r", "now"))
        )
    assert corrupt_file.read_bytes() == b"damaged" and not list_data_files(tmp_path)


@pytest.mark.parametrize("partition_by", [(), ("id",)])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, partition_by):
    original_rows = collect_sorted_rows(
        store_with_csv(spark.range(2).selectExpr("id", "id AS x"), str(tmp_path), "t")
    )
    failing_df = spark.range(4, numPartitions=4).selectExpr("id", "1 div (3 - id) AS x")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(failing_df, f"{tmp_path}/t", partition_by, cluster=False)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_csv(failing_df, f"{tmp_path}/csv/t")
    with stopping_at(StoragePath, "rename", call=2):
        write_table(failing_df.where("id < 3"), f"{tmp_path}/t", partition_by)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/t")) == original_rows
    assert (
        collect_sorted_rows(read_csv(spark, f"{tmp_path}/csv/t", failing_df.schema))
        == original_rows
    )


def test_self_overwrite_succeeds_and_retains_previous_version(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/t")
    write_table(spark.read.parquet(f"{tmp_path}/t").where("id > 1"), f"{tmp_path}/t")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/t")) == [(2,)]
    assert spark.read.parquet(f"{tmp_path}/_replaced/t/*").count() == 3


def test_recovery_completes_append_interrupted_during_rename(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "id % 3 AS part")
    path = str(tmp_path)
    append_table(df.where("id < 2"), path, ["part"])
    with stopping_at(StoragePath, "rename", call=2):
        append_table(df.where("id >= 2"), path, ["part"])
    for _ in range(2):
        swaps.recover_pending_appends(spark, path)
        assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)


@pytest.fixture
def counters(spark, tmp_path):
    """A table that sums ``n`` by ``id``, so a lost or duplicated merge changes the totals."""
    path = str(tmp_path / "counters")
    schema = "id bigint, n bigint"
    return MergedTable(
        spark, path, schema, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 3
    )


def test_merge_is_incremental_and_idempotent(spark, table, counters):
    for _ in range(2):
        counters.merge(table(counters.schema, (1, 1), (1, 1), (25, 1), (None, 1)), 0)
    initial_files = list_data_files(counters.path)
    for _ in range(2):
        counters.merge(table(counters.schema, (1, 5), (None, 1)), 1)
    assert (
        list_data_files(counters.path) > initial_files
        and count_parquet_rows(counters.path) == 3 + 2
    )
    counters.merge(table(counters.schema), 2)
    assert (
        collect_sorted_rows(counters.read()) == [(1, 7), (25, 1), (None, 2)]
        and counters.next_number() == 3
    )


def test_compaction_limits_file_count_without_rewriting_large_segment(
    spark, table, counters
):
    counters.merge(spark.range(50_000).selectExpr("id", "1L AS n"), 0)
    large_files = set(counters.versions().inputFiles())
    for batch_id in range(1, 14):
        counters.merge(table(counters.schema, (0, 1)), batch_id)
        assert large_files < set(counters.versions().inputFiles())
        assert len(counters.versions().inputFiles()) <= len(large_files) + 3
    assert len(StoragePath(spark, counters.path).visible_names()) <= 8
    assert collect_sorted_rows(counters.read().where("n > 1")) == [(0, 14)]


@pytest.mark.parametrize("call, seen", [(1, 2), (2, 3)], ids=["merging", "compacting"])
def test_reads_are_consistent_after_interrupted_merge(table, counters, call, seen):
    batch_df = table(counters.schema, (1, 1), (2, 1))
    counters.merge(batch_df, 0)
    counters.merge(batch_df, 1)
    with stopping_at(StoragePath, "rename", call):
        counters.merge(batch_df, 2)
    assert collect_sorted_rows(counters.read()) == [(1, seen), (2, seen)]
    counters.merge(batch_df, 2)
    assert collect_sorted_rows(counters.read()) == [(1, 3), (2, 3)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        (scoped_paths,) = map(
            get_input_paths, run_in_parallel(spark, lambda: materialize(spark.range(3)))
        )
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in scoped_paths
        )
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
