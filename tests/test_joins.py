import pytest
from pyspark.sql import functions as F

from tablegate.operators.joins import drop_orphans, lookup, mark_orphans
from tablegate.runtime.sizes import estimated_bytes, fits_broadcast, is_estimated_small
from tests.support import configured, get_physical_plan, collect_sorted_rows
from tests.traffic import finished_stages


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third of the rows have join key 1 and another third have a null key."""
    return spark.range(0, 6000, 1, 24).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END) AS k"
    )


@pytest.fixture
def dimension(table):
    return table(
        "k bigint, label string",
        (None, "none"),
        *((key, f"key {key}") for key in range(3000)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_salted_lookup_matches_unsalted_join(
    as_if_large, facts, dimension, how, null_matches
):
    right_df = dimension.withColumnRenamed("k", "other")
    expected_df = facts.join(
        right_df, F.expr("k <=> other" if null_matches else "k = other"), how
    ).drop("other")
    salted_df = lookup(facts, dimension, ["k"], how=how, null_matches=null_matches)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)


def test_hot_keys_are_distributed_across_partitions(
    spark, as_if_large, facts, dimension
):
    with configured(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = lookup(facts, dimension, ["k"]).select(
            F.spark_partition_id().alias("task"), "label"
        )
        max_partition_rows = max(
            row["count"] for row in joined_df.groupBy("task").count().collect()
        )
    assert max_partition_rows < 6000 / 8


def test_small_table_is_broadcast_without_salting(facts, dimension):
    plan = get_physical_plan(lookup(facts, dimension, ["k"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_mark_orphans_avoids_child_shuffle_with_large_parent_and_few_orphans(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        flagged_df = mark_orphans(spark.range(50_002), ["id"], spark.range(50_000))
        assert "hashpartitioning" not in get_physical_plan(flagged_df)
        assert collect_sorted_rows(flagged_df.where("orphan"), "id") == [
            (50_000,),
            (50_001,),
        ]


def test_drop_orphans_with_small_child_and_large_parent(spark, table):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        parent_df = spark.range(50_000).selectExpr("nullif(id, 7) AS id")
        assert collect_sorted_rows(
            drop_orphans(table("id int", 1, 1, 7, None), ["id"], parent_df)
        ) == [(1,), (1,), (None,)]


def test_null_and_nan_match_only_null_parent_key(either_size, table):
    child_df = table("k double", 1.0, 1.0, 2.0, None, float("nan"))
    assert drop_orphans(child_df, ["k"], table("k int", 1, 1)).count() == 2
    assert drop_orphans(child_df, ["k"], table("k int", 1, None)).count() == 4
    assert drop_orphans(child_df, ["k"], table("k int", 2), optional=True).count() == 3


def test_composite_keys_must_match_on_all_columns(either_size, table):
    child_df = table("a int, b string", (1, "x"), (1, "y"), (2, None))
    parent_df = table("c int, d string", (1, "x"), (2, "y"), (2, None))
    assert collect_sorted_rows(
        drop_orphans(child_df, ["a", "b"], parent_df, ["c", "d"])
    ) == [(1, "x"), (2, None)]


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path):
    spark.range(200_000, numPartitions=1).write.option(
        "parquet.writer.version", "v2"
    ).parquet(f"{tmp_path}/keys")
    keys_df = spark.read.parquet(f"{tmp_path}/keys")
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(10 * estimated_bytes(keys_df))},
    ):
        assert (
            is_estimated_small(keys_df)
            and not fits_broadcast(keys_df)
            and fits_broadcast(keys_df.where("id < 9"))
        )
        assert "Broadcast" not in get_physical_plan(
            lookup(spark.range(10**6), keys_df, ["id"])
        )


def test_mark_orphans_shuffles_few_records_for_contiguous_ids(spark):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), finished_stages(spark) as stages:
        flagged_df = mark_orphans(spark.range(-1, 50_001), ["id"], spark.range(50_000))
        assert collect_sorted_rows(flagged_df.where("orphan"), "id") == [
            (-1,),
            (50_000,),
        ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5_000


def test_mark_orphans_handles_sparse_and_boundary_ids(as_if_large, table):
    matched_ids = [-(2**63) + 1, -64, 0, 64, 2**63 - 2]
    orphan_ids = [-(2**63), -65, -1, 63, 10**15, 2**63 - 1, None]
    flagged_df = mark_orphans(
        table("k bigint", *matched_ids, *orphan_ids),
        ["k"],
        table("k bigint", *matched_ids, 1),
    )
    assert collect_sorted_rows(flagged_df.where("orphan"), "k") == [
        (key,) for key in orphan_ids
    ]
