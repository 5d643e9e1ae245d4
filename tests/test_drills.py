import json
from collections import Counter

from tablegate import shop
from tablegate.operators import defects
from tablegate.plans.drills.planting import inject_defects, standard_defects
from tablegate.plans.drills.rehearsal import full_build_rehearsal
from tests.support import list_data_files, collect_sorted_rows


def test_sampling_depends_on_seed_but_not_row_order(spark):
    defect_specs = [
        defects.wrong_value("zero", 5, "id", 0),
        defects.duplicate_row("copy", 2),
    ]
    ascending_df = spark.range(0, 5000, 1, 2)
    descending_df = spark.range(4999, -1, -1, 7)
    targets = collect_sorted_rows(
        defects.sample_targets(ascending_df, "id", defect_specs, seed=1)
    )
    assert [row[:2] for row in targets] == [
        ("copy", 1),
        ("copy", 2),
        *(("zero", rank) for rank in range(1, 6)),
    ]
    assert targets == collect_sorted_rows(
        defects.sample_targets(descending_df, "id", defect_specs, seed=1)
    )
    assert targets != collect_sorted_rows(
        defects.sample_targets(ascending_df, "id", defect_specs, seed=2)
    )


def test_sampling_returns_distinct_keys_from_heavily_duplicated_input(spark):
    duplicates_df = spark.range(50_000).selectExpr("id % 12 AS id")
    targets_df = defects.sample_targets(
        duplicates_df,
        "id",
        [defects.duplicate_row("few", 10), defects.duplicate_row("all", 20)],
        seed=0,
    )
    assert Counter(
        rule for rule, _ in set(collect_sorted_rows(targets_df, "rule", "id"))
    ) == {"few": 10, "all": 12}


def test_injected_changes_match_defect_log(spark, awkward_shop, tmp_path):
    defect_log = inject_defects(spark, awkward_shop, str(tmp_path), seed=5).collect()
    source = shop.read_bronze_layer(spark, awkward_shop)
    corrupted = shop.read_bronze_layer(spark, f"{tmp_path}/corrupted")
    parent_keys = {
        name: {row[0] for row in source[name].collect()}
        for name in ("customers", "orders")
    }
    defect_predicates = {
        "completeness_state": lambda row: row.state is None,
        "completeness_unit_price": lambda row: row.unit_price is None,
        "completeness_channel": lambda row: row.channel is None,
        "domain_order_status": lambda row: row.order_status == "in_review",
        "positive_quantity": lambda row: row.quantity == 0 or 25 <= row.quantity <= 79,
        "referential_customer_id": lambda row: row.customer_id
        not in parent_keys["customers"],
        "uniqueness_order_id": lambda row: True,
        "outlier_order_amount": lambda row: 25 <= row.quantity <= 79,
        "domain_payment_method": lambda row: row.payment_method == "crypto",
        "referential_order_id": lambda row: row.order_id not in parent_keys["orders"],
        "freshness_event_timestamp": lambda row: str(row.event_timestamp)
        == "2026-04-01 00:00:00",
    }
    for dataset in shop.DATASETS:
        source_rows, corrupted_rows = (
            source[dataset].collect(),
            corrupted[dataset].collect(),
        )
        source_by_seq = {row.ingest_seq: row for row in source_rows}
        expected_counts = Counter(row.ingest_seq for row in source_rows)
        allowed_changes = {seq: set() for seq in source_by_seq}
        for defect in standard_defects(dataset, source):
            target_seqs = {
                entry.ingest_seq for entry in defect_log if entry.rule == defect.rule
            }
            assert len(target_seqs) == min(defect.count, len(source_by_seq))
            assert all(
                defect_predicates[defect.rule](row)
                for row in corrupted_rows
                if row.ingest_seq in target_seqs
            )
            for seq in target_seqs:
                allowed_changes[seq] |= set(defect.changes)
                expected_counts[seq] *= 2 if defect.repeats_row else 1
        assert Counter(row.ingest_seq for row in corrupted_rows) == expected_counts
        for row in corrupted_rows:
            changed_columns = {
                name
                for name in row.asDict()
                if repr(row[name]) != repr(source_by_seq[row.ingest_seq][name])
            }
            assert changed_columns <= allowed_changes[row.ingest_seq]
    assert list_data_files(tmp_path / "corrupted/csv/defect_log")


def test_full_build_rehearsal_is_reproducible_and_row_counts_reconcile(
    spark, small_shop, tmp_path
):
    report_df = full_build_rehearsal(spark, small_shop, str(tmp_path), seed=3)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        full_build_rehearsal(spark, small_shop, str(tmp_path), seed=3)
    )
    output_dir = tmp_path / "rehearsal"
    for row in report_df.collect():
        assert row.planted_defects > 0 and row.changed_rows > 0
        for layer, expected in (("bronze", row.bronze_rows), ("gold", row.gold_rows)):
            assert (
                spark.read.parquet(f"{output_dir}/{layer}_{row.dataset}").count()
                == expected
            )
            assert list_data_files(output_dir / "csv" / f"{layer}_{row.dataset}")
    (summary_file,) = list_data_files(output_dir / "build_summary")
    summary = json.loads((output_dir / "build_summary" / summary_file).read_text())
    assert summary["seed"] == 3 and [
        entry["dataset"] for entry in summary["datasets"]
    ] == sorted(shop.DATASETS)
