"""Test YAML contracts for user-defined datasets."""

import zipfile
from datetime import date, datetime

import pytest

from tablegate.plans.layers.refresh import partition_all_layers, refresh_all_layers
from tablegate.plans.validation.contracts import validate_contract_files
from tablegate.sources.contract_files import read_contract_files
from tablegate.sources.tables import write_table
from tests.support import collect_sorted_rows

pytest.importorskip("yaml")

CONTRACT_FILES = {
    "sites.yml": """
contract: {name: sites, update: {frequency: daily, sla_minutes: 60}, governance: {retention_days: 30}}
schema:
  primary_key: [site_id]
  columns:
    - {name: site_id, type: int32, nullable: false}
    - {name: kind, type: string, nullable: false, accepted_values: [roof, field]}
quality:
  critical_rules: [schema_matches_contract, primary_key_not_null, kind_domain]
  warning_rules: [freshness_within_sla, looks_right]
""",
    "readings.yml": """
contract:
  name: readings
  update: {frequency: 15min, sla_minutes: 10}
  governance: {retention_days: 30}
  storage: {partition_by: {bronze: [ingest_date], silver: [site_id], gold: [day]}}
schema:
  primary_key: [reading_id]
  foreign_keys: {site_id: sites.site_id}
  columns:
    - {name: reading_id, type: int32, nullable: false}
    - {name: site_id, type: int32, nullable: true}
    - {name: power_watts, type: double, nullable: false, constraints: [value >= 0]}
    - {name: day, type: date, nullable: false}
quality:
  critical_rules: [primary_key_unique, foreign_keys_exist, power_valid]
  warning_rules: [day_not_in_future, power_watts_outlier_rate]
""",
    "catalog.yml": "assets: [{dataset: sites, gold_path: lake/gold/dim_site/}]",
}


@pytest.fixture
def folder(table, tmp_path) -> str:
    for name, text in CONTRACT_FILES.items():
        (tmp_path / name).write_text(text)
    day = date(2025, 6, 1)
    ingested_at = datetime(2025, 6, 1, 11)
    tables = {
        "sites": ("site_id int, kind string", [(1, " Roof"), (2, "cellar")]),
        "readings": (
            "reading_id int, site_id int, power_watts double, day date",
            [
                (1, 1, 5.0, day),
                (1, 1, 6.0, day),
                (2, 2, 5.0, day),
                (3, None, 6.0, day),
                (4, 9, -90.0, day),
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        bronze_rows = [(*row, seq, ingested_at) for seq, row in enumerate(rows)]
        bronze_df = table(
            f"{schema}, ingest_seq bigint, ingested_at timestamp_ntz", *bronze_rows
        )
        write_table(bronze_df, f"{tmp_path}/bronze/{name}")
    return str(tmp_path)


def test_named_rules_run_with_configured_severity(spark, folder):
    results_df = validate_contract_files(
        spark, folder, contracts_dir=folder, now="2025-06-01 12:00:00"
    )
    assert collect_sorted_rows(
        results_df, "dataset", "rule", "severity", "status", "total_rows", "failed_rows"
    ) == [
        ("readings", "day_not_in_future", "warning", "PASS", 5, 0),
        ("readings", "power_valid", "critical", "FAIL", 5, 1),
        ("readings", "power_watts_outlier_rate", "warning", "FAIL", 5, 1),
        ("readings", "reading_id_unique", "critical", "FAIL", 5, 2),
        ("readings", "site_id_referential_integrity", "critical", "FAIL", 4, 1),
        ("sites", "freshness_within_sla", "warning", "PASS", 2, 0),
        ("sites", "kind_domain", "critical", "FAIL", 2, 2),
        ("sites", "looks_right", "warning", "FAIL", None, 0),
        ("sites", "schema_matches_contract", "critical", "PASS", 2, 0),
        ("sites", "site_id_not_null", "critical", "PASS", 2, 0),
    ]


def test_refresh_uses_contract_files(spark, folder, tmp_path):
    summary_df = refresh_all_layers(spark, folder, folder, contracts_dir=folder)
    assert collect_sorted_rows(summary_df) == [
        ("readings", "gold_readings", 5, 1, 1, 1, 2),
        ("sites", "dim_site", 2, 1, 0, 0, 1),
    ]
    assert (tmp_path / "gold_readings/day=2025-06-01").is_dir()


def test_each_layer_is_partitioned_according_to_contract(spark, folder, tmp_path):
    partitions_df = partition_all_layers(
        spark, folder, str(tmp_path / "lake"), contracts_dir=folder
    )
    assert collect_sorted_rows(
        partitions_df.where("dataset = 'readings'").drop("dataset")
    ) == [
        ("bronze", date(2025, 6, 1), 5),
        ("gold", date(2025, 6, 1), 2),
        ("silver", None, 3),
    ]
    assert (tmp_path / "lake/silver_readings/site_id=1").is_dir()


def test_loads_contracts_from_zip_archive_and_storage_uri(spark, folder, tmp_path):
    with zipfile.ZipFile(tmp_path / "library.zip", "w") as archive:
        for name, text in CONTRACT_FILES.items():
            archive.writestr(f"contracts/{name}", text)
    from_zip = read_contract_files(
        spark, zipfile.Path(tmp_path / "library.zip", "contracts/")
    )
    assert from_zip == read_contract_files(spark, tmp_path.as_uri()) and list(
        from_zip.contracts
    ) == ["readings", "sites"]


@pytest.mark.parametrize(
    "old, new",
    [("[site_id]", "[id]"), ("name: kind", "name: site_id"), ("type: string, ", "")],
)
def test_rejects_invalid_contract(spark, tmp_path, old, new):
    (tmp_path / "sites.yml").write_text(CONTRACT_FILES["sites.yml"].replace(old, new))
    with pytest.raises(ValueError, match="sites.yml is not a valid contract"):
        read_contract_files(spark, str(tmp_path))
