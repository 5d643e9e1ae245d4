"""Validate tables against data contracts and infer draft contracts from data."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.contracts import Contracts, build_contract_rules
from tablegate.operators.checks import run_checks
from tablegate.operators.conform import detect_schema_drift
from tablegate.operators.inference import infer_contracts
from tablegate.plans.validation.runs import validate_tables
from tablegate.runtime.frames import Tables
from tablegate.runtime.session import run_in_parallel
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.config import load_contracts
from tablegate.sources.contract_files import read_contract_files
from tablegate.sources.tables import read_layer, store

SHOP_CONTRACTS = files(__package__) / "shop_contracts"


def load_bronze_and_contracts(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Contracts]:
    """Load the five bronze tables and the contracts defined in the ``contract_columns`` table."""
    tables, contracts = run_in_parallel(
        spark,
        lambda: shop.read_bronze_layer(spark, data_dir),
        lambda: load_contracts(spark, data_dir),
    )
    return tables, contracts


def contract_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per column and contract constraint: not null, unique, accepted values, bounds and foreign keys.

    Checks are generated from the contract table at runtime, so changing a contract requires no code changes. Only
    ``not_null`` counts missing values; the other checks skip them.
    """
    tables, contracts = load_bronze_and_contracts(spark, data_dir)
    return run_checks(tables, build_contract_rules(contracts)).selectExpr(
        "concat(dataset, '.', column_name) AS column_ref",
        "rule AS check_name",
        "severity",
        "status",
        "coalesce(total_rows, 0) AS checked_rows",
        "failed_rows",
    )


def validate_contract_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contracts_dir: str | None = None,
    layer: str = "bronze",
    now: str = shop.PERIOD_END,
    fail_on_critical: bool = False,
) -> DataFrame:
    """Run full data quality validation on arbitrary datasets using the rules declared in their YAML contracts.

    If ``contracts_dir`` is omitted, the five shop contracts bundled with the library are used.
    """
    contract_files = read_contract_files(spark, contracts_dir or SHOP_CONTRACTS)
    tables = read_layer(spark, data_dir, layer, contract_files.contracts)
    output_path = resolve_output_dir(spark, output_dir)
    return validate_tables(
        spark,
        tables,
        contract_files.declared_rules(now),
        layer,
        output_path,
        fail_on_critical,
    ).drop("rule_id")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column to its contract and report it as ``missing``, ``unexpected``, ``wrong_type`` or ``ok``.

    Only schemas are read, so this can run before any expensive job.
    """
    return detect_schema_drift(*load_bronze_and_contracts(spark, data_dir))


def suggest_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a draft contract for each bronze table and the uploaded orders, with evidence for each suggestion.

    The draft is written to ``draft/contract_columns``, ready for review and use. Array columns in the returned
    DataFrame are serialized as JSON.
    """
    tables = {
        **shop.read_bronze_layer(spark, data_dir),
        "landing_orders": shop.read_uploads(spark, data_dir, "orders"),
    }
    draft_df = store(
        infer_contracts(tables),
        f"{resolve_output_dir(spark, output_dir)}/draft/contract_columns",
    )
    return draft_df.withColumns(
        {
            name: F.to_json(name)
            for name in ("accepted_values", "value_bounds", "rare_values")
        }
    )
