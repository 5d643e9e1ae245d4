"""Load rules, contracts and the catalog from their configuration tables at run time.

These tables have one row per rule, column or dataset. They are collected to the driver to build the query plan.
"""

from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablegate.contracts import CatalogEntry, ColumnContract, Contract
from tablegate.rules import Kind, Rule
from tablegate.sources.tables import read_table


def _listed(values: list | None) -> tuple | None:
    return (
        None
        if values is None
        else tuple(value for value in values if value is not None)
    )


def load_rules(
    spark: SparkSession, config_dir: str, suite: str, now: str
) -> list[Rule]:
    """Load a suite from ``quality_rules``, ordered by rule id. Timestamps after ``now`` count as future."""
    rows = (
        read_table(spark, config_dir, "quality_rules")
        .where(F.col("suite") == suite)
        .collect()
    )
    return [
        Rule(
            dataset=row.dataset,
            name=row.rule,
            kind=row.kind,
            severity=row.severity,
            columns=_listed([row.column_name]),
            allowed=_listed(row.allowed),
            parent_dataset=row.parent_dataset,
            parent_columns=_listed([row.parent_column]),
            not_after=now,
            min_value=row.min_value,
            max_value=row.max_value,
            scope_column=row.scope_column,
            scope_value=row.scope_value,
            optional=row.kind == Kind.FOREIGN_KEY and row.scope_column is not None,
            rule_id=row.rule_id,
        )
        for row in sorted(rows, key=lambda row: row.rule_id)
    ]


def load_contracts(spark: SparkSession, config_dir: str) -> dict[str, Contract]:
    """Load the contracts from the ``contract_columns`` table, keyed by dataset."""
    columns_by_dataset = defaultdict(list)
    for row in sorted(
        read_table(spark, config_dir, "contract_columns").collect(),
        key=lambda row: row.column_ref,
    ):
        columns_by_dataset[row.dataset].append(
            ColumnContract(
                name=row.column_name,
                data_type=row.data_type,
                nullable=row.is_nullable,
                is_key=row.is_key,
                accepted_values=_listed(row.accepted_values),
                value_bounds=_listed(row.value_bounds),
                parent_dataset=row.parent_dataset,
            )
        )
    return {
        dataset: Contract(dataset, tuple(columns))
        for dataset, columns in columns_by_dataset.items()
    }


def load_catalog(spark: SparkSession, config_dir: str) -> dict[str, CatalogEntry]:
    """Load the catalog entries from the ``dataset_catalog`` table, keyed by dataset."""
    fields = [
        "dataset",
        "gold_name",
        "time_column",
        "cadence_minutes",
        "sla_minutes",
        "retention_days",
    ]
    rows = read_table(spark, config_dir, "dataset_catalog").select(fields).collect()
    return {row.dataset: CatalogEntry(**row.asDict()) for row in sorted(rows)}
