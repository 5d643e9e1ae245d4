"""Data contracts (schemas and column constraints) and the dataset catalog (operational settings)."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter

from tablegate import rules
from tablegate.rules import CRITICAL, WARNING, Rule

# Type names that differ between contracts and Spark.
_SPARK_TYPES = {"int64": "bigint", "int32": "int", "timestamp": "timestamp_ntz"}
_CONTRACT_TYPES = {spark_name: name for name, spark_name in _SPARK_TYPES.items()}

# Table name prefixes reserved for non-gold layers, history and configuration.
_RESERVED_PREFIXES = (
    "landing",
    "bronze",
    "silver",
    "quarantine",
    "quality",
    "audit",
    "contract",
    "dataset",
    "csv",
)


def to_contract_type(spark_type: str) -> str:
    """Convert a Spark type name to its contract equivalent."""
    return _CONTRACT_TYPES.get(spark_type, spark_type)


@dataclass(frozen=True)
class ColumnContract:
    """Type and constraints of a business column. ``value_bounds`` are SQL predicates on ``value``;
    ``parent_dataset`` is the dataset whose primary key the column references."""

    name: str
    data_type: str
    nullable: bool = True
    is_key: bool = False
    accepted_values: tuple | None = None
    value_bounds: tuple[str, ...] | None = None
    parent_dataset: str | None = None
    description: str = ""

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES.get(self.data_type, self.data_type)


@dataclass(frozen=True)
class Contract:
    """A versioned dataset schema. ``partition_by`` maps each layer to its table's partition columns."""

    dataset: str
    columns: tuple[ColumnContract, ...] = ()
    partition_by: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    version: str = "1.0.0"
    description: str = ""

    @property
    def key(self) -> list[str]:
        return [column.name for column in self.columns if column.is_key]

    @property
    def links(self) -> dict[str, str]:
        """Mapping from each foreign key column to its parent dataset."""
        return {
            column.name: column.parent_dataset
            for column in self.columns
            if column.parent_dataset
        }

    def value_rules(self, column: ColumnContract) -> Iterator[Rule]:
        """Yield the column's row-level validation rules. Only ``not_null`` checks missing values."""
        if not column.nullable:
            severity = CRITICAL if column.is_key else WARNING
            yield rules.not_null(self.dataset, column.name, severity).named("not_null")
        if column.accepted_values is not None:
            domain_rule = rules.domain(
                self.dataset, column.name, column.accepted_values, CRITICAL
            )
            yield domain_rule.where_present().named("accepted_values")
        if column.value_bounds is not None:
            yield rules.bounds(
                self.dataset, column.name, column.value_bounds, CRITICAL
            ).named("bounds")


Contracts = Mapping[str, Contract]


@dataclass(frozen=True)
class CatalogEntry:
    """Operational settings for a dataset: gold table name, time column for row age, cadence, SLA and retention."""

    dataset: str
    gold_name: str
    time_column: str
    cadence_minutes: int
    sla_minutes: int
    retention_days: int

    def __post_init__(self) -> None:
        """Reject path traversal and collisions with other layers, since both names become overwritten directories."""
        for name in (self.dataset, self.gold_name):
            if not re.fullmatch(r"[A-Za-z][\w-]*", name):
                raise ValueError(f"{name!r} cannot be the name of a table")
        if self.gold_name.partition("_")[0] in _RESERVED_PREFIXES:
            raise ValueError(
                f"the name {self.gold_name} is reserved for tables outside the gold layer"
            )

    @property
    def overdue_after_minutes(self) -> int:
        """Minutes after a load at which the next load becomes overdue."""
        return self.cadence_minutes + self.sla_minutes


def build_contract_rules(contracts: Contracts) -> list[Rule]:
    """Build all validation rules implied by the contracts, each named after its check type."""
    suite = []
    for dataset, contract in contracts.items():
        if contract.key:
            suite.append(
                rules.unique(dataset, contract.key).where_present().named("unique")
            )
        for column in contract.columns:
            suite += contract.value_rules(column)
        for name, parent in contract.links.items():
            parent_key = contracts[parent].key if parent in contracts else ()
            suite.append(
                rules.foreign_key(dataset, name, parent, parent_key)
                .where_present()
                .named("reference")
            )
    return suite


def parse_version(version: str) -> tuple[int, int, int]:
    major, minor, patch = map(int, version.split("."))
    return major, minor, patch


def get_min_required_version(old: Contract, new: Contract) -> str:
    """Return the minimum semantic version required for a contract change, regardless of the data.

    Description edits need a patch bump and new nullable columns a minor bump. Anything else is a breaking change.
    """

    def normalize_columns(contract: Contract) -> set[ColumnContract]:
        unordered_fields = ("accepted_values", "value_bounds")
        return {
            replace(
                column,
                description="",
                **{name: _as_set(getattr(column, name)) for name in unordered_fields},
            )
            for column in contract.columns
        }

    major, minor, patch = parse_version(old.version)
    added = normalize_columns(new) - normalize_columns(old)
    removed = normalize_columns(old) - normalize_columns(new)
    if (
        removed
        or old.partition_by != new.partition_by
        or any(column.is_key or not column.nullable for column in added)
    ):
        return f"{major + 1}.0.0"
    return f"{major}.{minor + 1}.0" if added else f"{major}.{minor}.{patch + 1}"


def _as_set(values: tuple | None) -> frozenset | None:
    return None if values is None else frozenset(values)


def topological_sort_datasets(contracts: Contracts) -> list[list[str]]:
    """Group datasets into stages that depend only on earlier stages. Raise ``CycleError`` on circular references."""
    sorter = TopologicalSorter(
        {
            dataset: set(contract.links.values())
            for dataset, contract in contracts.items()
        }
    )
    sorter.prepare()
    stages = []
    while sorter.is_active():
        stages.append(sorted(sorter.get_ready()))
        sorter.done(*stages[-1])
    return stages
