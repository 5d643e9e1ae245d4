"""Data contracts stored as versioned YAML files, one per dataset, as an alternative to configuration tables.

Each file has the sections ``contract`` (name, version, update schedule, retention, partitioning by layer), ``schema``
(keys and columns) and ``quality`` (rules by severity). A rule is a name, or ``{rule: name, ...}`` with any of ``min``,
``max`` and ``where: {column: value}``. See ``plans/validation/shop_contracts`` for examples. An optional catalog file
with a list of ``assets`` defines the gold table names. Reading these files requires PyYAML.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from importlib.resources.abc import Traversable
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from tablegate import rules
from tablegate.contracts import CatalogEntry, ColumnContract, Contract
from tablegate.rules import SEVERITIES, Rule
from tablegate.runtime.files import StoragePath

# Load interval in minutes for each update frequency. A frequency can also be given in minutes, e.g. "15min".
_CADENCE_MINUTES = {"hourly": 60, "daily": 24 * 60, "weekly": 7 * 24 * 60}
_COLUMN_RULE_PATTERN = re.compile(
    r"(.+?)_(not_null|unique|domain|positive|completeness|not_in_future|outlier_rate|valid)"
)


@dataclass(frozen=True)
class ContractFiles:
    """The parsed contents of a contract directory, keyed by dataset. ``settings`` holds each rule's field overrides."""

    contracts: dict[str, Contract]
    catalog: dict[str, CatalogEntry]
    settings: dict[str, dict[str, dict]]

    def declared_rules(self, now: str) -> list[Rule]:
        """Build the rules from the ``quality`` sections. An unknown name produces a rule that fails in isolation."""
        return [
            replace(rule, **overrides)
            for dataset, rule_settings in self.settings.items()
            for name, overrides in rule_settings.items()
            for rule in self._rules_named(dataset, name, now)
        ]

    def _rules_named(self, dataset: str, name: str, now: str) -> list[Rule]:
        contract = self.contracts[dataset]
        match name:
            case "schema_matches_contract":
                return [
                    rules.schema(
                        dataset, {col.name: col.spark_type for col in contract.columns}
                    ).named(name)
                ]
            case "primary_key_not_null":
                return [rules.not_null(dataset, key) for key in contract.key]
            case "primary_key_unique":
                return [rules.unique(dataset, contract.key)]
            case "foreign_keys_exist":
                return [
                    self._link_rule(dataset, column)
                    for column in contract.columns
                    if column.parent_dataset
                ]
            case "row_count_expected":
                return [rules.row_count(dataset, None)]
            case "freshness_within_sla":
                return [
                    rules.recent(
                        dataset,
                        "ingested_at",
                        now,
                        self.catalog[dataset].overdue_after_minutes,
                    )
                ]
        return [_parse_column_rule(contract, name, now).named(name)]

    def _link_rule(self, dataset: str, column: ColumnContract) -> Rule:
        parent = self.contracts.get(
            column.parent_dataset, Contract(column.parent_dataset)
        )
        return rules.foreign_key(
            dataset, column.name, parent.dataset, parent.key, optional=column.nullable
        )


def _parse_column_rule(contract: Contract, name: str, now: str) -> Rule:
    """Parse a rule name of the form ``<column>_<check>``. The column name may be shortened to an unambiguous prefix."""
    dataset = contract.dataset
    name_match = _COLUMN_RULE_PATTERN.fullmatch(name)
    if not name_match:
        return Rule(dataset, name, kind=name, severity=rules.ERROR)
    exact_matches = [col for col in contract.columns if col.name == name_match[1]]
    candidates = exact_matches or [
        col for col in contract.columns if col.name.startswith(f"{name_match[1]}_")
    ]
    column = (
        candidates[0]
        if len(candidates) == 1
        else ColumnContract(name_match[1], "string")
    )
    match name_match[2]:
        case "domain" | "valid" if (
            column.accepted_values is None and column.value_bounds
        ):
            return rules.bounds(dataset, column.name, column.value_bounds)
        case "domain" | "valid":
            return replace(
                rules.domain(dataset, column.name, ()), allowed=column.accepted_values
            )
        case "not_in_future":
            return rules.not_future(dataset, column.name, now)
    return getattr(rules, name_match[2])(dataset, column.name)


def read_contract_files(
    spark: SparkSession, directory: str | Traversable
) -> ContractFiles:
    """Read YAML contracts from a directory on any supported storage, or from package resources, which may be zipped.

    Raises ``ValueError`` if a contract is incomplete or inconsistent.
    """
    import yaml

    if isinstance(directory, str):
        entries = {
            name: StoragePath(spark, f"{directory}/{name}")
            for name in StoragePath(spark, directory).names()
        }
    else:
        entries = {entry.name: entry for entry in directory.iterdir()}
    file_names = sorted(name for name in entries if name.endswith((".yml", ".yaml")))
    if not file_names:
        raise FileNotFoundError(f"no contracts in {directory}")
    documents = {
        name: yaml.safe_load(entries[name].read_bytes()) or {} for name in file_names
    }
    assets = [
        asset for document in documents.values() for asset in document.get("assets", ())
    ]
    gold_names = {
        asset["dataset"]: PurePosixPath(asset["gold_path"]).name for asset in assets
    }

    contract_files = ContractFiles({}, {}, {})
    for file_name, document in documents.items():
        if "assets" in document:
            continue
        try:
            contract = _parse_contract(document)
            contract_files.catalog[contract.dataset] = _parse_catalog_entry(
                document["contract"], contract, gold_names
            )
            contract_files.settings[contract.dataset] = _parse_rule_settings(
                document.get("quality", {})
            )
        except (KeyError, ValueError) as error:
            raise ValueError(
                f"{file_name} is not a valid contract: {error!r}"
            ) from error
        contract_files.contracts[contract.dataset] = contract
    return contract_files


def _parse_rule_settings(quality: Mapping) -> dict[str, dict]:
    """Parse the field overrides for each rule. A rule listed under several severities gets the highest."""
    settings = {}
    for severity in reversed(SEVERITIES):
        for entry in quality.get(f"{severity}_rules") or ():
            options = {"rule": entry} if isinstance(entry, str) else dict(entry)
            overrides = settings[options.pop("rule")] = {"severity": severity}
            if scope := options.pop("where", None):
                ((overrides["scope_column"], overrides["scope_value"]),) = scope.items()
            overrides |= {
                {"min": "min_value", "max": "max_value"}[limit]: value
                for limit, value in options.items()
            }
    return settings


def _parse_contract(document: Mapping) -> Contract:
    header = document["contract"]
    schema = document["schema"]
    column_names = [column["name"] for column in schema["columns"]]
    if len(set(column_names)) < len(column_names) or not set(
        schema["primary_key"]
    ) <= set(column_names):
        raise ValueError(
            "columns must be listed once, and must include the primary key"
        )
    columns = []
    for column in schema["columns"]:
        parent_ref = column.get("references") or (schema.get("foreign_keys") or {}).get(
            column["name"]
        )
        columns.append(
            ColumnContract(
                name=column["name"],
                data_type=column["type"],
                nullable=column["nullable"],
                is_key=column["name"] in schema["primary_key"],
                accepted_values=tuple(column.get("accepted_values", ())) or None,
                value_bounds=tuple(column.get("constraints", ())) or None,
                parent_dataset=parent_ref and parent_ref.split(".")[0],
                description=column.get("description", ""),
            )
        )
    partition_by = {
        layer: tuple(cols or ())
        for layer, cols in header.get("storage", {}).get("partition_by", {}).items()
    }
    return Contract(
        header["name"],
        tuple(columns),
        partition_by,
        header.get("version", "1.0.0"),
        header.get("description", ""),
    )


def _parse_catalog_entry(
    header: Mapping, contract: Contract, gold_names: Mapping[str, str]
) -> CatalogEntry:
    frequency = header["update"]["frequency"]
    return CatalogEntry(
        dataset=contract.dataset,
        gold_name=gold_names.get(contract.dataset, f"gold_{contract.dataset}"),
        time_column=header["governance"].get("time_column", "ingested_at"),
        cadence_minutes=_CADENCE_MINUTES.get(frequency)
        or int(frequency.removesuffix("min")),
        sla_minutes=header["update"]["sla_minutes"],
        retention_days=header["governance"]["retention_days"],
    )
