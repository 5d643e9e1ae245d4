"""Promote each dataset from bronze through silver to gold according to its contract."""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tablegate import shop
from tablegate.contracts import (
    CatalogEntry,
    Contract,
    Contracts,
    topological_sort_datasets,
)
from tablegate.functions.values import column
from tablegate.layout import with_partition_columns
from tablegate.operators.conform import conform
from tablegate.operators.duplicates import keep_first
from tablegate.operators.fingerprint import fingerprint_table
from tablegate.operators.joins import drop_orphans
from tablegate.plans.layers.placement import Reference, carried_over
from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.session import parallel_map, run_in_parallel
from tablegate.runtime.workspace import resolve_output_dir, scratch_scope
from tablegate.sources.config import load_catalog, load_contracts
from tablegate.sources.contract_files import read_contract_files
from tablegate.sources.tables import (
    dataset_path,
    list_files,
    read_layer,
    read_like,
    write_table,
)


@dataclass(frozen=True)
class _RefreshContext:
    """Builds the tables for one refresh. Each table gets a marker file recording the ``version`` of its inputs."""

    spark: SparkSession
    bronze: Tables
    contracts: Contracts
    output_dir: str
    version: str

    def raw_copy(self, dataset: str) -> None:
        self._build(
            f"bronze_{dataset}", self.bronze[dataset], self.contracts[dataset], "bronze"
        )

    def silver(self, dataset: str) -> DataFrame:
        contract = self.contracts[dataset]
        conformed_df = conform(self.bronze[dataset], contract)
        is_valid = F.col("failed_columns") == ""

        def deduplicate(rows: DataFrame) -> DataFrame:
            return (
                keep_first(rows.where(is_valid), contract.key) if contract.key else rows
            )

        def transform(rows: DataFrame, partition_by: list[str]) -> DataFrame:
            return (
                carried_over(rows, partition_by, deduplicate, contract.key)
                .where(is_valid)
                .drop("failed_columns")
            )

        path = self._build(
            f"silver_{dataset}", conformed_df, contract, "silver", transform
        )
        return read_like(conformed_df.drop("failed_columns"), path)

    def quarantine(self, dataset: str) -> DataFrame:
        contract = self.contracts[dataset]
        rejected_df = conform(self.bronze[dataset], contract).where(
            "failed_columns <> ''"
        )
        return read_like(
            rejected_df,
            self._build(f"quarantine_{dataset}", rejected_df, contract, "quarantine"),
        )

    def gold(
        self, dataset: str, name: str, silver: DataFrame, parents: Tables
    ) -> DataFrame:
        contract = self.contracts[dataset]
        references = [
            Reference(
                spec.name,
                parents[spec.parent_dataset],
                self.contracts[spec.parent_dataset].key,
                spec.nullable,
            )
            for spec in contract.columns
            if spec.parent_dataset
        ]

        def enforce_foreign_keys(rows: DataFrame) -> DataFrame:
            for ref in references:
                rows = drop_orphans(
                    rows,
                    [ref.name],
                    ref.parent,
                    ref.key,
                    optional=ref.optional,
                    source=silver,
                )
            return rows

        transform = partial(
            carried_over, screen=enforce_foreign_keys, references=references
        )
        return read_like(silver, self._build(name, silver, contract, "gold", transform))

    def _build(
        self,
        name: str,
        rows: DataFrame,
        contract: Contract,
        layer: str,
        transform: Callable = carried_over,
    ) -> str:
        """Write a table unless it has a marker for this version. Overwriting a table also removes its old marker."""
        path = f"{self.output_dir}/{name}"
        marker = StoragePath(self.spark, f"{path}/_BUILT_{self.version}")
        if not marker.exists():
            df, partition_by = with_partition_columns(
                rows, contract.partition_by.get(layer, ())
            )
            with scratch_scope():
                write_table(transform(df, partition_by), path, partition_by)
            marker.write_text()
        return path


def _input_version(spark: SparkSession, data_dir: str, contracts: Contracts) -> str:
    """Return a hash that changes when the contracts or any bronze file change. Only the file listing is read."""
    paths = [dataset_path(spark, data_dir, "bronze", dataset) for dataset in contracts]
    listing_digest = fingerprint_table(list_files(spark, *paths)).first()["digest"]
    return hashlib.sha256(f"{listing_digest}{contracts}".encode()).hexdigest()[:16]


def _create_refresh_context(
    spark: SparkSession, data_dir: str, output_dir: str, contracts: Contracts
) -> _RefreshContext:
    if unknown := {
        dataset for stage in topological_sort_datasets(contracts) for dataset in stage
    } - set(contracts):
        raise ValueError(
            f"contracts refer to datasets that the catalog lacks: {sorted(unknown)}"
        )
    bronze, version = run_in_parallel(
        spark,
        lambda: read_layer(spark, data_dir, "bronze", contracts),
        lambda: _input_version(spark, data_dir, contracts),
    )
    return _RefreshContext(spark, bronze, contracts, output_dir, version)


def _build_layers(
    context: _RefreshContext, gold_names: Mapping[str, str]
) -> dict[str, Tables]:
    spark = context.spark
    datasets = list(context.contracts)
    silver, rejected = run_in_parallel(
        spark,
        lambda: parallel_map(spark, datasets, context.silver),
        lambda: parallel_map(spark, datasets, context.quarantine),
    )
    gold: dict[str, DataFrame] = {}
    for stage in topological_sort_datasets(context.contracts):
        gold |= parallel_map(
            spark,
            stage,
            lambda name: context.gold(name, gold_names[name], silver[name], gold),
        )
    return {
        "bronze": context.bronze,
        "rejected": rejected,
        "silver": silver,
        "gold": gold,
    }


def refresh_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    contracts: Contracts,
    catalog: Mapping[str, CatalogEntry],
) -> DataFrame:
    """Build the silver, quarantine and gold tables for each catalog entry and reconcile their row counts.

    Silver contains the first valid row per key. Gold is built in dependency order and contains the silver rows with no
    orphaned foreign keys. Each table is partitioned according to its contract. Tables already built from the same
    inputs are skipped, so restarting an interrupted run builds only the remaining ones.
    """
    contracts = {
        dataset: contracts.get(dataset, Contract(dataset)) for dataset in catalog
    }
    gold_names = {dataset: entry.gold_name for dataset, entry in catalog.items()}
    layers = _build_layers(
        _create_refresh_context(spark, data_dir, output_dir, contracts), gold_names
    )
    counts_df = union_all(
        tables[dataset].agg(
            F.lit(dataset).alias("dataset"),
            F.lit(entry.gold_name).alias("gold_name"),
            F.count("*").alias(layer),
        )
        for dataset, entry in catalog.items()
        for layer, tables in layers.items()
    )
    return counts_df.groupBy("dataset", "gold_name").agg(
        F.sum("bronze").alias("bronze_rows"),
        F.sum("rejected").alias("rejected_rows"),
        F.expr("sum(bronze) - sum(rejected) - sum(silver) AS duplicate_rows"),
        F.expr("sum(silver) - sum(gold) AS orphan_rows"),
        F.sum("gold").alias("gold_rows"),
    )


def _shop_contracts(spark: SparkSession, data_dir: str) -> dict[str, Contract]:
    """Load the contract table, partitioning bronze by ingestion date and silver and gold facts by business date."""

    def with_partitioning(contract: Contract) -> Contract:
        date_cols = (
            (shop.BUSINESS_DATES[contract.dataset],)
            if contract.dataset in shop.BUSINESS_DATES
            else ()
        )
        return replace(
            contract,
            partition_by={
                "bronze": ("ingested_at",),
                "silver": date_cols,
                "gold": date_cols,
            },
        )

    contracts = {
        dataset: Contract(dataset) for dataset in shop.DATASETS
    } | load_contracts(spark, data_dir)
    return {
        dataset: with_partitioning(contract) for dataset, contract in contracts.items()
    }


def partition_all_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contracts_dir: str | None = None,
) -> DataFrame:
    """Write every dataset as ``bronze_``, ``silver_`` and ``gold_<dataset>``, each with its own partitioning.

    Partitioning comes from the YAML files in ``contracts_dir``, or from the shop defaults. The result counts the written
    rows per layer, dataset and ``partition_date``. The date is null for undated rows and tables with no date partition.
    """
    output_path = resolve_output_dir(spark, output_dir)
    contract_files = contracts_dir and read_contract_files(spark, contracts_dir)
    contracts = (
        contract_files.contracts if contract_files else _shop_contracts(spark, data_dir)
    )
    context = _create_refresh_context(spark, data_dir, output_path, contracts)
    _build_layers(context, {dataset: f"gold_{dataset}" for dataset in contracts})
    # Write bronze last because it may overwrite the tables that the other layers read from.
    parallel_map(spark, contracts, context.raw_copy)

    def count_partition_rows(table: tuple[str, str]) -> DataFrame:
        layer, dataset = table
        template_df, partition_by = with_partition_columns(
            context.bronze[dataset], contracts[dataset].partition_by.get(layer, ())
        )
        date_col = next(
            (
                column(name)
                for name in partition_by
                if template_df.schema[name].dataType == DateType()
            ),
            F.lit(None),
        )
        by_date = read_like(template_df, f"{output_path}/{layer}_{dataset}").groupBy(
            date_col.cast("date").alias("partition_date")
        )
        label_cols = F.lit(layer).alias("layer"), F.lit(dataset).alias("dataset")
        return by_date.agg(F.count("*").alias("row_count")).select(*label_cols, "*")

    return union_all(
        parallel_map(
            spark,
            product(("bronze", "silver", "gold"), contracts),
            count_partition_rows,
        ).values()
    )


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contracts_dir: str | None = None,
) -> DataFrame:
    """Build the silver, quarantine and gold tables for each catalog dataset and reconcile row counts against bronze.

    Contracts and the catalog are read from the tables in ``data_dir`` or the YAML files in ``contracts_dir``. To resume
    an interrupted run, rerun with the same ``output_dir``; only the remaining tables are built.
    """
    if contracts_dir:
        contract_files = read_contract_files(spark, contracts_dir)
        contracts = contract_files.contracts
        catalog = contract_files.catalog
    else:
        contracts = _shop_contracts(spark, data_dir)
        catalog = load_catalog(spark, data_dir)
    return refresh_layers(
        spark, data_dir, resolve_output_dir(spark, output_dir), contracts, catalog
    )
