"""Migrate a stored dataset from one contract version to the next.

Each version has a directory ``contracted_<dataset>/<version>`` with the partitions ``accepted=true`` and
``accepted=false``. A migration only reads the old version, so it remains usable even if the migration fails.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablegate.contracts import (
    Contract,
    Contracts,
    get_min_required_version,
    parse_version,
)
from tablegate.functions.values import concat_matching_names
from tablegate.operators.conform import build_violation_conditions
from tablegate.runtime.frames import Tables, get_tables_session, create_small_df
from tablegate.runtime.session import parallel_map
from tablegate.sources.tables import store

_MIGRATION_OUTCOMES = {
    "kept_rows": "was_accepted AND accepted",
    "expelled_rows": "was_accepted AND NOT accepted",
    "admitted_rows": "NOT was_accepted AND accepted",
    "still_rejected_rows": "NOT was_accepted AND NOT accepted",
}


def version_path(base_dir: str, contract: Contract) -> str:
    return f"{base_dir}/contracted_{contract.dataset}/{'.'.join(map(str, parse_version(contract.version)))}"


def _validate_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Add missing contract columns as nulls, plus ``failed_columns`` and ``accepted``. Data values are unchanged."""
    missing_cols = [spec for spec in contract.columns if spec.name not in df.columns]
    aligned_df = df.withColumns(
        {spec.name: F.lit(None).cast(spec.spark_type) for spec in missing_cols}
    )
    failed_cols = concat_matching_names(
        build_violation_conditions(aligned_df, contract)
    )
    return aligned_df.withColumns(
        {"failed_columns": failed_cols, "accepted": failed_cols == ""}
    )


def store_version(df: DataFrame, contract: Contract, base_dir: str) -> DataFrame:
    """Validate raw rows, write them under the contract's version partitioned by ``accepted``, and read them back."""
    return store(
        _validate_rows(df, contract),
        version_path(base_dir, contract),
        ["accepted"],
        cluster=False,
    )


def migrate(stored_df: DataFrame, old: Contract, new: Contract, base_dir: str) -> dict:
    """Revalidate accepted and rejected rows, write them under the new version, and return row counts by outcome.

    Raises ``ValueError`` before writing if the new contract declares a lower version than its changes require.
    """
    required_version = get_min_required_version(old, new)
    if parse_version(new.version) < parse_version(required_version):
        raise ValueError(
            f"the changes to {new.dataset} demand version {required_version}, not {new.version}"
        )
    observation = Observation()
    validated_df = _validate_rows(
        stored_df.withColumnRenamed("accepted", "was_accepted"), new
    )
    observed_df = validated_df.observe(
        observation,
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _MIGRATION_OUTCOMES.items()
        ),
    )
    migrated_df = store(
        observed_df.drop("was_accepted"),
        version_path(base_dir, new),
        ["accepted"],
        cluster=False,
    )
    return {
        "new_version": new.version,
        **observation.get,
        "accepted_rows": migrated_df.where("accepted").count(),
    }


def migrate_datasets(
    tables: Tables, old: Contracts, new: Contracts, base_dir: str
) -> DataFrame:
    """Run ``migrate`` on several datasets in parallel and return one summary row per dataset."""
    spark = get_tables_session(tables)
    summaries = parallel_map(
        spark,
        tables,
        lambda dataset: migrate(tables[dataset], old[dataset], new[dataset], base_dir),
    )
    schema = f"dataset string, new_version string, {' bigint, '.join(_MIGRATION_OUTCOMES)} bigint, accepted_rows bigint"
    return create_small_df(
        spark,
        [(dataset, *summary.values()) for dataset, summary in summaries.items()],
        schema,
    )
