"""Run history storage: the check results of all runs, stored as Parquet with a CSV copy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.operators.duplicates import keep_first
from tablegate.operators.joins import distinct_keys, lookup
from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import union_all
from tablegate.sources.merged import MergedTable
from tablegate.sources.swaps import STAGING, unique_name
from tablegate.sources.tables import write_csv, write_table

AUDIT_SCHEMA = """run_id string, run_timestamp timestamp_ntz, dataset string, rule string, status string,
    severity string, observed_value string, threshold string, detail string"""
# Union of the columns of all result schemas.
HISTORY_SCHEMA = f"""{AUDIT_SCHEMA}, failed_rows bigint, duration_ms double, executed_at string, layer string,
    total_rows bigint, observed double"""

_DAILY_RUNS_SCHEMA = """run_id string, ingest_date date, dataset string, rule string, severity string, status string,
    total_rows bigint, failed_rows bigint, executed_at string"""

HISTORY_TABLES = ("quality_runs", "audit_runs")
HISTORY_VIEW = "quality_history"

_IDENTITY_COLUMNS = ("run_id", "dataset", "rule", "run_timestamp", "executed_at")


@dataclass(frozen=True)
class RunHistory:
    """An append-only table in ``folder``. A sibling ``<name>.parquet`` file is treated as its oldest part.

    Each append is staged and then moved into place as a separate directory, so appends are atomic for
    readers and earlier runs are never rewritten.
    """

    spark: SparkSession
    folder: str
    name: str = "quality_runs"
    schema: str = HISTORY_SCHEMA

    def exists(self) -> bool:
        return bool(self._places())

    def read(self) -> DataFrame:
        """Read all results, filling missing columns with null. Corrupt files raise an error."""
        self._require()
        return self._load(*(f"{self.folder}/{subpath}" for subpath in self._places()))

    def pattern(self) -> str:
        """Return a glob matching all current and future parts, for reading the history as a stream."""
        self._require()
        return f"{self.folder}/{{{self.name},{self.name}.parquet}}"

    def append(self, results: DataFrame) -> None:
        """Append only results that are not already stored, so retrying after a failure is idempotent."""
        observation = Observation()
        new_results = (
            self._unseen(results)
            .hint("rebalance")
            .observe(observation, F.count("*").alias("rows"))
        )
        staging_subpath = f"{STAGING}/{self.name}/{unique_name()}"
        new_results.write.parquet(f"{self.folder}/{staging_subpath}")
        staging_dir = self._at(staging_subpath)
        if observation.get["rows"] or not self.exists():
            staging_dir.rename(self._at(f"{self.name}/{unique_name()}"))
        else:
            staging_dir.remove()
        self._complete_csv_copy()

    def add_new_run(self, results: DataFrame) -> None:
        """Append a run with a newly generated ID. It cannot be a duplicate, so the history is not listed or read."""
        part = unique_name()
        output_df = results.to(StructType.fromDDL(self.schema)).coalesce(1)
        write_table(output_df, f"{self.folder}/{self.name}/{part}")
        write_csv(output_df, f"{self.folder}/csv/{self.name}/{part}")

    def _unseen(self, results: DataFrame) -> DataFrame:
        if not self.exists():
            return results
        join_keys = [name for name in _IDENTITY_COLUMNS if name in results.columns]
        existing_df = lookup(
            self.read(), distinct_keys(results, ["run_id"]), ["run_id"], how="left_semi"
        )
        return lookup(
            results,
            distinct_keys(existing_df, join_keys),
            join_keys,
            how="left_anti",
            null_matches=True,
        )

    def _complete_csv_copy(self) -> None:
        exported_parts = set(self._at(f"csv/{self.name}").names())
        for part in set(self._at(self.name).visible_names()) - exported_parts:
            write_csv(
                self._load(f"{self.folder}/{self.name}/{part}"),
                f"{self.folder}/csv/{self.name}/{part}",
            )

    def _places(self) -> list[str]:
        return [
            subpath
            for subpath in (self.name, f"{self.name}.parquet")
            if self._at(subpath).exists()
        ]

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no table {self.name} in {self.folder}")

    def _load(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False
        ).parquet(*paths)

    def _at(self, subpath: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{subpath}")


def daily_order_runs(spark: SparkSession, base_dir: str) -> MergedTable:
    """Return the table of order feed runs, one per day. A day's results are upserted as more of its rows arrive."""

    def keep_most_complete(df: DataFrame) -> DataFrame:
        return keep_first(df, ["run_id", "rule"], [F.desc("total_rows")])

    return MergedTable(
        spark, f"{base_dir}/daily_order_runs", _DAILY_RUNS_SCHEMA, keep_most_complete
    )


def open_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return all stored results and register them as the ``quality_history`` view for ad-hoc SQL."""
    tables = [RunHistory(spark, base_dir, name) for name in HISTORY_TABLES]
    dfs = [table.read() for table in tables if table.exists()]
    if (daily_runs := daily_order_runs(spark, base_dir)).next_number():
        dfs.append(daily_runs.read().to(StructType.fromDDL(HISTORY_SCHEMA)))
    if not dfs:
        raise FileNotFoundError(f"no run history in {base_dir}")
    history = union_all(dfs)
    history.createOrReplaceTempView(HISTORY_VIEW)
    return history
