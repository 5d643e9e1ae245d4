"""Quarantine fact rows that fail validation at ingestion and release them once their late-arriving parents are loaded."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.operators.conditions import get_rule_error
from tablegate.operators.flags import with_failure_reasons
from tablegate.operators.joins import distinct_keys, lookup
from tablegate.plans.validation.runs import layer_and_rules
from tablegate.rules import Kind, Rule
from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.session import parallel_map
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.swaps import add_files, recover_pending_appends
from tablegate.sources.tables import parquet_writer, read_like, write_table

_ROW_VALIDATION_KINDS = (
    Kind.NOT_NULL,
    Kind.DOMAIN,
    Kind.POSITIVE,
    Kind.NOT_FUTURE,
    Kind.FOREIGN_KEY,
)


@dataclass(frozen=True)
class ValidatedRowStore:
    """Stores each validated row once, in one of two partitions under ``admitted_<dataset>``.

    The partitions are ``destination=accepted`` and ``destination=quarantine``. In addition to its source columns, each
    row has ``rules_before`` (rules failed at ingestion) and ``rules_after`` (rules failed in its latest validation).
    """

    spark: SparkSession
    folder: str
    dataset: str
    bronze: Tables
    suite: Sequence[Rule]

    def read(self, destination: str | None = None) -> DataFrame:
        audit_cols = dict.fromkeys(
            ("rules_before", "rules_after", "destination"), F.lit("")
        )
        df = read_like(self.bronze[self.dataset].withColumns(audit_cols), self._path)
        return (
            df if destination is None else df.where(F.col("destination") == destination)
        )

    def screen(self) -> None:
        """Validate unprocessed bronze rows against the parent records available at each row's ingestion time."""
        recover_pending_appends(self.spark, self._path)
        df = self.bronze[self.dataset]
        if StoragePath(self.spark, self._path).exists():
            df = _exclude_known_rows(df, self.read())
        self._add(
            self._tested(df, on_arrival=True).withColumn(
                "rules_before", F.col("rules_after")
            )
        )

    def replay(self) -> None:
        """Revalidate quarantined rows against all parent records and release those that pass.

        Rows are appended to the accepted partition, unless already present, before being removed from quarantine. An
        interrupted replay is therefore completed by the next run.
        """
        recover_pending_appends(self.spark, self._path)
        released_df = self.read("accepted").where("rules_before <> ''")
        revalidated_df = materialize(
            self._tested(
                _exclude_known_rows(self.read("quarantine"), released_df),
                on_arrival=False,
            )
        )
        self._add(revalidated_df.where("destination = 'accepted'"))
        quarantined_df = revalidated_df.where("destination = 'quarantine'")
        write_table(
            quarantined_df.drop("destination"), f"{self._path}/destination=quarantine"
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/admitted_{self.dataset}"

    def _tested(self, rows: DataFrame, on_arrival: bool) -> DataFrame:
        dataset_rules = (
            rule
            for rule in self.suite
            if rule.dataset == self.dataset and rule.kind in _ROW_VALIDATION_KINDS
        )
        valid_rules = [
            rule for rule in dataset_rules if get_rule_error(rule, self.bronze) is None
        ]
        destination = F.when(F.col("failed_count") == 0, "accepted").otherwise(
            "quarantine"
        )
        validated_df = with_failure_reasons(rows, valid_rules, self.bronze, on_arrival)
        result_cols = {"rules_after": F.col("failed_rules"), "destination": destination}
        return validated_df.withColumns(result_cols).drop(
            "failed_rules", "failed_count", "worst_severity"
        )

    def _add(self, rows: DataFrame) -> None:
        add_files(self.spark, self._path, parquet_writer(rows, ["destination"]))


def _exclude_known_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    return lookup(
        rows,
        distinct_keys(existing_df, ["ingest_seq"]),
        ["ingest_seq"],
        how="left_anti",
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay_only: bool = False,
) -> DataFrame:
    """Validate new facts as of their ingestion time, then revalidate quarantined rows and release those that now pass.

    With ``replay_only``, new facts are skipped. The result contains every row ever quarantined, with its original and
    current rule failures and its ``outcome``: ``released`` or ``held``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    bronze, suite = layer_and_rules(spark, data_dir, "standard")

    def process_dataset(dataset: str) -> DataFrame:
        row_store = ValidatedRowStore(spark, output_path, dataset, bronze, suite)
        if not replay_only:
            row_store.screen()
        row_store.replay()
        ever_quarantined_df = row_store.read().where("rules_before <> ''")
        return ever_quarantined_df.selectExpr(
            f"'{dataset}' AS dataset",
            "ingest_seq",
            f"{shop.KEYS[dataset]} AS key_value",
            "rules_before",
            "rules_after",
            "if(destination = 'accepted', 'released', 'held') AS outcome",
        )

    return union_all(parallel_map(spark, shop.FACTS, process_dataset).values())
