"""Convert check results into run history records."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.ratios import FAIL, PASS
from tablegate.functions.times import timestamp_ntz_literal
from tablegate.functions.values import format_plain_number
from tablegate.operators.conditions import LAYOUT_KINDS
from tablegate.rules import SEVERITIES, Kind

RUN_SCHEMA = """run_id string, dataset string, rule string, status string, severity string, observed_value string,
    threshold string, failed_rows bigint, detail string, duration_ms double, executed_at string"""

# Label for the failed row count in a result's detail, by rule kind.
_FAILED_ROWS_LABELS = {
    Kind.NOT_NULL: "null_rows",
    Kind.COMPLETENESS: "null_rows",
    Kind.UNIQUE: "duplicate_rows",
    Kind.FOREIGN_KEY: "orphan_rows",
    Kind.POSITIVE: "non_positive_rows",
    Kind.NOT_FUTURE: "future_or_invalid_rows",
    Kind.RECENT: "overdue",
    Kind.OUTLIER_RATE: "outlier_rows",
}


@dataclass(frozen=True)
class Run:
    """The ID and UTC timestamp shared by all results of a run. Reuse the same instance to replay a run."""

    id: str = field(default_factory=lambda: "qr_" + uuid.uuid4().hex[:12])
    time: datetime = field(default_factory=lambda: datetime.now(UTC))


def to_run_records(results: DataFrame, run: Run, samples: DataFrame) -> DataFrame:
    """Convert ``run_checks`` results to ``RUN_SCHEMA``, followed by ``total_rows`` and the numeric ``observed``.

    ``samples`` is the output of ``first_invalid_values`` for the same run.
    """
    sorted_samples = F.array_sort(
        F.collect_list(F.struct("sample_rank", "invalid_value"))
    )
    invalid_values_df = samples.groupBy("position").agg(
        F.to_json(sorted_samples["invalid_value"]).alias("invalid_values")
    )
    executed_at = F.lit(run.time.astimezone(UTC).isoformat())
    domain_detail = F.concat(
        F.lit("invalid_values="), F.coalesce("invalid_values", F.lit("[]"))
    )
    return to_multi_run_records(
        results.join(invalid_values_df, "position", "left"),
        F.lit(run.id),
        executed_at,
        domain_detail,
    )


def to_multi_run_records(
    results: DataFrame,
    run_id: Column,
    executed_at: Column,
    domain_detail: Column | None = None,
) -> DataFrame:
    """Like ``to_run_records``, but for any number of runs. A domain rule's detail defaults to its failed row count."""
    kind = F.col("kind")
    min_value = format_plain_number(F.col("min_value"))
    max_value = format_plain_number(F.col("max_value"))
    row_count_bounds = F.format_string("min=%s; max=%s", min_value, max_value)
    threshold = (
        F.when(kind.isin(Kind.DOMAIN, *LAYOUT_KINDS), F.col("allowed"))
        .when(kind == Kind.UNIQUE, "unique")
        .when(kind == Kind.ROW_COUNT, row_count_bounds)
        .when(kind == Kind.COMPLETENESS, min_value)
        .when(
            kind.isin(Kind.RECENT, Kind.OUTLIER_RATE),
            F.concat(F.lit("max="), max_value),
        )
        .otherwise("1.0")
    )
    detail = F.when(kind == Kind.ROW_COUNT, row_count_bounds).when(
        kind == Kind.DOMAIN, domain_detail
    )
    return results.select(
        *_identity_columns(run_id),
        _format_observed_value("layout_detail").alias("observed_value"),
        F.coalesce(threshold, F.lit("")).alias("threshold"),
        "failed_rows",
        F.coalesce(
            "error_detail", "layout_detail", detail, _failed_rows_detail()
        ).alias("detail"),
        F.zeroifnull("duration_ms").alias("duration_ms"),
        executed_at.alias("executed_at"),
        "total_rows",
        "observed",
    )


def to_audit_records(results: DataFrame, run: Run) -> DataFrame:
    """Convert ``run_audit`` results to the narrower audit history schema."""
    run_id, *rule_columns = _identity_columns(F.lit(run.id))
    return results.select(
        run_id,
        timestamp_ntz_literal(run.time.astimezone(UTC).replace(tzinfo=None)).alias(
            "run_timestamp"
        ),
        *rule_columns,
        _format_observed_value().alias("observed_value"),
        F.coalesce(format_plain_number(F.col("threshold")), F.lit("")).alias(
            "threshold"
        ),
        F.coalesce("error_detail", F.lit("")).alias("detail"),
    )


def _failed_rows_detail() -> Column:
    """Format the failed row count with the label for its rule kind, such as ``orphan_rows=15``."""
    labels = [
        F.when(F.col("kind") == kind, label)
        for kind, label in _FAILED_ROWS_LABELS.items()
    ]
    return F.format_string(
        "%s=%d", F.coalesce(*labels, F.lit("invalid_rows")), "failed_rows"
    )


def _format_observed_value(*fallback_columns: str) -> Column:
    exception_label = F.when(F.col("crashed"), "exception")
    return F.coalesce(
        exception_label,
        format_plain_number(F.col("observed")),
        *fallback_columns,
        F.lit(""),
    )


def _identity_columns(run_id: Column) -> list[Column]:
    """Return the leading columns of a record. Evaluating them raises on an unknown status or severity."""
    validated_columns = [
        F.when(F.col(name).isin(*allowed_values), F.col(name))
        .otherwise(
            F.raise_error(
                F.format_string(f"rule %s has the unknown {name} %s", "rule", name)
            )
        )
        .alias(name)
        for name, allowed_values in (("status", (PASS, FAIL)), ("severity", SEVERITIES))
    ]
    return [run_id.alias("run_id"), F.col("dataset"), F.col("rule"), *validated_columns]
