"""Inject known defects into a table to verify that a rule suite detects them.

All random values are derived from a hash of the seed and the row's key, so sampling is deterministic
across row orders, cluster sizes and task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.values import column, lot
from tablegate.operators.joins import lookup
from tablegate.runtime.workspace import materialize_counting

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class DefectContext:
    """Inputs to a change: the old ``value``, the 1-based defect ``number``, and a random ``chance`` in [0, 1)."""

    value: Column
    number: Column
    chance: Column


@dataclass(frozen=True)
class Defect:
    """A defect to inject ``count`` times, as per-column ``changes`` or as a duplicate row."""

    rule: str
    count: int
    detail: str
    changes: Mapping[str, Callable[[DefectContext], Column]] = field(
        default_factory=dict
    )
    repeats_row: bool = False


def wrong_value(rule: str, count: int, column_name: str, value) -> Defect:
    """Create a defect that sets a column to a constant, such as null, an invalid code, zero or a future timestamp."""
    return Defect(
        rule,
        count,
        f"{column_name} set to {'null' if value is None else value}",
        {column_name: lambda _: F.lit(value)},
    )


def orphan_key(
    rule: str, count: int, column_name: str, parent_df: DataFrame, parent_column: str
) -> Defect:
    """Create a defect that sets a foreign key to integer IDs just outside the parent's key range."""
    min_id, max_id = parent_df.agg(F.min(parent_column), F.max(parent_column)).first()
    offset = max_id or 0
    if offset > _MAX_ID - count:
        offset = min_id - count - 1
    return Defect(
        rule,
        count,
        f"{column_name} has no parent",
        {column_name: lambda ctx: ctx.number.cast("long") + offset},
    )


def duplicate_row(rule: str, count: int) -> Defect:
    """Create a defect that duplicates a row, including any other defects it has."""
    return Defect(rule, count, "row appended again", repeats_row=True)


def outlier(
    rule: str,
    count: int,
    value_ranges: Mapping[str, range],
    factor_ranges: Mapping[str, tuple[float, float]],
) -> Defect:
    """Create an outlier defect that samples new values from ``value_ranges`` and multipliers from ``factor_ranges``."""

    def sample_from(values: range) -> Callable[[DefectContext], Column]:
        return lambda ctx: values.start + values.step * F.floor(
            ctx.chance * len(values)
        )

    def scale_by(low: float, high: float) -> Callable[[DefectContext], Column]:
        return lambda ctx: ctx.value * (low + ctx.chance * (high - low))

    changes = {name: sample_from(values) for name, values in value_ranges.items()}
    changes |= {name: scale_by(*factors) for name, factors in factor_ranges.items()}
    return Defect(rule, count, f"extreme {' and '.join(changes)}", changes)


def sample_targets(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Build a defect log by sampling distinct keys independently per defect, using all keys if there are too few."""
    return _to_defect_log(
        _sample_keys(df, key, {defect.rule: defect.count for defect in defects}, seed),
        key,
        defects,
    )


def sample_disjoint_targets(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Build a defect log with at most one defect per key. Defects are assigned in order until the keys run out."""
    end_ranks = list(accumulate(defect.count for defect in defects))
    rule = F.coalesce(
        *(
            F.when(F.col("place") <= end, defect.rule)
            for defect, end in zip(defects, end_ranks)
        )
    )
    return _to_defect_log(
        _sample_keys(df, key, {"any": end_ranks[-1]}, seed).withColumn("rule", rule),
        key,
        defects,
    )


def apply_defects(
    df: DataFrame, key: str, defects: Sequence[Defect], log_df: DataFrame, seed: int
) -> DataFrame:
    """Apply the defects that the log lists for each key, leaving all other values unchanged."""
    defect_cols = {
        defect.rule: f"_defect{index}" for index, defect in enumerate(defects)
    }
    pivot_exprs = [
        F.max(F.when(F.col("rule") == rule, F.col("defect_no"))).alias(defect_col)
        for rule, defect_col in defect_cols.items()
    ]
    joined_df = lookup(df, log_df.groupBy(key).agg(*pivot_exprs), [key])

    values = {name: column(name) for name in df.columns}
    num_copies = F.lit(1)
    for defect in defects:
        defect_no = F.col(defect_cols[defect.rule])
        for name, change_fn in defect.changes.items():
            random_value = lot(seed, F.lit(f"{defect.rule}.{name}"), column(key))
            new_value = change_fn(
                DefectContext(values[name], defect_no, random_value)
            ).cast(df.schema[name].dataType)
            values[name] = F.when(F.isnotnull(defect_no), new_value).otherwise(
                values[name]
            )
        if defect.repeats_row:
            num_copies += F.isnotnull(defect_no).cast("int")
    if any(defect.repeats_row for defect in defects):
        joined_df = joined_df.withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(0), num_copies))
        )
    return joined_df.select(*(value.alias(name) for name, value in values.items()))


def _sample_keys(
    df: DataFrame, key: str, counts: Mapping[str, int], seed: int
) -> DataFrame:
    """Sample ``counts[rule]`` distinct keys per ``rule`` by lowest random score, with their 1-based rank in ``place``.

    Only rows scoring below a threshold are shuffled, a few times the requested sample size. The threshold is raised
    in the rare case that too few keys qualify, such as when the table is mostly duplicates.
    """
    score_structs = [
        F.struct(F.lit(rule), F.lit(count), lot(seed, F.lit(rule), column(key)))
        for rule, count in counts.items()
    ]
    scored_df = df.select(
        key, F.inline(F.array(*score_structs)).alias("rule", "wanted", "lot")
    )
    rank = F.row_number().over(Window.partitionBy("rule").orderBy("lot", key))
    threshold = (4 * max(counts.values()) + 100) / max(df.count(), 1)
    while True:
        ranked_df = (
            scored_df.where(F.col("lot") < threshold)
            .distinct()
            .withColumn("place", rank)
            .where("place <= wanted")
        )
        sample_df, sample_size = materialize_counting(ranked_df, F.lit(True))
        if sample_size == sum(counts.values()) or threshold >= 1:
            return sample_df
        threshold *= 16


def _to_defect_log(
    sample_df: DataFrame, key: str, defects: Sequence[Defect]
) -> DataFrame:
    detail = F.coalesce(
        *(F.when(F.col("rule") == defect.rule, defect.detail) for defect in defects)
    )
    defect_no = F.row_number().over(Window.partitionBy("rule").orderBy(key))
    return sample_df.select(
        "rule", defect_no.alias("defect_no"), key, detail.alias("detail")
    )
