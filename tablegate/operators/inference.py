"""Infer draft data contracts from table contents.

Raw tables are dirty, so a constraint is suggested when nearly all rows satisfy it, and the fraction that do is
reported as evidence. All suggestions are derived from per-column value counts computed in a single pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablegate.functions.parsing import parse_as, parse_time, trim_to_null
from tablegate.functions.values import finite_or_null, holds, format_plain_number
from tablegate.operators.duplicates import keep_first
from tablegate.operators.stacking import list_columns, value_counts
from tablegate.runtime.frames import (
    Tables,
    held,
    get_tables_session,
    create_small_df,
    union_all,
)
from tablegate.runtime.session import parallel_map
from tablegate.runtime.workspace import materialize

# Contract types from narrowest to widest, each mapped to the SQL predicate its values must satisfy.
_TYPE_TESTS = {
    "boolean": "lower(text) IN ('true', 'false')",
    "int32": "places = 0 AND abs(number) <= 2147483647",
    "int64": "places = 0 AND abs(number) < 9e18",
    "decimal(18,2)": "places <= 2 AND abs(number) < 1e16",
    "decimal(8,6)": "places <= 6 AND abs(number) < 100",
    "double": "number IS NOT NULL",
    "date": "moment = cast(moment AS date)",
    "timestamp": "moment IS NOT NULL",
    "string": "is_present",
}
_INTEGER_TYPES = ("int32", "int64")
_NUMBER_TYPES = (*_INTEGER_TYPES, "decimal(18,2)", "decimal(8,6)", "double")


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds that the data must meet for a constraint to be suggested."""

    # Minimum fraction of rows that must satisfy a type, primary key, foreign key, accepted-values or not-null constraint.
    agreement: float = 0.93
    # A case or whitespace variant is a misspelling if its count is below this fraction of the most frequent variant's.
    misspelling_share: float = 0.05
    # A number is an outlier if it is rare and this many empty orders of magnitude separate it from the other values.
    stray_decades: int = 2
    # Caps the accepted values collected per column. Larger sets belong in a lookup table referenced by a foreign key.
    most_codes: int = 100_000


def infer_contracts(
    tables: Tables, evidence: EvidenceThresholds = EvidenceThresholds()
) -> DataFrame:
    """Return one row per business column: the ``contract_columns`` fields, ``min_completeness``, then evidence metrics."""
    counts = materialize(_parse_distinct_values(tables))
    column_stats = list_columns(tables).join(
        _build_column_profiles(counts, evidence), "column_ref", "left"
    )
    profiles = held(_flag_primary_keys(column_stats, evidence))
    inference_steps = (_infer_accepted_values, _bounds, _infer_foreign_keys)
    constraints = parallel_map(
        get_tables_session(tables),
        inference_steps,
        lambda infer: held(infer(counts, profiles, evidence)),
    )
    draft_df = profiles
    for constraint_df in constraints.values():
        draft_df = draft_df.join(constraint_df, "column_ref", "left")

    is_id = F.col("is_key") | F.isnotnull("parent_dataset")
    needs_int64 = (F.col("data_type") == "int32") & (
        is_id | (F.col("stored_type") == "bigint")
    )
    completeness = F.coalesce("present_share", F.lit(0.0))
    # Allow a margin of three standard errors so that a table of the same quality passes.
    min_completeness = completeness - 3 * F.sqrt(
        completeness * (1 - completeness) / F.col("total_rows")
    )
    return draft_df.select(
        "column_ref",
        "dataset",
        "column_name",
        F.when(needs_int64, "int64")
        .otherwise(F.coalesce("data_type", F.lit("string")))
        .alias("data_type"),
        (completeness < evidence.agreement).alias("is_nullable"),
        "is_key",
        "accepted_values",
        F.when(~is_id, F.col("value_bounds")).alias("value_bounds"),
        "parent_dataset",
        F.greatest(F.floor(min_completeness * 1000) / 1000, F.lit(0.0)).alias(
            "min_completeness"
        ),
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        completeness.alias("present_share"),
        "distinct_share",
        "unrepeated_share",
        "type_share",
        "accepted_share",
        "linked_share",
        "rare_values",
        "rows_outside_list",
        F.when(~is_id, F.col("rows_outside_bounds")).alias("rows_outside_bounds"),
    )


def _parse_distinct_values(tables: Tables) -> DataFrame:
    """Parse each column's distinct values into raw ``spelling``, trimmed ``text``, ``number`` and ``moment``.

    Most distinct values are IDs and timestamps, so these skip the cast to string: integer columns use ``whole``
    instead, and ``timestamp_ntz`` columns populate only ``moment``.
    """
    schema = "column_ref string, spelling string, text string, whole bigint, number double, moment timestamp_ntz"
    empty_df = create_small_df(get_tables_session(tables), [], schema)
    number = F.col("number")
    decimal_places = F.coalesce(
        *(
            F.when(F.rint(number * 10**scale) / 10**scale == number, scale)
            for scale in (0, 2, 6)
        )
    )
    is_present = F.expr("text IS NOT NULL OR whole IS NOT NULL OR moment IS NOT NULL")
    parsed_df = union_all([empty_df, *map(_parse_type_family, value_counts(tables))])
    return parsed_df.withColumns({"places": decimal_places, "is_present": is_present})


def _parse_type_family(counts: DataFrame) -> DataFrame:
    value = F.col("value")
    parsed_columns = {"text": value.cast("string"), "spelling": value.cast("string")}
    match counts.schema["value"].dataType:
        case StringType():
            text = trim_to_null(value)
            parsed_columns |= {
                "text": text,
                "number": finite_or_null(parse_as(text, DoubleType())),
                "moment": parse_time(text),
            }
        case IntegralType():
            parsed_columns = {
                "whole": value.cast("long"),
                "number": value.cast("double"),
            }
        case TimestampNTZType():
            parsed_columns = {"moment": value}
        case NumericType():
            parsed_columns["number"] = finite_or_null(value).cast("double")
        case DateType() | TimestampType():
            parsed_columns["moment"] = value.cast("timestamp_ntz")
    return counts.withColumns(parsed_columns).drop("value")


def _build_column_profiles(
    counts: DataFrame, evidence: EvidenceThresholds
) -> DataFrame:
    """Compute each column's completeness, uniqueness and the narrowest type that fits nearly all of its values."""
    present_rows_sql = "sum(rows) FILTER (WHERE is_present)"
    type_shares_sql = ", ".join(
        f"struct('{type_name}' AS data_type, sum(rows) FILTER (WHERE {predicate}) / {present_rows_sql} AS type_share)"
        for type_name, predicate in _TYPE_TESTS.items()
    )
    matching_types = F.filter(
        F.expr(f"array({type_shares_sql})"),
        lambda candidate: candidate["type_share"] >= evidence.agreement,
    )
    profiles = counts.groupBy("column_ref").agg(
        F.sum("rows").alias("total_rows"),
        F.expr(present_rows_sql).alias("present_rows"),
        F.count_if("is_present").alias("distinct_values"),
        F.avg(F.when(F.col("is_present"), (F.col("rows") == 1).cast("int"))).alias(
            "unrepeated_share"
        ),
        F.get(matching_types, 0).alias("fit"),
    )
    return profiles.selectExpr(
        "* EXCEPT (fit)",
        "fit.*",
        "present_rows / total_rows AS present_share",
        "distinct_values / present_rows AS distinct_share",
    )


def _flag_primary_keys(profiles: DataFrame, evidence: EvidenceThresholds) -> DataFrame:
    """Flag each table's first nearly complete, nearly unique integer or string column as its primary key.

    Counting duplicated values rather than duplicate rows keeps one heavily redelivered row from disqualifying the key.
    """
    is_eligible = F.col("data_type").isin(*_INTEGER_TYPES, "string") & (
        F.col("distinct_share") >= 0.5
    )
    is_candidate = is_eligible & (
        F.least("present_share", "unrepeated_share") >= evidence.agreement
    )
    first_position = F.expr("min(candidate) OVER (PARTITION BY dataset)")
    flagged_df = profiles.withColumn(
        "candidate", F.when(is_candidate, F.col("position"))
    )
    return flagged_df.withColumn(
        "is_key", F.col("position").eqNullSafe(first_position)
    ).drop("candidate")


def _join_present_values(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    # Safe to broadcast: profiles have one row per column, regardless of table size.
    return counts.where("is_present").join(F.broadcast(profiles), "column_ref")


def _infer_accepted_values(
    counts: DataFrame, profiles: DataFrame, evidence: EvidenceThresholds
) -> DataFrame:
    """Infer accepted values for categorical string columns, including high-cardinality columns and rare categories.

    Blanks and misspellings are excluded. So are singletons if they outnumber the repeated values, which indicates
    free text. A rare category is indistinguishable from a recurring error, so ``rare_values`` is reported for review.
    """
    string_refs = profiles.where("data_type = 'string' AND NOT is_key").select(
        "column_ref"
    )
    values_df = counts.where("spelling IS NOT NULL").join(
        F.broadcast(string_refs), "column_ref"
    )
    max_variant_count = F.max("rows").over(
        Window.partitionBy("column_ref", F.lower("text"))
    )
    is_valid_spelling = F.isnotnull("text") & (
        F.col("rows") >= evidence.misspelling_share * max_variant_count
    )
    flagged_df = materialize(
        values_df.select(
            "column_ref", "spelling", "rows", is_valid_spelling.alias("well_spelt")
        )
    )
    column_stats = flagged_df.groupBy("column_ref").agg(
        F.expr("sum(rows) AS all_rows"),
        F.expr("sum(rows) FILTER (WHERE well_spelt AND rows > 1) AS coded_rows"),
        F.expr("count_if(well_spelt AND rows > 1) AS codes"),
        F.expr("count_if(well_spelt AND rows = 1) AS singles"),
    )
    is_categorical = (
        F.col("coded_rows") >= evidence.agreement * F.col("all_rows")
    ) & F.expr("coded_rows >= 3 * codes")
    categorical_stats = column_stats.where(
        is_categorical & (F.col("codes") <= evidence.most_codes)
    )
    accepted_df = flagged_df.join(F.broadcast(categorical_stats), "column_ref").where(
        "well_spelt AND (rows > 1 OR singles <= codes)"
    )
    # A category is rare below 1/20 of the frequency it would have under a uniform distribution.
    rare_value = F.when(F.expr("20 * rows * codes < all_rows"), F.col("spelling"))
    return accepted_df.groupBy("column_ref").agg(
        F.array_sort(F.collect_list("spelling")).alias("accepted_values"),
        F.array_sort(F.collect_list(rare_value)).alias("rare_values"),
        F.expr("sum(rows) / max(all_rows) AS accepted_share"),
        F.expr("max(all_rows) - sum(rows) AS rows_outside_list"),
    )


def _bounds(
    counts: DataFrame, profiles: DataFrame, evidence: EvidenceThresholds
) -> DataFrame:
    """Infer each measure's range, excluding outliers. The windows process one row per column and order of magnitude."""
    measures_df = _join_present_values(
        counts,
        profiles.where(F.col("data_type").isin(*_NUMBER_TYPES) & ~_is_identifier()),
    )
    magnitude = F.floor(F.log10(F.greatest(F.abs("number"), F.lit(1)))).alias("decade")
    by_magnitude = measures_df.dropna(subset="number").groupBy("column_ref", magnitude)
    histogram_df = by_magnitude.agg(
        F.sum("rows").alias("rows"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
    )

    column_window = Window.partitionBy("column_ref")
    magnitude_window = column_window.orderBy("decade")
    share_below = (F.sum("rows").over(magnitude_window) - F.col("rows")) / F.sum(
        "rows"
    ).over(column_window)
    is_after_gap = (
        F.col("decade") - F.lag("decade").over(magnitude_window)
        > evidence.stray_decades
    )
    gaps_df = histogram_df.withColumn(
        "detached", holds(is_after_gap & (share_below >= evidence.agreement))
    )
    flagged_df = gaps_df.withColumn("stray", F.max("detached").over(magnitude_window))
    conditions = F.array(
        F.concat(
            F.lit("value >= "),
            format_plain_number(F.expr("floor(min(low) FILTER (WHERE NOT stray))")),
        ),
        F.concat(
            F.lit("value <= "),
            format_plain_number(F.expr("ceil(max(high) FILTER (WHERE NOT stray))")),
        ),
    )
    outlier_count = F.expr("sum(if(stray, rows, 0)) AS rows_outside_bounds")
    return flagged_df.groupBy("column_ref").agg(
        conditions.alias("value_bounds"), outlier_count
    )


def _is_identifier() -> Column:
    return F.col("is_key") | F.col("column_name").rlike("(?i)(^|_)(id|key|code)$")


def _split_identifier_values(
    counts: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split integer-typed values from the rest, which become ``whole`` if they round-trip as integers, else ``text``."""
    refs = [ref for (ref,) in profiles.select("column_ref").collect()]
    values_df = counts.where(F.col("column_ref").isin(refs) & F.col("is_present"))
    text = F.regexp_replace(
        F.coalesce("text", F.col("moment").cast("string")), r"\.0+$", ""
    )
    text_df = values_df.where("whole IS NULL").withColumn("text", text)
    integer_value = F.col("text").try_cast("long")
    is_integer = holds(integer_value.cast("string") == F.col("text"))
    normalized_df = text_df.withColumns(
        {
            "whole": F.when(is_integer, integer_value),
            "text": F.when(~is_integer, F.col("text")),
        }
    )
    output_columns = ("column_ref", "whole", "text", "rows")
    return values_df.where("whole IS NOT NULL").select(
        *output_columns
    ), normalized_df.select(*output_columns)


def _infer_foreign_keys(
    counts: DataFrame, profiles: DataFrame, evidence: EvidenceThresholds
) -> DataFrame:
    """Infer foreign keys by matching each identifier column to a primary key that contains nearly all of its values.

    The column must also end with the key's name or reference at least half of the key's values. Both sides of the
    join have one row per column and value, so there are no hot keys.
    """
    integer_df, normalized_df = _split_identifier_values(
        counts, profiles.where(_is_identifier() & ~F.col("is_key"))
    )
    child_keys = integer_df.union(normalized_df)
    integer_df, normalized_df = (
        df.drop("rows")
        for df in _split_identifier_values(counts, profiles.where("is_key"))
    )
    parent_keys = integer_df.union(normalized_df.distinct()).toDF(
        "key_ref", "key_whole", "key_text"
    )
    matched_df = child_keys.join(
        parent_keys, F.expr("whole <=> key_whole AND text <=> key_text")
    )
    overlap_df = matched_df.groupBy("column_ref", "key_ref").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("matches")
    )
    parent_profiles = profiles.selectExpr(
        "column_ref AS key_ref",
        "dataset AS parent_dataset",
        "column_name AS key_name",
        "distinct_values AS key_values",
    )
    enriched_df = overlap_df.join(F.broadcast(profiles), "column_ref").join(
        F.broadcast(parent_profiles), "key_ref"
    )
    pairs_df = enriched_df.selectExpr(
        "column_ref",
        "parent_dataset",
        "rows / present_rows AS linked_share",
        "matches / key_values AS used_share",
        "endswith(column_name, key_name) AS same_name",
    )
    candidates_df = pairs_df.where(
        (F.col("linked_share") >= evidence.agreement)
        & F.expr("same_name OR used_share >= 0.5")
    )
    best_match_df = keep_first(
        candidates_df,
        ["column_ref"],
        [F.desc("same_name"), F.desc("used_share"), "parent_dataset"],
    )
    return best_match_df.select("column_ref", "parent_dataset", "linked_share")
