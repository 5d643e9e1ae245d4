"""Approximate statistics from fixed-size, mergeable sketches. Each takes one pass and shuffles only the sketches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.times import as_date, format_year_month
from tablegate.functions.values import column, quote_identifier, nan_to_null
from tablegate.operators.stacking import columns_by_dataset, stack_columns
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.sizes import coalesce_for_sketching

# 2^14 registers give a standard error below 0.9%, in at most 16 KB per sketch.
_DISTINCT_SKETCH_BITS = 14

DAILY_SKETCH_SCHEMA = "column_ref string, load_date date, total_rows bigint, null_rows bigint, sketch binary"


def _aggregate_sketches(
    tables: Tables, column_refs: Sequence[str], sketch_sql: Callable[[str], str]
) -> DataFrame:
    """Compute ``value_count`` and a SQL aggregate of non-missing values per ``column_ref``, in one scan per table."""
    sketch_dfs = []
    for dataset, column_names in columns_by_dataset(column_refs).items():
        df = tables[dataset]
        values_df = df.select(
            *(nan_to_null(df, name).alias(name) for name in column_names)
        )
        aggregates = [
            F.struct(
                F.lit(f"{dataset}.{name}").alias("column_ref"),
                F.count(column(name)).alias("value_count"),
                F.expr(
                    f"{sketch_sql(quote_identifier(name))} FILTER (WHERE {quote_identifier(name)} IS NOT NULL)"
                ).alias("summary"),
            )
            for name in column_names
        ]
        sketch_dfs.append(
            coalesce_for_sketching(values_df).agg(F.inline(F.array(*aggregates)))
        )
    return union_all(sketch_dfs)


def estimate_percentiles(
    tables: Tables,
    column_refs: Sequence[str],
    levels: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate each column's percentiles at ``levels`` (0 to 100), with a rank error of at most ``rank_error``."""
    quantiles = ", ".join(str(level / 100) for level in levels)
    accuracy = math.ceil(1 / rank_error)
    sketches_df = _aggregate_sketches(
        tables,
        column_refs,
        lambda name: f"percentile_approx({name}, array({quantiles}), {accuracy})",
    )
    exploded_df = sketches_df.select(
        "*", F.posexplode(F.lit(list(levels))).alias("index", "percentile_level")
    )
    return exploded_df.selectExpr(
        "column_ref",
        "percentile_level",
        "value_count",
        "double(summary[index]) AS estimate",
    )


def find_heavy_hitters(
    tables: Tables, column_refs: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find every value that accounts for at least ``min_support`` of its column's non-null values.

    Values below half of ``min_support`` are never returned. The frequent-items sketch is sized to keep its error
    well under a quarter of ``min_support``, and the threshold is set midway between the two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(30 / min_support)
    sketches_df = _aggregate_sketches(
        tables,
        column_refs,
        lambda name: f"approx_top_k({name}, {top_k}, {max_tracked})",
    )
    candidates_df = sketches_df.select(
        "*", F.inline("summary").alias("key_value", "estimated_rows")
    )
    heavy_hitters_df = candidates_df.where(
        F.col("estimated_rows") >= 0.75 * min_support * F.col("value_count")
    )
    return heavy_hitters_df.select(
        "column_ref", "key_value", "value_count", "estimated_rows"
    )


def build_daily_sketches(tables: Tables, column_refs: Sequence[str]) -> DataFrame:
    """Compute exact row counts and a HyperLogLog sketch per column and load date, as ``DAILY_SKETCH_SCHEMA``."""
    by_day = stack_columns(
        tables, column_refs, as_date("ingested_at").alias("load_date")
    ).groupBy("column_ref", "load_date")
    return by_day.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("value")).alias("null_rows"),
        F.hll_sketch_agg("value", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def estimate_cardinality(sketches_df: DataFrame) -> DataFrame:
    """Merge ``build_daily_sketches`` output into distinct estimates per column, by ``load_month`` and for ``ALL``."""
    periods_df = sketches_df.withColumn(
        "load_month", F.explode(F.array(format_year_month("load_date"), F.lit("ALL")))
    )
    return periods_df.groupBy("column_ref", "load_month").agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("null_rows").alias("null_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
