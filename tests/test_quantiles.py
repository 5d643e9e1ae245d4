import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablegate.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    add_running_totals,
    assign_range_partitions,
)
from tablegate.operators.outliers import trim_log_outliers
from tablegate.operators.quantiles import (
    compute_distribution,
    median,
    compute_quantiles,
)
from tests.support import collect_sorted_rows

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "quarter": 0.25,
    "half": 0.5,
    "most": 0.99,
    "highest": 1.0,
}
numbers = st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0, None])


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), numbers), min_size=20, max_size=80
    )
)
@example([("a", 5.0)])
@example([])
def test_quantiles_match_numpy(as_if_large, table, rows):
    distribution_df = compute_distribution(
        table("g string, x double", *rows), F.col("x"), ["g"]
    )
    quantiles_by_group = {
        group: quantiles
        for group, *quantiles in compute_quantiles(
            distribution_df, QUANTILE_LEVELS, ["g"]
        ).collect()
    }
    assert set(quantiles_by_group) == {
        group for group, value in rows if value is not None
    }
    for group, quantiles in quantiles_by_group.items():
        non_null_values = [
            value
            for row_group, value in rows
            if row_group == group and value is not None
        ]
        assert quantiles == pytest.approx(
            np.quantile(non_null_values, list(QUANTILE_LEVELS.values())), abs=1e-6
        )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.0, 2.0, None], 1.5),
        ([None], None),
        ([1.0, float("inf"), float("inf")], float("inf")),
    ],
)
def test_median(table, values, expected):
    assert median(table("x double", *values), F.col("x")) == expected


def test_running_totals_match_window_sums(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 5, 2), 1) AS g", "id % 7 AS w"
    )
    window = Window.partitionBy("g")
    expected_df = df.select(
        "id", F.sum("w").over(window.orderBy(F.desc("id"))), F.sum("w").over(window)
    )
    assert collect_sorted_rows(
        add_running_totals(df, ["g"], [F.desc("id")], ["w"]),
        "id",
        "w_so_far",
        "w_total",
    ) == collect_sorted_rows(expected_df)


def test_single_group_is_split_across_range_partitions(spark, as_if_large):
    partitioned_df = assign_range_partitions(
        spark.range(3000).withColumn("g", F.lit("only")), ["g"], ["id"]
    )
    assert (
        max(
            row["count"]
            for row in partitioned_df.groupBy(RANGE_PARTITION_COLUMN).count().collect()
        )
        < 1500
    )


def test_iterative_trimming_removes_masked_outliers(either_size, table):
    masked_outlier_rows = [(1, amount) for amount in [10.0, 11.0] * 20 + [40.0, 1e9]]
    boundary_rows = [(2, 7.0)] * 9 + [(2, 700.0)]
    df = table(
        "g int, x double",
        *masked_outlier_rows,
        *boundary_rows,
        *[(3, 0.1)] * 3,
        (3, -1.0),
        (None, 5.0)
    )
    assert collect_sorted_rows(
        trim_log_outliers(df, "g", "x"),
        "g",
        "start_rows",
        "kept_rows",
        "passes",
        "highest_kept",
    ) == [
        (1, 42, 40, 2, 11.0),
        (2, 10, 10, 0, 700.0),
        (3, 3, 3, 0, 0.1),
    ]
    assert collect_sorted_rows(
        trim_log_outliers(df, "g", "x", max_passes=1).where("g = 1"), "highest_kept"
    ) == [(40.0,)]
