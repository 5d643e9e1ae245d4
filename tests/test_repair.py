from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablegate import shop
from tablegate.functions.parsing import parse_as, parse_utc_time
from tablegate.operators import repair
from tablegate.operators.conform import normalize_times
from tablegate.plans.gold.repair import build_gold_table, repair_events
from tablegate.runtime.workspace import materialize
from tests.support import assert_same_rows, collect_sorted_rows

NAN = float("nan")
MAX_TIMESTAMP = datetime(2025, 12, 31, 23, 59, 59)


@pytest.mark.parametrize(
    "fix, data_type, before, after",
    [
        (repair.fill_missing("x", "NA"), "string", [None, "", "sp"], ["NA", "", "sp"]),
        (
            repair.replace_invalid("x", ["a"], "b"),
            "string",
            [None, "A", "a"],
            ["b", "b", "a"],
        ),
        (repair.clip_lower("x", 1), "int", [None, 0, 5], [None, 1, 5]),
        (repair.clip_upper("x", 1), "double", [None, NAN, 5.0], [None, NAN, 1.0]),
        (
            repair.cap_time("x", MAX_TIMESTAMP),
            "timestamp_ntz",
            [None, MAX_TIMESTAMP.replace(microsecond=1)],
            [MAX_TIMESTAMP, MAX_TIMESTAMP],
        ),
    ],
)
def test_fix_produces_expected_values(table, fix, data_type, before, after):
    df = table(f"i int, x {data_type}", *enumerate(before))
    assert_same_rows(
        collect_sorted_rows(repair.apply_fixes(df, [fix])), enumerate(after)
    )


def test_median_fill_flags_only_imputed_values(table):
    for values, expected in (
        ([1.0, 2.0, NAN], [(1.0, False), (1.5, True), (2.0, False)]),
        ([NAN], [(None, False)]),
    ):
        df = table("x double", *values)
        assert (
            collect_sorted_rows(
                repair.apply_fixes(df, [repair.fill_with_median(df, "x")], "filled")
            )
            == expected
        )


def test_gold_repair_is_idempotent(spark, awkward_shop):
    bronze = shop.read_bronze_layer(spark, awkward_shop)
    gold = {
        dataset: materialize(build_gold_table(dataset, bronze)) for dataset in bronze
    }
    for dataset, df in gold.items():
        assert_same_rows(
            collect_sorted_rows(build_gold_table(dataset, gold)),
            collect_sorted_rows(df),
        )


def test_dangling_foreign_keys_can_be_set_to_null(spark, awkward_shop):
    dangling_df = repair_events(spark, awkward_shop, clear_links=True).where(
        "dangling_order"
    )
    assert set(collect_sorted_rows(dangling_df, "order_id")) == {(None,)}


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "int",
            {"2.0": 2, "-007": -7},
            ["1.7", "1e3", "+1", "３", "2147483648", "1.", "1\n"],
        ),
        (
            "decimal(8,6)",
            {"0.12500000": Decimal("0.125")},
            ["0.1234567", "100", "5%", ".5", "NaN", "0,5"],
        ),
        (
            "date",
            {"2024-02-29T10:00:00": date(2024, 2, 29)},
            ["2025-02-29", "2025-03", "2025-01-01 24:00:00"],
        ),
        ("boolean", {"True": True}, ["yes", "1"]),
    ],
)
def test_parse_as_returns_null_for_malformed_or_unrepresentable_values(
    table, data_type, readable, unreadable
):
    df = table("text string", *readable, *unreadable)
    parsed = dict(
        df.select(
            "text", parse_as(F.col("text"), DataType.fromDDL(data_type))
        ).collect()
    )
    assert parsed == readable | dict.fromkeys(unreadable)


def test_utc_offsets_are_applied_regardless_of_session_time_zone(table):
    df = table("text string", "2025-03-08T23:30:00.000001-03:00", "2025-03-09T02:30:00")
    assert collect_sorted_rows(df.select(parse_utc_time(F.col("text")))) == [
        (datetime(2025, 3, 9, 2, 30, 0, 1),),
        (None,),
    ]


def test_strict_normalization_raises_only_on_unparseable_timestamps(table):
    valid_df = table("due_date string", " 2025-01-02 ", "", None)
    assert collect_sorted_rows(normalize_times(valid_df, strict=True)) == [
        (datetime(2025, 1, 2),),
        (None,),
        (None,),
    ]
    with pytest.raises(Exception, match="unreadable time in due_date: 31/12/2025"):
        normalize_times(table("due_date string", "31/12/2025"), strict=True).collect()
