import re

from tablegate.operators.differences import diff_tables
from tablegate.operators.fingerprint import compare_versions
from tablegate.plans.gold.accounting import layer_fingerprints
from tablegate.plans.gold.repair import build_gold_layer
from tests.support import collect_sorted_rows

SCHEMA = "a string, b string, x double"


def test_digest_depends_only_on_row_multiset(table):
    shared_row = ("k", "v", 1.0)
    base_row = ("ab", None, None)
    variants = [
        ("ab", "", None),
        ("ab", "null", None),
        ("ab", None, float("nan")),
        ("ab", None, 0.0),
    ]
    variants += [
        (None, "ab", None),
        ("a", "b", None),
        ("Ab", None, None),
        ("ab ", None, None),
    ]
    versions = {
        str(variant): table(SCHEMA, shared_row, variant) for variant in variants
    } | {
        "base": table(SCHEMA, shared_row, base_row),
        "reordered": table(SCHEMA, base_row, shared_row)
        .repartition(2)
        .select("x", "b", "a"),
        "with a pair of copies": table(
            SCHEMA, shared_row, base_row, base_row, base_row
        ),
        "empty": table(SCHEMA),
    }
    fingerprints = compare_versions(versions, "base").collect()
    assert {row.version_name for row in fingerprints if row.same_as_base} == {
        "base",
        "reordered",
    }
    assert len({row.digest for row in fingerprints}) == len(versions) - 1
    assert all(re.fullmatch("[0-9a-f]{64}", row.digest) for row in fingerprints)


def test_stored_gold_fingerprints_match_recomputed_gold(spark, awkward_shop, tmp_path):
    reconciliation_df = build_gold_layer(spark, awkward_shop, str(tmp_path))
    fingerprints_df = layer_fingerprints(spark, awkward_shop, str(tmp_path))
    assert collect_sorted_rows(fingerprints_df) == collect_sorted_rows(
        layer_fingerprints(spark, awkward_shop)
    )
    count_columns = ("dataset", "bronze_rows", "gold_rows")
    assert collect_sorted_rows(fingerprints_df, *count_columns) == collect_sorted_rows(
        reconciliation_df, *count_columns
    )


def test_diff_tables_counts_added_changed_and_removed_rows(either_size, table):
    before_df = table(
        SCHEMA,
        ("same", "v", 1.0),
        *[("copied", "v", 1.0)] * 3,
        ("gone", None, None),
        (None, "v", 1.0)
    )
    after_df = table(
        SCHEMA,
        ("same", "v", 1.0),
        ("copied", "w", 1.0),
        ("new", "v", 1.0),
        (None, None, 2.0),
    )
    assert collect_sorted_rows(diff_tables(before_df, after_df, "a", ["b", "x"])) == [
        ("added", None, 1),
        ("changed", "b", 2),
        ("changed", "x", 1),
        ("removed", None, 3),
    ]
