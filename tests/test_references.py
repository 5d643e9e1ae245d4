import random

import pytest

from tablegate.contracts import ColumnContract, Contract
from tablegate.operators.references import (
    Dimension,
    add_dimensions,
    find_cascading_orphans,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def prices(table):
    versions = [(1, 9.0, 7), (1, 2.0, 3), (2, float("nan"), 4), (None, 5.0, 1)]
    return Dimension(
        table("k int, price double, ingest_seq bigint", *versions),
        "k",
        ["price"],
        found="found",
    )


def test_dimension_lookup_uses_earliest_version(either_size, table, prices):
    enriched_df = add_dimensions(table("k int", 1, 1, 2, 3, None), prices)
    assert collect_sorted_rows(enriched_df) == [
        (1, 2.0, True),
        (1, 2.0, True),
        (2, None, True),
        (3, None, False),
        (None, None, False),
    ]


def test_strict_lookup_raises_on_unknown_key(table, prices):
    assert add_dimensions(table("k int", 2), prices, strict=True).count() == 1
    with pytest.raises(LookupError, match="unknown k: 3"):
        add_dimensions(table("k int", 1, 3), prices, strict=True)


def remove_orphans_until_stable(rows_by_table, parents):
    """Remove all orphans in each pass until none remain and return them, as a reference for the cascade."""
    removed, iteration = [], 0
    while True:
        iteration += 1
        keys = {name: {row[1] for row in rows} for name, rows in rows_by_table.items()}
        orphans = {}
        for name, rows in rows_by_table.items():
            for seq, key, *foreign_keys in rows:
                references = zip(("x", "y"), foreign_keys, parents[name])
                if invalid_columns := [
                    column
                    for column, value, parent in references
                    if parent and value is not None and value not in keys[parent]
                ]:
                    orphans[name, seq] = (
                        name,
                        seq,
                        key,
                        iteration,
                        ",".join(invalid_columns),
                    )
        if not orphans:
            return sorted(removed)
        removed += orphans.values()
        rows_by_table = {
            name: [row for row in rows if (name, row[0]) not in orphans]
            for name, rows in rows_by_table.items()
        }


@pytest.mark.parametrize(
    "parents",
    [
        {"a": (None, None), "b": ("a", None), "c": ("b", "a"), "d": ("c", "b")},
        {"a": ("a", None)},
        {"a": ("b", None), "b": ("a", None), "c": ("a", "b")},
    ],
    ids=["chain", "self-reference", "cycle"],
)
def test_cascading_orphans_match_iterative_removal(table, parents):
    rng = random.Random(3)

    def random_nullable_id(upper_bound):
        return rng.choice([None, *range(upper_bound)])

    rows_by_table = {
        name: [
            (
                seq,
                random_nullable_id(20),
                random_nullable_id(21),
                random_nullable_id(21),
            )
            for seq in range(35)
        ]
        for name in parents
    }
    schema = "ingest_seq bigint, id bigint, x bigint, y bigint"
    tables = {
        name: table(schema, *rows, rows[0]) for name, rows in rows_by_table.items()
    }
    contracts = {}
    for name, parent_names in parents.items():
        foreign_keys = (
            ColumnContract(column, "int64", parent_dataset=parent)
            for column, parent in zip(("x", "y"), parent_names)
        )
        contracts[name] = Contract(
            name, (ColumnContract("id", "int64", is_key=True), *foreign_keys)
        )

    expected = remove_orphans_until_stable(rows_by_table, parents)
    assert max(row[3] for row in expected) >= 3
    assert collect_sorted_rows(find_cascading_orphans(tables, contracts)) == expected
