import random

from hypothesis import given
from hypothesis import strategies as st

from tablegate.operators import components
from tablegate.operators.duplicates import (
    find_duplicate_clusters,
    keep_first,
    find_version_conflicts,
)
from tests.support import get_physical_plan, collect_sorted_rows


def test_keep_first_groups_null_keys_and_limits_before_shuffle(table):
    deduplicated_df = keep_first(
        table("k int, ingest_seq bigint", (1, 5), (1, 2), (1, 2), (None, 9), (None, 3)),
        ["k"],
    )
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(deduplicated_df).split(
        "Exchange"
    )
    assert "Final" in post_shuffle_plan and "WindowGroupLimit" in pre_shuffle_plan
    assert collect_sorted_rows(deduplicated_df) == [(1, 2), (None, 3)]


def test_find_version_conflicts(table):
    exact_duplicates = [(1, 1.0, 1)] * 2
    content_duplicates = [(2, None, 2), (2, float("nan"), 3)]
    conflicting_rows = [(3, 1.0, 4), (3, None, 5)]
    null_key_rows = [(None, 1.0, 6), (None, 2.0, 7)]
    df = table(
        "k int, x double, ingest_seq bigint",
        *exact_duplicates,
        *content_duplicates,
        *conflicting_rows,
        *null_key_rows,
        (4, 1.0, 8),
    )
    assert collect_sorted_rows(find_version_conflicts(df, "k", ["k", "x"])) == [
        (1, 2, 1, 1, "", 1),
        (2, 2, 2, 1, "", 2),
        (3, 2, 2, 2, "x", 4),
    ]


@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=12, max_size=35
    )
)
def test_connected_components_match_disjoint_set_reference(table, edges):
    component_by_node: dict[int, set[int]] = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_rows(
            components.connected_components(table("a int, b int", *edges))
        )
        == expected
    )


def test_connected_components_converge_quickly_on_long_chain(table, monkeypatch):
    materialize_calls = []
    original_materialize = components.materialize_counting
    monkeypatch.setattr(
        components,
        "materialize_counting",
        lambda *args: materialize_calls.append(1) or original_materialize(*args),
    )
    nodes = random.Random(0).sample(range(1000), 1000)
    components_df = components.connected_components(
        table("a int, b int", *zip(nodes, nodes[1:]))
    )
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(1000)]
    assert len(materialize_calls) < 30


def test_large_duplicate_group_forms_single_cluster(spark, as_if_large):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS content"
    )
    clusters_df = find_duplicate_clusters(df, "id", ["content"])
    assert collect_sorted_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count()
    ) == [(0, 10_000, 10_000)]
