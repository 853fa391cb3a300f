import random

from rollbook.operators import connected_groups, graphs, shortest_depths
from tests.comparing import assert_rows_equal


def test_connected_components_span_long_chains_stars_and_cycles(table):
    chain = random.Random(1).sample(range(1, 201), 200)
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (501, 502),
        (502, 503),
        (503, 501),
        (502, 501),
        (700, 700),
    ]
    expected = [(n, 1) for n in range(2, 201)] + [
        (n, 1000) for n in [*range(1001, 1100), 2000]
    ]
    assert_rows_equal(
        connected_groups(table("source long, target long", *edges)),
        [*expected, (502, 501), (503, 501)],
    )


def test_connected_components_converge_on_very_long_chain(spark):
    components_df = connected_groups(
        spark.range(5000).selectExpr("id AS source", "id + 1 AS target")
    )
    assert_rows_equal(components_df.groupBy("root").count(), [(0, 5000)])


def test_shortest_depths_are_minimal_with_no_depth_limit(table, monkeypatch):
    monkeypatch.setattr(graphs, "_MAX_TABLES_APART", 1)
    chain = [(n, [n + 1, 0, max(n - 1, 0)], n == 0) for n in range(14)]
    extra_nodes = [(50, [3], True), (60, [61, 62], False), (61, [60], False)]
    depths_df = shortest_depths(
        table("node int, targets array<int>, is_start boolean", *chain, *extra_nodes)
    )
    chain_depths = [(n, n if n < 3 else n - 2, n < 14) for n in range(15)]
    assert_rows_equal(
        depths_df, [*chain_depths, (50, 0, True), (60, None, True), (61, None, True)]
    )
