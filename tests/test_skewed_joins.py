"""Tests that joins distribute hot keys or avoid a shuffle with adaptive query execution disabled."""

import pytest
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.reports.outcomes import bucketed_graduation_status, graduation_status
from rollbook.storage import join_bucketed, read_bucketed, write_bucketed
from tests.comparing import assert_rows_equal, get_physical_plan

# Synthetic data: key 0 is hot on both sides, 1 and 2 are hot on one side each, and 3 and 4 are unmatched.
LEFT_KEYS = (
    [0] * 1500 + [1] * 1200 + [2] * 2 + [3] * 1300 + [None] * 1100 + [*range(10, 300)]
)
RIGHT_KEYS = (
    [0] * 12 + [1] + [2] * 1400 + [4] * 1300 + [None] * 3 + [*range(200, 400)] * 2
)


@pytest.fixture(autouse=True)
def static_plans(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def sides(table):
    return table("a int, key int", *enumerate(LEFT_KEYS)), table(
        "b int, key int", *enumerate(RIGHT_KEYS)
    )


def reference_join(how, match_nulls):
    rows = [
        (key, a, b)
        for a, key in enumerate(LEFT_KEYS)
        for b, right_key in enumerate(RIGHT_KEYS)
        if key == right_key and (match_nulls or key is not None)
    ]
    _, matched_left, matched_right = map(set, zip(*rows))
    rows += [
        (key, a, None)
        for a, key in enumerate(LEFT_KEYS)
        if a not in matched_left and how != "inner"
    ]
    return rows + [
        (key, None, b)
        for b, key in enumerate(RIGHT_KEYS)
        if b not in matched_right and how == "full"
    ]


@pytest.mark.parametrize(
    ("how", "match_nulls"),
    [("full", True), ("full", False), ("left", True), ("inner", False)],
)
def test_salted_join_returns_each_match_and_unmatched_row_once(sides, how, match_nulls):
    joined_df = ops.salted_join(*sides, "key", how, match_nulls)
    assert (
        joined_df.columns == ["a", "key", "b"]
        and get_physical_plan(joined_df).count("SortMergeJoin") == 1
    )
    assert_rows_equal(
        joined_df.select("key", "a", "b"), reference_join(how, match_nulls)
    )


def test_hot_key_on_both_sides_is_spread_across_partitions_even_with_identical_rows(
    spark,
):
    skewed_df = spark.range(0, 6000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS key")
    (hot_key,) = ops.hot_keys(skewed_df, skewed_df, "key").collect()
    assert (hot_key.key, hot_key.n_left, hot_key.grid_rows, hot_key.grid_columns) == (
        0,
        2000,
        8,
        8,
    )
    partition_counts_df = (
        ops.join_outer(skewed_df, skewed_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 2000**2 + 4000 and max_partition_rows < total_rows / 5


def test_bucketed_tables_isolate_hot_keys_and_match_reference_join(
    spark, sides, tmp_path
):
    paths = [str(tmp_path / "a 5%"), str(tmp_path / "b's")]
    for df, path in zip(sides, paths):
        write_bucketed(df, path, "key", 8)
    for catalog_table in spark.catalog.listTables(pattern="rollbook_*"):
        spark.sql(
            f"DROP TABLE {catalog_table.name}"
        )  # Simulate a new session; the data files remain
    left, right = (read_bucketed(spark, path) for path in paths)
    assert (sorted(left.hot_keys), sorted(right.hot_keys)) == ([0, 1, 3], [2, 4])
    assert_rows_equal(left.rows(), enumerate(LEFT_KEYS))
    for how in ("inner", "left"):
        assert_rows_equal(
            join_bucketed(left, right, how).select("key", "a", "b"),
            reference_join(how, False),
        )


def test_graduation_status_avoids_shuffle_on_existing_bucketed_tables(
    spark, medium, tmp_path
):
    bucketed_graduation_status(spark, medium, str(tmp_path), buckets=4)
    rerun_df = bucketed_graduation_status(
        spark, "no tables are read", str(tmp_path), refresh=False
    )
    assert "SortMergeJoin" in get_physical_plan(
        rerun_df
    ) and "Exchange" not in get_physical_plan(rerun_df)
    assert_rows_equal(rerun_df, graduation_status(spark, medium).collect())
