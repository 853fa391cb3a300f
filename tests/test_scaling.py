"""Tests for query plan properties that matter only on large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.plans import measured, spread
from rollbook.plans.workspace import get_checkpoint_dir
from rollbook.recipes import matching
from rollbook.reports import data_quality, headcounts, peers, portal, tracking
from rollbook.storage import read_report, write_report
from tests.comparing import get_physical_plan

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on key 0, and configure Spark to treat it as large."""
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_join_to_aggregate_splits_hot_key(skewed):
    joined_df = ops.mark_membership(skewed, skewed, "key").agg(
        F.count_if("is_member"), F.max("id")
    )
    assert joined_df.collect()[0][0] == NUM_ROWS
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("join", [ops.join_left, ops.join_outer])
def test_join_splits_hot_key_on_right_side(spark, skewed, join):
    joined_df = join(spark.range(NUM_ROWS).toDF("key"), skewed, "key")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0), F.max("id"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == NUM_ROWS / 3
    assert max(row[1] for row in partition_stats) < NUM_ROWS / 6


@pytest.mark.parametrize("direction", [ops.asc, ops.desc])
def test_dedupe_reduces_each_partition_before_shuffle(skewed, direction):
    order_by = [direction(F.col("id") % 7), "id"]
    map_side_plan = get_physical_plan(
        ops.dedupe_by_position(skewed, "key", order_by)
    ).split("Exchange")[-1]
    assert re.search(r"partial_min|WindowGroupLimit.*Partial", map_side_plan)


def test_number_within_group_splits_hot_key_across_partitions(skewed):
    numbered_df = ops.number_within_group(skewed, "key", "id")
    assert numbered_df.where("position != if(key = 0, id / 3 + 1, 1)").isEmpty()
    partition_counts_df = (
        numbered_df.where("key = 0").groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < NUM_ROWS / 6


def test_number_rows_avoids_single_partition(skewed):
    numbered_df = ops.number_rows(skewed, ops.desc("id"), start=5)
    assert numbered_df.where(F.col("position") != NUM_ROWS + 4 - F.col("id")).isEmpty()
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 16


def test_row_numbers_and_written_rows_are_correct_after_task_retries(
    spark, skewed, tmp_path
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 4 == 1
            ):
                raise ConnectionError("made-up loss of a task")

    numbered_df = ops.number_rows(
        skewed.mapInArrow(fail_first_attempt, skewed.schema), "id", start=0
    )
    write_report(
        numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema), str(tmp_path)
    )
    stored_df = read_report(spark, str(tmp_path))
    assert (
        stored_df.count()
        == stored_df.where("position = id").distinct().count()
        == NUM_ROWS
    )


def test_join_side_is_broadcast_only_within_size_limit(skewed, spark):
    lookup_df = spark.range(1000).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(measured(lookup_df), "key")
    )
    assert "SortMergeJoin" in get_physical_plan(
        skewed.join(measured(lookup_df, limit=100), "key")
    )


def test_rule_counts_scan_facts_once_and_use_only_equi_joins(spark, rough):
    plan = get_physical_plan(headcounts.headcounts_by_rules(spark, rough))
    assert plan.count("FileScan") == 1
    assert not re.search("NestedLoop|Cartesian", plan)


def test_count_by_rules_has_constant_scan_count_and_does_not_collect_rules(
    spark, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    facts_df = spark.range(3000).selectExpr("id % 1000 AS who", "id AS level")

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def collect_single_row(df, collect=type(facts_df).collect):
        (row,) = collect(df)
        return [row]

    monkeypatch.setattr(type(facts_df), "collect", collect_single_row)
    for n_rules, expected_total in {200: 400, 20_000: 5999}.items():
        rows_scanned.value, rules_df = 0, spark.range(n_rules).selectExpr(
            "array(id, id + 1, id + 1000) AS level"
        )
        counts_df = ops.count_by_rules(
            facts_df.mapInArrow(count_scanned_rows, facts_df.schema), rules_df, "who"
        )
        assert (counts_df.agg(F.sum("headcount")).first()[0], rows_scanned.value) == (
            expected_total,
            2 * 3000,
        )


def test_unmatched_rules_add_little_shuffle_data(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    facts_df = spark.range(5000).selectExpr("id AS who", "id % 10 AS level")

    def sum_shuffle_bytes(plan):
        size_metric = plan.metrics().get("dataSize")
        children = plan.children()
        n_bytes = size_metric.get().value() if plan.nodeName() == "Exchange" else 0
        return n_bytes + sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )

    def measure_shuffle_size(n_rules):
        rules_df = spark.range(n_rules).selectExpr("array(id) AS level")
        total_df = ops.count_by_rules(facts_df, rules_df, "who").agg(F.sum("headcount"))
        assert total_df.collect()[0][0] == 5000
        return sum_shuffle_bytes(total_df._jdf.queryExecution().executedPlan())

    assert measure_shuffle_size(10_000) < 2 * measure_shuffle_size(100)


def test_spread_never_reduces_parallelism(spark, settings, tmp_path):
    spark.range(0, NUM_ROWS, 1, 1).write.parquet(path := str(tmp_path / "one file"))
    for df in (spark.read.parquet(path), spark.range(0, NUM_ROWS, 1, 2)):
        assert "Exchange" in get_physical_plan(spread(df, "id"))
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    for df in (spark.read.parquet(path), spark.range(0, NUM_ROWS, 1, 32)):
        assert spread(df, "id") is df


@pytest.mark.parametrize(
    "job", [headcounts.primary_plan_assignment, peers.panel_year_series]
)
def test_row_wise_jobs_do_not_shuffle(spark, rough, job):
    assert "Exchange" not in get_physical_plan(job(spark, rough))


@pytest.mark.parametrize(
    "job", [portal.portal_table_cells, tracking.applicant_destinations]
)
def test_html_and_csv_are_parsed_without_python_udfs(spark, rough, job):
    assert not re.search(
        "EvalPython|InPandas|InArrow", get_physical_plan(job(spark, rough))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, rough, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(data_quality.term_snapshot_diff(spark, rough))
    assert "EqualTo(term_desc,2024 Fall)" in plan
    assert "email" not in plan


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("job", "joins"),
    [(matching.application_and_degree_years, 1), (matching.item_maps_side_by_side, 3)],
)
def test_outer_join_on_unique_keys_uses_single_sort_merge_join(
    spark, rough, settings, job, joins
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_physical_plan(job(spark, rough)).count("SortMergeJoin") == joins
