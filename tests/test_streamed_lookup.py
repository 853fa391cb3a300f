"""Tests for masking a wide table whose crosswalk is too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.operators import joins
from rollbook.reports.masking import Crosswalk
from tests.comparing import assert_rows_equal, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def nothing_is_light(settings, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0, raising=False)
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_mask_spreads_skewed_placeholder_id_across_tasks_without_sorting(
    spark, tmp_path
):
    source_df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 100, 99)) AS student_id", "id"
    )
    crosswalk = Crosswalk(spark, str(tmp_path))
    crosswalk.extend(source_df, 1)
    masked_df = crosswalk.mask(source_df).withColumn("task", F.spark_partition_id())
    masked_rows = masked_df.collect()
    student_ids = (0 if n % 3 == 0 else n % 100 for n in range(NUM_ROWS))
    expected_aliases = [
        None if student_id == 99 else f"Student {student_id + 1}"
        for student_id in student_ids
    ]
    assert sorted(row[:2] for row in masked_rows) == list(enumerate(expected_aliases))
    assert (
        max(Counter(row.task for row in masked_rows if row.id % 3 == 0).values())
        < NUM_ROWS / 6
    )
    assert "Sort" not in get_physical_plan(masked_df)


def test_falls_back_to_sort_merge_join_when_right_side_is_too_large_to_hash(
    table, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 0)
    left_df = table("key int, n int", (1, 1), (1, 1), (None, 2), (3, 3))
    right_df = table("key int, label string", (1, "one"), (None, "none"))
    joined_df = joins.join_streamed_lookup(left_df, right_df, "key", "label")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, [(1, 1, "one"), (1, 1, "one"), (None, 2, "none"), (3, 3, None)]
    )
