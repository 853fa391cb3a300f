"""Deliveries with control totals that let the recipient detect missing, duplicated or modified rows.

Totals are collected as observed metrics during the write, so they need no extra scan and retried tasks
count only once. They are stored in the manifest that commits the delivery.

    <edition>/rows_are=delivered/part-....parquet
    <edition>/rows_are=set_aside/part-....parquet
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import flag, holds
from rollbook.functions.names import column
from rollbook.storage.editions import EditionLog, read_parquet

DELIVERED, SET_ASIDE = "delivered", "set_aside"

_PARTITION_COL = "rows_are"
_EXACT_DECIMAL_TYPE = "decimal(38,0)"

Totals = dict[str, int | None]


def deliver_with_totals(
    df: DataFrame, path: str, id_col: str, reject_when: Column | None = None
) -> Totals:
    """Write `df` unchanged and return its control totals. `id_col` must contain integers.

    Rows matching `reject_when` (by default, those with a null id) are written to a separate partition.
    """
    is_rejected = column(id_col).isNull() if reject_when is None else holds(reject_when)
    rows = df.withColumn(_PARTITION_COL, flag(is_rejected, SET_ASIDE, DELIVERED))
    log = EditionLog(df.sparkSession, path)
    observation = Observation()
    version = log.draft(schema=rows.schema.jsonValue(), id_col=id_col)
    rows.observe(observation, *_build_total_exprs(rows, id_col)).write.partitionBy(
        _PARTITION_COL
    ).parquet(log.folder(version))
    version.notes["totals"] = _totals_to_ints(observation.get)
    log.commit([version])
    return version.notes["totals"]


def read_delivery(
    spark: SparkSession, path: str, partition: str = DELIVERED
) -> DataFrame:
    """Read the latest delivery. Pass `SET_ASIDE` to read its rejected rows instead."""
    return (
        _newest(spark, path)[0]
        .filter(F.col(_PARTITION_COL) == partition)
        .drop(_PARTITION_COL)
    )


def recount_delivery(
    spark: SparkSession, path: str
) -> dict[str, tuple[int | None, int | None]]:
    """Recompute the control totals and return mismatches as `(expected, actual)`; empty if all match."""
    df, metadata = _newest(spark, path)
    actual = _totals_to_ints(
        df.agg(*_build_total_exprs(df, metadata["id_col"])).first().asDict()
    )
    return {
        name: (expected, actual[name])
        for name, expected in metadata["totals"].items()
        if expected != actual[name]
    }


def _build_total_exprs(df: DataFrame, id_col: str) -> list[Column]:
    is_delivered = F.col(_PARTITION_COL) == DELIVERED
    dtypes = dict(df.drop(_PARTITION_COL).dtypes)
    ids = F.when(is_delivered, column(id_col))
    null_mask = F.array(*(column(name).isNull() for name in dtypes))
    null_count = F.when(is_delivered, F.size(F.array_remove(null_mask, False)))
    values = [
        F.to_json(column(name)) if "map<" in dtype else column(name)
        for name, dtype in dtypes.items()
    ]
    totals = {
        "n_read": F.count("*"),
        "n_set_aside": F.count_if(~is_delivered),
        "n_delivered": F.count_if(is_delivered),
        "n_incomplete": F.count_if(null_count > 0),
        "n_null_cells": F.coalesce(F.sum(null_count), F.lit(0)),
        "id_total": F.coalesce(F.sum(ids.cast(_EXACT_DECIMAL_TYPE)), F.lit(0)),
        "min_id": F.min(ids),
        "max_id": F.max(ids),
        "checksum": F.coalesce(
            F.sum(
                F.when(
                    is_delivered,
                    F.xxhash64(null_mask, *values).cast(_EXACT_DECIMAL_TYPE),
                )
            ),
            F.lit(0),
        ),
    }
    return [total.alias(name) for name, total in totals.items()]


def _totals_to_ints(totals: dict) -> Totals:
    return {
        name: None if value is None else int(value) for name, value in totals.items()
    }


def _newest(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    log = EditionLog(spark, path)
    if not log.live:
        raise FileNotFoundError(f"nothing has been delivered to {path}")
    metadata = log.live[-1].notes
    return (
        read_parquet(
            spark, StructType.fromJson(metadata["schema"]), log.folder(log.live[-1])
        ),
        metadata,
    )
