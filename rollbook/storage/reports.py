"""Reports stored as versioned Parquet tables with partition-level overwrite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.names import Names, column, columns
from rollbook.operators.equijoin import equijoin
from rollbook.operators.sort_keys import Order
from rollbook.storage.editions import TableVersion, EditionLog, read_parquet
from rollbook.storage.layout import (
    prepare_partitioned_write,
    partition_dir_key,
    encode_partition_value,
)


def write_report(
    df: DataFrame, path: str, partition_by: Names = (), order_by: Order = ()
) -> None:
    """Write a report partitioned by `partition_by`, replacing any previous version."""
    log = EditionLog(df.sparkSession, path)
    log.commit([_write_version(log, df, partition_by, order_by)])


def replace_sections(
    df: DataFrame,
    path: str,
    partition_by: Names,
    overwrite_keys_df: DataFrame | None = None,
    order_by: Order = (),
) -> None:
    """Overwrite selected partitions of a report with `df` without rewriting the other partitions' files.

    Every `partition_by` value present in `df` is overwritten. `overwrite_keys_df` can list additional
    keys, whose rows are deleted. When it is given, its columns define the overwrite key instead, so
    one partition directory may contain several keys.
    """
    log = EditionLog(df.sparkSession, path)
    version = _write_version(log, df, partition_by, order_by)
    if log.live:
        key_cols = columns(
            partition_by if overwrite_keys_df is None else overwrite_keys_df.columns
        )
        replaced_keys_df = _rows(log, version).select(*key_cols)
        if overwrite_keys_df is not None:
            replaced_keys_df = replaced_keys_df.union(overwrite_keys_df)
        replaced_keys_df.distinct().write.parquet(_replaced_keys_path(log, version))
        version.notes["replaces"] = replaced_keys_df.schema.jsonValue()
    live_versions = [*log.live, version]
    # Drop fully superseded versions so that reads stay cheap however often a job is rerun.
    while len(live_versions) > 1 and _is_fully_replaced(
        log, live_versions[0], live_versions[1:]
    ):
        del live_versions[0]
    log.commit(live_versions)


def read_report(
    spark: SparkSession, path: str, filters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Read the current report, applying any equality `filters` with partition pruning."""
    log = EditionLog(spark, path)
    if not log.live:
        raise FileNotFoundError(f"no report has been written to {path}")
    report_df = _rows(log, log.live[0], filters)
    for version in log.live[1:]:
        new_df = _rows(log, version, filters)
        report_df = _drop_replaced_rows(report_df, log, version).unionByName(
            new_df, allowMissingColumns=True
        )
    return report_df


def _is_fully_replaced(
    log: EditionLog, version: TableVersion, later_versions: Sequence[TableVersion]
) -> bool:
    df = _rows(log, version)
    for later_version in later_versions:
        df = _drop_replaced_rows(df, log, later_version)
    return df.isEmpty()


def _drop_replaced_rows(
    df: DataFrame, log: EditionLog, version: TableVersion
) -> DataFrame:
    key_schema = StructType.fromJson(version.notes["replaces"])
    replaced_keys_df = read_parquet(
        log.spark, key_schema, _replaced_keys_path(log, version)
    )
    return equijoin(df, replaced_keys_df, key_schema.names, how="left_anti")


def _write_version(
    log: EditionLog, df: DataFrame, partition_by: Names, order_by: Order
) -> TableVersion:
    prepared_df, partition_cols = prepare_partitioned_write(df, partition_by, order_by)
    version = log.draft(schema=prepared_df.schema.jsonValue(), folders=partition_cols)
    prepared_df.write.partitionBy(*partition_cols).parquet(log.folder(version))
    return version


def _rows(
    log: EditionLog, version: TableVersion, filters: Mapping[str, Any] | None = None
) -> DataFrame:
    df = read_parquet(
        log.spark, StructType.fromJson(version.notes["schema"]), log.folder(version)
    )
    partition_cols = version.notes["folders"]
    for name, value in (filters or {}).items():
        df = df.filter(
            (column(name) if name in df.columns else F.lit(None)).eqNullSafe(value)
        )
        if partition_dir_key(name) in partition_cols:
            partition_value = encode_partition_value(
                F.lit(value), df.schema[name].dataType
            )
            df = df.filter(F.col(partition_dir_key(name)).eqNullSafe(partition_value))
    return df.drop(*partition_cols)


def _replaced_keys_path(log: EditionLog, version: TableVersion) -> str:
    return f"{log.folder(version)}-replaces"
