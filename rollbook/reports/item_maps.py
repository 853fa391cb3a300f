"""Maintain the mapping that defines which billing item types count as tuition and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import flag, is_filled, is_none_of
from rollbook.operators import (
    dedupe_by_position,
    flag_variants,
    stack_tables,
    trim_strings,
)
from rollbook.plans import pin
from rollbook.sources import read_table
from rollbook.storage import Outputs, read_delimited

MAP_COLUMNS = ["item_type", "description", "keyword_2", "include_tuition"]
UNDECIDED = "???"

# Statuses that the bursar's office uses to sort rows for review.
EXISTING = "Existing Item Type"
NEW = "New Item Type"
EXPANDED = "Expanded - Keyword 2"
UPDATED = "Updated Include: Tuition & Fees (previously blank)"

EXPORT_FORMATS = {
    "csv": {"sep": ",", "header": True},
    "tsv": {"sep": "\t", "header": False},
}


def merge_item_maps(item_maps: DataFrame) -> DataFrame:
    """Merge the `existing` and `incoming` item maps and assign each row a `status`.

    Deduplication prefers existing rows to incoming ones. Rows that differ from an earlier row only in
    `keyword_2` are flagged as expanded; those that differ only in `include_tuition`, as updated.
    """
    is_incoming = F.col("origin") == "incoming"
    is_valid = (F.col("origin") == "existing") | (
        is_incoming & is_none_of("include_tuition", [UNDECIDED])
    )
    sort_key = F.struct(is_incoming.alias("is_incoming"), "row_id").alias("place")
    valid_rows = trim_strings(item_maps.filter(is_valid).select(*MAP_COLUMNS, sort_key))
    deduped = pin(dedupe_by_position(valid_rows, MAP_COLUMNS, "place"))
    labelled = deduped.withColumn(
        "status", flag(F.col("place.is_incoming"), NEW, EXISTING)
    )
    labelled = pin(flag_variants(labelled, ["keyword_2"], [], "place", EXPANDED))
    blanks_first_order = is_filled("include_tuition")
    labelled = flag_variants(
        labelled, ["include_tuition"], blanks_first_order, "place", UPDATED
    )
    return labelled.select("place.row_id", *MAP_COLUMNS, "status")


def item_mapping_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the incoming item map into the existing one and flag new or changed rows.

    Writes the combined map, ordered by item type.
    """
    out = Outputs(spark, output_dir, "item_mapping_review")
    combined = merge_item_maps(read_table(spark, data_dir, "item_maps"))
    out.table("combined_map", combined, order_by=["item_type", "row_id"])
    return out.read("combined_map")


def delimited_export_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "item_maps",
) -> DataFrame:
    """Export a table as CSV and TSV, then read both back and return their union."""
    df = read_table(spark, data_dir, table)
    out = Outputs(spark, output_dir, "delimited_export_round_trip")
    reloaded_by_format = {
        name: read_delimited(spark, out.csv(name, df, **dialect), df.schema, **dialect)
        for name, dialect in EXPORT_FORMATS.items()
    }
    return stack_tables(reloaded_by_format, "file_format")
