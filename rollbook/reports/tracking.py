"""Reports on the CSV return files from the national enrollment tracking service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import holds, path_stem
from rollbook.operators import count_where, distinct_rows, join_inner
from rollbook.plans import pin
from rollbook.sources import csv_records, drive_files, named_fields, read_table
from rollbook.sources.delimited import is_well_formed, rejected_records
from rollbook.storage import Outputs

# Maps return file headers to column names.
RETURN_FIELDS = {
    "Requester Return Field": "requester_field",
    "Found": "found",
    "College Code": "college_code",
    "College Name": "college_name",
    "Begin Date": "begin_date",
}


def _read_return_records(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Read all return file records as strings, adding the known fields and a `well_formed` flag."""
    records = csv_records(drive_files(spark, data_dir, "tracking/", ".csv", folder))
    return records.select(
        "*", is_well_formed().alias("well_formed"), *named_fields(RETURN_FIELDS)
    )


def count_applicants_by_destination(
    records: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count the distinct applicants found at each college, split by whether they had an offer."""
    requester = F.col("requester_field")
    student_id = F.when(requester.rlike(r"\A[0-9]+\z"), requester.try_cast("long"))
    enrollments = records.filter(F.col("found") == "Y").select(
        "college_code", student_id.alias("student_id")
    )
    offers = applications.groupBy("student_id").agg(
        F.bool_or(holds(F.col("offer_flag") == 1)).alias("has_offer")
    )
    students = join_inner(enrollments.distinct().dropna(), offers, "student_id")
    conditions = {"offered": F.col("has_offer"), "not_offered": ~F.col("has_offer")}
    return count_where(students, conditions, "college_code").drop("n_rows")


def csv_folder_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Union the tracking files by column name, tagging each record with its file and record number.

    Writes the record count for each file.
    """
    records = _read_return_records(spark, data_dir, folder)
    counts = records.groupBy("file_path", "error").agg(
        F.count("record_no").alias("n_records")
    )
    Outputs(spark, output_dir, "csv_folder_stack").csv("file_counts", counts)
    return records.filter(F.isnotnull("record_no")).select(
        "file_path",
        "record_no",
        path_stem("file_path").alias("file_stem"),
        "well_formed",
        "requester_field",
        "college_name",
        "begin_date",
    )


def tracking_file_unduplication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Union the tracking files and deduplicate their records, keeping all fields as strings.

    Writes the result as CSV and quarantines malformed records and unreadable files.
    """
    records = pin(_read_return_records(spark, data_dir, folder))
    deduplicated = distinct_rows(
        records.filter("well_formed").select(*RETURN_FIELDS.values()), "copies"
    )
    rejected = rejected_records(records)
    out = Outputs(spark, output_dir, "tracking_file_unduplication")
    out.together(
        lambda: out.csv("unduplicated", deduplicated),
        lambda: out.table("quarantine", rejected),
    )
    return deduplicated


def applicant_destinations(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count offered and denied applicants by the college where they enrolled."""
    records = _read_return_records(spark, data_dir, folder)
    return count_applicants_by_destination(
        records, read_table(spark, data_dir, "applications")
    )
