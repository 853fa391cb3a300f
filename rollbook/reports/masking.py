"""De-identify records for release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rollbook.functions import exact_cast, to_numeric
from rollbook.operators import (
    assign_pseudonyms,
    count_by_rules,
    join_anti,
    join_inner,
    join_streamed_lookup,
    lookup_first,
)
from rollbook.plans import cached
from rollbook.sources import (
    drive_files,
    read_table,
    roster_list,
    unreadable_files,
    workbook_rows,
)
from rollbook.sources.workbooks import get_cell
from rollbook.storage import MergeTable, Outputs

# Salary sheet layout: the (name, value) column pairs, the header row number, and the column in the
# header row that holds the number of the last data row.
SALARY_BLOCKS = (("C", "D"), ("F", "G"), ("I", "J"), ("L", "M"), ("O", "P"))
SALARY_HEADER_ROW = 6
LAST_ROW_COLUMN = "E"

IDENTIFYING_COLUMNS = ("student_id", "primary_name", "email")
# Attributes that remain in a released degree record and could help re-identify the student.
QUASI_IDENTIFIERS = ("major", "degree_level", "gender", "race", "residency")


class Crosswalk:
    """A persisted, append-only mapping of student ids to pseudonyms. Assigned pseudonyms never change."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "student_id long, batch_no int, name_masked string"
        self._table = MergeTable(spark, path, schema, combine=lambda df: df)

    def read(self) -> DataFrame:
        """Return each student's pseudonym and the batch in which it was assigned."""
        return self._table.read()

    def extend(self, batch: DataFrame, batch_no: int) -> None:
        """Assign pseudonyms to the new students in this batch, continuing the existing sequence."""
        existing = self.read()
        start = existing.count() + 1
        new_students = join_anti(
            batch.select("student_id").distinct(), existing, "student_id"
        )
        pseudonyms = assign_pseudonyms(
            new_students, "student_id", start=start, restricted=self._table.path
        )
        if not pseudonyms.isEmpty():
            self._table.merge(
                pseudonyms.withColumn("batch_no", F.lit(batch_no)), batch_id=start
            )

    def mask(self, df: DataFrame) -> DataFrame:
        """Add each student's pseudonym and drop the id, name and email columns."""
        return join_streamed_lookup(df, self.read(), "student_id", "name_masked").drop(
            *IDENTIFYING_COLUMNS
        )


def detect_salary_layouts(rows: DataFrame) -> DataFrame:
    """Return the block `measures` and the `last_row` of each valid workbook."""
    last_row_cell = get_cell(LAST_ROW_COLUMN)
    last_row = F.when(
        last_row_cell["cell_type"] == "number", last_row_cell["content"]
    ).alias("last_row")
    measures = F.array(
        *(get_cell(value_col)["content"] for _, value_col in SALARY_BLOCKS)
    ).alias("measures")
    headers = rows.filter(F.col("row_no") == SALARY_HEADER_ROW).select(
        "file_path", measures, last_row
    )
    return headers.withColumn("last_row", exact_cast("last_row", LongType())).dropna(
        subset="last_row"
    )


def extract_salary_entries(rows: DataFrame) -> DataFrame:
    """Return one row per workbook, block and named person, with the block's `measure` and the `salary`."""
    data_rows = join_inner(
        rows.filter(F.col("row_no") > SALARY_HEADER_ROW),
        detect_salary_layouts(rows),
        "file_path",
    )
    blocks = [
        F.struct(
            F.lit(block_no).alias("block_no"),
            get_cell(name_col)["content"].alias("name"),
            get_cell(value_col).alias("value"),
        )
        for block_no, (name_col, value_col) in enumerate(SALARY_BLOCKS, 1)
    ]
    salary = F.when(
        F.col("value.cell_type") == "number", to_numeric(F.col("value.content"))
    )
    return (
        data_rows.filter(F.col("row_no") <= F.col("last_row"))
        .select("file_path", "row_no", "measures", F.inline(F.array(*blocks)))
        .dropna(subset="name")
        .withColumns(
            {"measure": F.element_at("measures", F.col("block_no")), "salary": salary}
        )
        .drop("measures", "value")
    )


def rank_and_pseudonymize(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rank each block by descending salary and replace names with aliases."""
    lookup = aliases.select(
        "row_id", "person_name", F.col("detail").alias("masked_name")
    )
    masked = lookup_first(
        entries,
        lookup,
        ("name", "person_name"),
        "masked_name",
        "row_id",
        ignore_case=True,
    )
    # A block is part of one sheet, which holds at most 2**20 rows, so a plain window is safe. Unlike
    # `sort_within_blocks`, it also avoids checkpointing real names to the shared folder.
    window = Window.partitionBy("file_path", "block_no")
    rank = F.row_number().over(
        window.orderBy(F.desc_nulls_last("salary"), F.lower("name"), "row_no")
    )
    return masked.select(
        "file_path",
        "block_no",
        rank.alias("rank_no"),
        "measure",
        "masked_name",
        "salary",
    )


def masked_salary_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Replace faculty names in the salary workbooks with aliases and rank each pay measure.

    Writes the ranking and a list of rejected workbooks.
    """
    aliases = roster_list(read_table(spark, data_dir, "rosters"), "aliases")
    files = drive_files(spark, data_dir, "salaries/", ".xlsx", folder)
    out = Outputs(spark, output_dir, "masked_salary_ranking")
    with cached(workbook_rows(files, sheet=1)) as rows:
        out.table(
            "ranking", rank_and_pseudonymize(extract_salary_entries(rows), aliases)
        )
        rejected = join_anti(
            rows.select("file_path", "error").distinct(),
            detect_salary_layouts(rows),
            "file_path",
        )
        reason = f"no whole number in {LAST_ROW_COLUMN}{SALARY_HEADER_ROW}"
        out.csv("refused_workbooks", unreadable_files(rejected.fillna(reason, "error")))
    return out.read("ranking")


def release_crowd_sizes(
    spark: SparkSession, data_dir: str, *, smallest_crowd: int = 5
) -> DataFrame:
    """Check k-anonymity before release by counting the enrolled students who match each degree record.

    A null quasi-identifier matches any value, so each record is a population rule rather than a join key.
    A record is `at_risk` if fewer than `smallest_crowd` students have ever matched it.
    """
    students = read_table(spark, data_dir, "enrollment").withColumnRenamed(
        "primary_major", "major"
    )
    allowed_values = (
        F.when(F.isnotnull(name), F.array(name)).alias(name)
        for name in QUASI_IDENTIFIERS
    )
    rules = read_table(spark, data_dir, "completions").select("row_id", *allowed_values)
    match_counts = count_by_rules(students, rules, "student_id", out="n_students")
    return match_counts.select(
        "row_id", "n_students", (F.col("n_students") < smallest_crowd).alias("at_risk")
    )


def stable_pseudonyms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Maintain stable pseudonyms across batches and write pseudonymized enrollment for release.

    The loads before `cutoff` form the first batch and the rest form the second. The crosswalk is
    stored separately from the release so that the two can have different access permissions.
    """
    enrollment = read_table(spark, data_dir, "enrollment")
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    out = Outputs(spark, output_dir, "stable_pseudonyms")
    crosswalk = Crosswalk(spark, out.path("restricted/crosswalk"))
    crosswalk.extend(enrollment.filter(is_before_cutoff), 1)
    crosswalk.extend(enrollment.filter(~is_before_cutoff), 2)
    out.table("release/enrollment", crosswalk.mask(enrollment))
    return crosswalk.read()
