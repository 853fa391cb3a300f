"""Periodic program review reports for each department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import codes
from rollbook.functions import is_fall, round_half_even, to_numeric
from rollbook.operators import (
    count_where,
    dedupe_by_position,
    desc,
    drop_null_rows,
    filter_excluding,
    join_anti,
    join_inner,
    join_lookup,
    number_within_group,
)
from rollbook.plans import pin
from rollbook.sources import drive_files, read_table, sheet_records, workbook_rows
from rollbook.sources.workbooks import get_cell
from rollbook.storage import Outputs

PATH_PARTS = ("department", "kind", "level", "category")
TABLE_KEY = ["department", "sheet"]
EXTRACT_PATH = (
    r"\Areview/([^/]+)/(enrollment|degree recipients)/([^/]+)/([^/]+)\.xlsx\z"
)

# Extract columns that only duplicate information in the folder path.
DESCRIPTOR_HEADERS = ("Degree Level Desc", "Term Desc")


def parse_extract_paths(df: DataFrame) -> DataFrame:
    """Filter to rows whose `file_path` matches a review extract and add the path parts as columns."""
    path = F.col("file_path")
    parts = {
        name: F.regexp_extract(path, EXTRACT_PATH, n)
        for n, name in enumerate(PATH_PARTS, 1)
    }
    return df.filter(path.rlike(EXTRACT_PATH)).withColumns(parts)


def expected_categories() -> Column:
    """Return the extract categories expected for a folder's `kind` and `level`, in report order."""
    is_doctoral = (F.col("kind") == "degree recipients") & (F.col("level") == "phd")
    defaults = list(codes.REVIEW_CATEGORIES)
    return F.when(
        is_doctoral, F.lit([*defaults, *codes.DOCTORAL_CATEGORIES])
    ).otherwise(F.lit(defaults))


def expected_extracts(files: DataFrame) -> DataFrame:
    """Return one row per expected extract for each folder that contains at least one extract."""
    folders = parse_extract_paths(files).select(*PATH_PARTS[:-1]).distinct()
    return folders.withColumn("category", F.explode(expected_categories()))


def build_review_pack(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Combine the values of all expected extracts, with a blank row for each missing or unreadable one.

    `rows` contains the decoded first sheets of `files`.
    """
    cells = sheet_records(parse_extract_paths(rows), blank_header=None).dropna(
        subset="header"
    )
    is_number = F.col("cell_type") == "number"
    values = filter_excluding(cells, "header", DESCRIPTOR_HEADERS).select(
        *PATH_PARTS,
        "row_no",
        "header",
        F.when(is_number, round_half_even(to_numeric("content"))).alias("number_value"),
        F.when(~is_number, F.col("content")).alias("text_value"),
    )
    missing = join_anti(
        expected_extracts(files),
        parse_extract_paths(rows.filter(F.isnull("error"))),
        PATH_PARTS,
    )
    return _assign_report_positions(
        values.unionByName(missing, allowMissingColumns=True)
    )


def build_review_tables(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Build each folder's table rows, with a numeric or text value for each of the folder's `headers`.

    `rows` contains the decoded first sheets of `files`. A missing or unreadable extract gets a blank row.
    """
    readable = parse_extract_paths(rows.filter(F.isnull("error"))).select(
        *PATH_PARTS, "row_no", "cells"
    )
    missing = join_anti(expected_extracts(files), readable, PATH_PARTS)
    data_rows = _assign_report_positions(
        readable.filter("row_no > 1").unionByName(missing, allowMissingColumns=True)
    )
    header_rows = _assign_report_positions(readable.filter("row_no = 1")).select(
        *TABLE_KEY, "category_no", F.sort_array("cells").alias("top")
    )

    # A folder has at most nine extracts, so the collected lists stay small.
    sorted_header_rows = F.sort_array(F.collect_list(F.struct("category_no", "top")))[
        "top"
    ]
    headers = F.array_except(
        F.flatten(sorted_header_rows)["content"], F.lit(list(DESCRIPTOR_HEADERS))
    )
    layouts = header_rows.groupBy(*TABLE_KEY).agg(headers.alias("headers"))
    col_numbers = F.transform(
        "headers",
        lambda name: F.get(
            "top.col_no", F.array_position("top.content", name).cast("int") - 1
        ),
    )
    positions = join_inner(header_rows, layouts, TABLE_KEY).withColumn(
        "positions", col_numbers
    )
    with_positions = join_lookup(
        data_rows, positions, [*TABLE_KEY, "category_no"], "positions"
    )

    def extract_number(cell: Column) -> Column:
        return F.when(
            cell["cell_type"] == "number", round_half_even(to_numeric(cell["content"]))
        )

    def extract_text(cell: Column) -> Column:
        return F.when(cell["cell_type"] != "number", cell["content"])

    table_window = Window.partitionBy(*TABLE_KEY).orderBy("category_no", "row_no")
    return (
        join_lookup(with_positions, layouts, TABLE_KEY)
        .withColumn("headers", F.coalesce("headers", F.array()))
        .withColumn(
            "picked",
            F.transform(
                "headers", lambda _, index: get_cell(F.get("positions", index))
            ),
        )
        .select(
            *TABLE_KEY,
            F.row_number().over(table_window).alias("line_no"),
            "category",
            "headers",
            F.transform("picked", extract_number).alias("number_values"),
            F.transform("picked", extract_text).alias("text_values"),
        )
    )


def build_review_table_lines(tables: DataFrame) -> DataFrame:
    """Format the tables as sheets: a header row followed by each category's values."""

    def format_value(number: Column, text: Column) -> Column:
        return F.coalesce(text, F.call_function("format_number", number, F.lit("0.##")))

    cells = F.array_prepend(
        F.zip_with("number_values", "text_values", format_value), F.col("category")
    )
    header = tables.filter("line_no = 1").select(
        *TABLE_KEY, F.lit(0), F.array_prepend("headers", "Category")
    )
    return tables.select(*TABLE_KEY, "line_no", cells.alias("cells")).union(header)


def program_review_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Combine each department's category workbooks into one report, marking missing extracts.

    Pass `folder` to read the review folder directly instead of `export_files`. Writes one folder per
    department, sorted by sheet and category. A rerun overwrites the reports of the departments in
    the input and leaves the others unchanged.
    """
    files = drive_files(spark, data_dir, "review/", ".xlsx", folder)
    pack = pin(build_review_pack(files, pin(workbook_rows(files, sheet=1))))
    Outputs(spark, output_dir, "program_review_pack").sections(
        "reports",
        pack,
        partition_by="department",
        sections=parse_extract_paths(files).select("department"),
        order_by=["sheet", "category_no", "row_no", "header"],
    )
    return pack


def program_review_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Write each department's review as wide tables with a category column and one column per year.

    Pass `folder` to read the review folder directly instead of `export_files`. Writes one sheet per
    department, kind and level. A rerun overwrites only the sheets of the departments in the input.
    """
    files = drive_files(spark, data_dir, "review/", ".xlsx", folder)
    tables = pin(build_review_tables(files, pin(workbook_rows(files, sheet=1))))
    out = Outputs(spark, output_dir, "program_review_tables")
    out.binder(
        "tables",
        build_review_table_lines(tables),
        TABLE_KEY,
        "line_no",
        tables.select("department"),
    )
    return tables


def names_by_download_order(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Infer each extract's name, assuming the files in each folder were downloaded in report order.

    No files are renamed; `agrees` indicates whether the current name matches the inferred name.
    """
    files = parse_extract_paths(
        drive_files(spark, data_dir, "review/", ".xlsx", folder).drop("content")
    )
    ranked = number_within_group(
        files, PATH_PARTS[:-1], ["modified_at", "file_path"], "turn"
    )
    name = F.try_element_at(expected_categories(), F.col("turn").try_cast("int"))
    return ranked.select(
        "file_path",
        "turn",
        name.alias("name_by_turn"),
        name.eqNullSafe(F.col("category")).alias("agrees"),
    )


def program_review_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven review indicators for every major directly from fall enrollment."""
    group_cols = ["primary_major", "degree_level", "term_desc"]
    indicators = {
        "female": F.col("gender") == "F",
        "international": F.col("race") == codes.NON_RESIDENT,
        "minority": F.col("race").isin(*codes.MINORITY_RACES),
        "first_generation": F.col("first_generation") == "Y",
        "transfer": F.col("entry_status") == "Transfer",
        "low_income": F.col("low_income") == "Y",
    }
    fall_enrollment = read_table(spark, data_dir, "enrollment").filter(
        is_fall("term_desc")
    )
    rows = drop_null_rows(fall_enrollment, ["student_id", *group_cols]).select(
        *group_cols,
        "student_id",
        "row_id",
        *(condition.alias(name) for name, condition in indicators.items()),
    )
    students = dedupe_by_position(rows, ["student_id", *group_cols], desc("row_id"))
    counts = count_where(
        students, {name: F.col(name) for name in indicators}, group_cols
    )
    shares = {name: F.col(name) / F.col("n_rows") for name in indicators}
    return counts.withColumns(shares).withColumnRenamed("n_rows", "headcount")


def _assign_report_positions(df: DataFrame) -> DataFrame:
    """Assign each row its `sheet` and `category_no` in the report, dropping unexpected categories."""
    category_no = F.array_position(expected_categories(), F.col("category")).cast("int")
    return df.select(
        "department",
        F.concat_ws("_", "kind", "level").alias("sheet"),
        category_no.alias("category_no"),
        *df.columns[len(PATH_PARTS) - 1 :],
    ).filter("category_no > 0")
