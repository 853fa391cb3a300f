"""Reports built from saved pages of the state agency's portal.

Each campus has an index that links to a detail page per error code, and each detail page embeds
the page with that error's table. Links are resolved by joining on the URL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.codes import STATE_ID_HEADER
from rollbook.functions import null_if_empty, url_parameter
from rollbook.operators import (
    join_anti,
    join_crosswalk,
    join_inner,
    join_lookup,
    lookup_first,
    mark_membership,
    shortest_depths,
    stack_tables,
)
from rollbook.plans import pin, run_together
from rollbook.reports.catalog_sheets import (
    LINE_ORDER,
    align_cells_to_headers,
    read_catalog,
    overflow_cells,
    build_worksheet_lines,
)
from rollbook.reports.error_rows import SHEET_KEY
from rollbook.sources import (
    extract_embedded_source,
    extract_html_table,
    extract_links,
    lookup_list,
    page_addresses,
    read_table,
    roster_list,
)
from rollbook.storage import Outputs

# URL substrings that identify index, detail and table pages.
INDEX_PAGE = "Viewerrorsummary"
DETAIL_LINK = "viewError"
DETAIL_PAGE = "viewError.asp"
TABLE_PAGE = "ErrorsList.asp"

CATALOG_COLUMNS = (
    "index_url",
    "error_code",
    "row_no",
    "cell_texts",
    "state_id",
    "student_id",
    "description",
)


def standard_header(header: Column) -> Column:
    """Normalize the case of the state id header, leaving other headers unchanged."""
    return F.when(
        F.lower(header) == STATE_ID_HEADER.lower(), STATE_ID_HEADER
    ).otherwise(header)


def extract_error_links(pages: DataFrame, as_written: bool = False) -> DataFrame:
    """Extract the links from index pages to detail pages, with their `error_code`."""
    links = extract_links(
        pages.filter(F.col("url").contains(INDEX_PAGE)), DETAIL_LINK, as_written
    )
    return links.withColumnRenamed("url", "index_url").withColumn(
        "error_code", url_parameter("link_url", "Err")
    )


def extract_table_sources(pages: DataFrame) -> DataFrame:
    """Extract each page's embedded `table_url` and the `error_code` in that URL."""
    sources = extract_embedded_source(pages, TABLE_PAGE, "Errcode")
    return sources.selectExpr("url", "code AS error_code", "source_url AS table_url")


def resolve_error_links(
    links: DataFrame, sources: DataFrame, error_codes: DataFrame
) -> DataFrame:
    """Join each distinct link to its `extract_table_sources` row and its error code's description and link."""
    sources = sources.withColumnRenamed("url", "link_url").withColumn(
        "saved", F.lit(True)
    )
    resolved_links = join_lookup(
        links.select("index_url", "link_url").distinct(), sources, "link_url"
    )
    codes = error_codes.selectExpr(
        "entry_id", "code", "label AS description", "detail AS link"
    )
    return lookup_first(
        resolved_links,
        codes,
        ("error_code", "code"),
        ["description", "link"],
        "entry_id",
    )


def build_catalog_rows(
    resolved_links: DataFrame, tables: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the table rows for each index page, mapping state ids to student ids with the crosswalk."""
    table_links = (
        resolved_links.drop("link_url", "saved").dropna(subset="table_url").distinct()
    )
    state_id_pos = F.array_position(
        F.transform("headers", standard_header), STATE_ID_HEADER
    )
    rows = tables.dropna(subset="row_no").withColumnRenamed("url", "table_url")
    rows = rows.withColumn(
        "state_id", null_if_empty(F.get("cell_texts", (state_id_pos - 1).cast("int")))
    )
    id_lookup = crosswalk.select("detail", "student_id")
    # Force a sort-merge join: Spark estimates the rows' size from the compressed pages and would broadcast them.
    rows = join_inner(rows.hint("merge"), table_links, "table_url")
    return join_crosswalk(rows, id_lookup, "state_id", "detail", match_nulls=False)


def dead_links(resolved_links: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the links that do not resolve to a table, with the reason for each."""
    reason = (
        F.when(F.isnull("saved"), "the detail page was not saved")
        .when(F.isnull("table_url"), "the detail page embeds no table")
        .otherwise("the table page was not saved or has no table")
    )
    unmatched = join_anti(resolved_links, tables, "table_url", "url")
    return unmatched.select(
        "index_url", "link_url", "table_url", reason.alias("reason")
    )


def build_catalog_sheet_lines(catalog: DataFrame, version: int) -> DataFrame:
    """Build the sheet lines for each error code: description, link, then one block per table layout.

    Cells with no matching header are placed after the added columns.
    """

    def build_line(part: int, *cell_arrays: Column) -> list[Column]:
        return [
            F.col("error_code"),
            F.lit(part).alias("part"),
            F.concat(*cell_arrays).alias("cells"),
        ]

    def build_banner(label: str, col_name: str) -> Column:
        return F.array(F.concat_ws(" ", F.lit(label), col_name))

    codes = catalog.select("error_code", "description", "link").distinct()
    layouts = catalog.select("error_code", "headers").distinct()
    added_headers = F.lit(["Index page", "Student ID", f"Comments V{version}"])
    added_cells = F.array("index_url", F.col("student_id").cast("string"), F.lit(None))
    data_line = build_line(3, align_cells_to_headers(), added_cells, overflow_cells())
    parts = {
        "description": codes.select(
            *build_line(0, build_banner("Description:", "description"))
        ),
        "link": codes.select(*build_line(1, build_banner("Link:", "link"))),
        "headers": layouts.select(
            *build_line(2, F.col("headers"), added_headers), "headers"
        ),
        "rows": catalog.select(*data_line, "headers", "index_url", "row_no"),
    }
    return stack_tables(parts, tag_col=None)


def portal_error_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the error links from the saved index pages as absolute URLs."""
    return extract_error_links(read_table(spark, data_dir, "portal_pages"))


def portal_table_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the table page embedded in each detail page and flag whether it was saved."""
    pages = read_table(spark, data_dir, "portal_pages")
    sources = extract_table_sources(pages.filter(F.col("url").contains(DETAIL_PAGE)))
    return mark_membership(
        sources, pages.selectExpr("url AS table_url"), "table_url", "table_saved"
    )


def portal_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the first table of every saved page into one row per cell."""
    rows = extract_html_table(read_table(spark, data_dir, "portal_pages"))
    cells = rows.select(
        "url", "row_no", "cell_texts", F.posexplode("headers").alias("place", "header")
    )
    return cells.select(
        "url",
        "row_no",
        (F.col("place") + 1).alias("col_no"),
        null_if_empty(standard_header(F.col("header"))).alias("header"),
        null_if_empty(F.get("cell_texts", F.col("place"))).alias("content"),
    )


def portal_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a download by reporting each page's link depth from an index page and whether it was saved."""
    pages = page_addresses(read_table(spark, data_dir, "portal_pages"), TABLE_PAGE)
    nodes = pages.toDF("node", "targets").withColumn(
        "is_start", F.col("node").contains(INDEX_PAGE)
    )
    return shortest_depths(nodes).toDF("url", "depth", "saved")


def error_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: int = 1,
) -> DataFrame:
    """Build the error workbook from saved pages, enriched with student ids and descriptions.

    An index page that links to an unknown code is rejected until the code list is updated.
    Writes one sheet per error code with an empty comments column for this `version`, the unknown
    codes of each rejected index page, and the dead links.
    """
    out = Outputs(spark, output_dir, "error_catalog")
    sort_keys = [F.isnotnull("headers"), "headers", "part", "index_url", "row_no"]

    def write_catalog(catalog: DataFrame) -> None:
        out.sheets(
            "errors",
            build_catalog_sheet_lines(catalog, version),
            "error_code",
            sort_keys,
        )

    return _export_catalog(out, data_dir, write_catalog).select(*CATALOG_COLUMNS)


def portal_error_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: int = 2,
) -> DataFrame:
    """Write the error catalog per report for staff to comment on, and read it back as error rows.

    Each index page is a report, and a rerun overwrites that report's sheets. The `catalog` output folder
    can be passed to `error_change_log` as either version. Also writes the unknown codes and dead links.
    """
    out = Outputs(spark, output_dir, "portal_error_rows")
    rename_map = {"index_url": "report", "error_code": "sheet"}
    index_pages = read_table(spark, data_dir, "portal_pages").filter(
        F.col("url").contains(INDEX_PAGE)
    )
    reports = index_pages.selectExpr("url AS report")

    def write_catalog(catalog: DataFrame) -> None:
        rows = catalog.withColumnsRenamed(rename_map).withColumn(
            "headers", F.transform("headers", standard_header)
        )
        out.binder(
            "catalog",
            build_worksheet_lines(rows, version),
            SHEET_KEY,
            LINE_ORDER,
            reports,
        )

    _export_catalog(out, data_dir, write_catalog)
    return read_catalog(spark, out.path("catalog"), reports)


def _export_catalog(
    out: Outputs, data_dir: str, write_catalog: Callable[[DataFrame], None]
) -> DataFrame:
    pages = read_table(out.spark, data_dir, "portal_pages")
    codes = lookup_list(read_table(out.spark, data_dir, "lookups"), "error_code")
    crosswalk = roster_list(read_table(out.spark, data_dir, "rosters"), "crosswalk")
    links, sources = run_together(
        out.spark,
        lambda: pin(extract_error_links(pages, as_written=True)),
        lambda: pin(
            extract_table_sources(pages.filter(F.col("url").contains(DETAIL_LINK)))
        ),
    )
    unknown_code_links = join_anti(
        links, codes, "error_code", "code", match_nulls=False
    )
    resolved_links = pin(
        resolve_error_links(
            join_anti(links, unknown_code_links, "index_url"), sources, codes
        )
    )
    tables = pin(
        extract_html_table(
            pages, keep_empty=True, urls=resolved_links.select("table_url")
        )
    )
    catalog = pin(build_catalog_rows(resolved_links, tables, crosswalk))
    out.together(
        lambda: write_catalog(catalog),
        lambda: out.csv(
            "unknown_codes",
            unknown_code_links.select("index_url", "error_code").distinct(),
        ),
        lambda: out.csv("dead_links", dead_links(resolved_links, tables)),
    )
    return catalog
