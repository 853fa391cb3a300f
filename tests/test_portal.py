"""Tests for jobs on saved portal pages against Python reference logic. The edge-case pages are synthetic."""

from collections import defaultdict

import pytest

from rollbook.recipes import cleaning, filing
from rollbook.reports import portal
from rollbook.storage import Outputs
from tests.builders import NOON, write_tables
from tests.by_hand import (
    Page,
    delivered,
    read_exported_csv,
    get_query_param,
    read_saved_pages,
    sheet_rows,
)
from tests.comparing import assert_rows_equal, read_table_rows

SITE = "https://portal.example/odd/"
LINKS = "".join(
    f'<a href="viewError.asp?Err=E1&amp;n={n}">' for n in (1, 1, 2, 3, 4, 5)
)
EDGE_CASE_PAGES = {
    "Viewerrorsummary.asp": LINKS,
    "Viewerrorsummary.asp?refused": f'{LINKS}<a href="viewError.asp?Err=E9"><a href="viewError.asp">',
    "viewError.asp?Err=E1&n=1": '<iframe src="./ErrorsList.asp?Errcode=E1">',
    "viewError.asp?Err=E1&n=2": "<script src='/odd/ErrorsList.asp?Errcode=E1'></script>",
    "viewError.asp?Err=E1&n=3": "<p>Your session has ended.",
    "viewError.asp?Err=E1&n=4": '<iframe src="ErrorsList.asp?Errcode=">',
    "ErrorsList.asp?Errcode=E1": (
        "<table><tr><th><th>SocSec1<tr><td>a,b<td> 01 <td>x<tr><td>c<tr><td><td></table>"
    ),
    "unlinked.asp": '<a href="never.asp">',
}


@pytest.fixture(scope="module")
def tables(rough, tmp_path_factory):
    page_rows = [
        {"url": SITE + name, "fetched_at": NOON, "html": html}
        for name, html in EDGE_CASE_PAGES.items()
    ]
    lookup_row = {
        "entry_id": -1,
        "list_name": "error_code",
        "code": "E1",
        "label": "Odd",
        "detail": "rules/1",
    }
    crosswalk_rows = [
        {
            "row_id": -n,
            "list_name": "crosswalk",
            "file_name": "",
            "student_id": n,
            "detail": "01",
        }
        for n in (1, 2)
    ]
    return write_tables(
        rough,
        tmp_path_factory.mktemp("tables"),
        portal_pages=read_table_rows(rough, "portal_pages") + page_rows,
        lookups=[*read_table_rows(rough, "lookups"), lookup_row],
        rosters=read_table_rows(rough, "rosters") + crosswalk_rows,
    )


@pytest.fixture(scope="module")
def pages(tables):
    return read_saved_pages(tables)


def reference_error_links(pages):
    index_pages = [page for url, page in pages.items() if "Viewerrorsummary" in url]
    return {
        page.url: [link for link in page.links if "viewError" in link]
        for page in index_pages
    }


def table_url(page):
    return next((source for source in page.sources if "ErrorsList.asp" in source), None)


def test_error_links(spark, tables, pages):
    expected = [
        (url, n, link, get_query_param(link, "Err"))
        for url, links in reference_error_links(pages).items()
        for n, link in enumerate(links, 1)
    ]
    assert_rows_equal(portal.portal_error_links(spark, tables), expected)


def test_table_sources(spark, tables, pages):
    table_urls = {
        url: table_url(page) for url, page in pages.items() if "viewError.asp" in url
    }
    expected = [
        (url, get_query_param(source, "Errcode"), source, source in pages)
        for url, source in table_urls.items()
    ]
    assert_rows_equal(portal.portal_table_sources(spark, tables), expected)


def test_table_cells(spark, tables, pages):
    expected = []
    for url, page in pages.items():
        for row_no, row in enumerate(page.table[1:], 1):
            for n, header in enumerate(page.table[0]):
                header = "SOCSEC1" if header.upper() == "SOCSEC1" else header
                expected.append(
                    (
                        url,
                        row_no,
                        n + 1,
                        header or None,
                        "".join(row[n : n + 1]) or None,
                    )
                )
    assert_rows_equal(portal.portal_table_cells(spark, tables), expected)


def test_link_depth(spark, tables, pages):
    queue = list(reference_error_links(pages))
    depths = dict.fromkeys(queue, 0)
    for page in filter(None, map(pages.get, queue)):
        for target in page.links + [
            source for source in page.sources if "ErrorsList.asp" in source
        ]:
            if target not in depths:
                depths[target] = depths[page.url] + 1
                queue.append(target)
    expected = [(url, depths.get(url), url in pages) for url in {*pages, *depths}]
    assert_rows_equal(portal.portal_link_depth(spark, tables), expected)


def test_error_catalog(spark, tables, pages, tmp_path):
    lookup_rows = sorted(
        read_table_rows(tables, "lookups"), key=lambda row: -row["entry_id"]
    )
    descriptions = {
        row["code"]: row["label"]
        for row in lookup_rows
        if row["list_name"] == "error_code" and row["code"]
    }
    crosswalk = defaultdict(list)
    for row in read_table_rows(tables, "rosters"):
        if row["list_name"] == "crosswalk" and row["detail"]:
            crosswalk[row["detail"]].append(row["student_id"])
    expected = []
    for index_url, links in reference_error_links(pages).items():
        if all(get_query_param(link, "Err") in descriptions for link in links):
            for source in {
                table_url(pages[link]) for link in links if link in pages
            } & pages.keys():
                code = get_query_param(source, "Errcode")
                table = pages[source].table
                for row_no, row in enumerate(table[1:], 1):
                    state_id = (
                        dict(zip(map(str.upper, table[0]), row)).get("SOCSEC1") or None
                    )
                    for student_id in crosswalk.get(state_id, [None]):
                        expected.append(
                            (
                                index_url,
                                code,
                                row_no,
                                row,
                                state_id,
                                student_id,
                                descriptions.get(code),
                            )
                        )
    assert_rows_equal(
        portal.error_catalog(spark, tables, str(tmp_path), version=3), expected
    )

    out, index_url = Outputs(spark, str(tmp_path), ""), f"{SITE}Viewerrorsummary.asp"
    sheet = sheet_rows(delivered(out, "errors") / "by_error_code=E1")
    headers = ["", "SocSec1", "Index page", "Student ID", "Comments V3"]
    assert sheet[:3] == [["Description: Odd"], ["Link: rules/1"], headers]
    assert sorted(sheet[3:5]) == [
        ["a,b", "01", index_url, student_id, "", "x"] for student_id in "12"
    ]
    unknown_codes = [
        row["error_code"]
        for row in read_exported_csv(out, "unknown_codes")
        if SITE in row["index_url"]
    ]
    assert sorted(unknown_codes) == ["", "E9"]
    dead_link_reasons = {
        row["link_url"][-1]: row["reason"]
        for row in read_exported_csv(out, "dead_links")
        if SITE in row["index_url"]
    }
    assert (
        dead_link_reasons.keys() == set("345")
        and len(set(dead_link_reasons.values())) == 3
    )


def test_page_recipes(spark, tables, pages):
    help_links = {
        url: [link for link in page.links if "help.asp" in link]
        for url, page in pages.items()
    }
    expected_links = [
        (url, *link)
        for url, links in help_links.items()
        for link in enumerate(links, 1)
    ]
    assert_rows_equal(filing.portal_help_links(spark, tables), expected_links)
    expected_years = [
        (url, table_url(page), get_query_param(table_url(page), "repyear"))
        for url, page in pages.items()
    ]
    assert_rows_equal(filing.embedded_report_years(spark, tables), expected_years)
    expected_rows = [
        (url, page.table[0], *row)
        for url, page in pages.items()
        for row in enumerate(page.table[1:], 1)
    ]
    assert_rows_equal(filing.portal_table_rows(spark, tables), expected_rows)
    fetched_pages = [
        Page(row["url"], row["html"]) for row in read_table_rows(tables, "portal_pages")
    ]
    assert_rows_equal(
        cleaning.portal_embedded_files(spark, tables),
        zip({s for page in fetched_pages for s in page.sources}),
    )
