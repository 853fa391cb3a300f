"""Extract data from saved web pages, stored as a table of `url`, `fetched_at` and `html`.

Only the latest fetch of each URL is used. Links are extracted before deduplication to avoid shuffling
the HTML by URL. Tables are more expensive to parse, so the latest fetch is selected first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import absolute_url, url_parameter
from rollbook.functions.markup import (
    extract_attribute_values,
    cell_texts,
    extract_table_rows,
    extract_tags_with_attributes,
)
from rollbook.functions.names import once
from rollbook.operators import dedupe_by_position, desc
from rollbook.plans import measured, pin, spread


def page_addresses(pages: DataFrame, source_marker: str) -> DataFrame:
    """Return `addresses` per page: the absolute URLs of its links and of sources containing `source_marker`."""
    raw_urls = once(
        extract_tags_with_attributes("html"),
        lambda t: F.concat(_extract_links(t), _extract_sources(t, source_marker)),
    )
    resolved = F.transform(
        F.array_distinct(raw_urls), lambda link: absolute_url("url", link)
    )
    return _keep_latest_fetch(pages, resolved.alias("addresses"))


def extract_links(
    pages: DataFrame, contains: str = "", match_raw_href: bool = False
) -> DataFrame:
    """Return one row per link to another page: `url`, 1-based `link_no` and `link_url`.

    Keeps links whose absolute URL (or raw href, with `match_raw_href`) includes the substring `contains`.
    """
    links = _extract_links(extract_tags_with_attributes("html"))
    if match_raw_href:
        links = F.filter(links, lambda href: href.contains(contains))
    links = F.transform(links, lambda href: absolute_url("url", href))
    if not match_raw_href:
        links = F.filter(links, lambda url: url.contains(contains))
    return (
        _keep_latest_fetch(pages, links.alias("links"))
        .select("url", F.posexplode("links").alias("link_no", "link_url"))
        .withColumn("link_no", F.col("link_no") + 1)
    )


def extract_embedded_source(
    pages: DataFrame, contains: str, code_parameter: str
) -> DataFrame:
    """Return each page's first embedded `source_url` matching `contains`, with its `code_parameter` as `code`."""
    first_match = F.slice(
        _extract_sources(extract_tags_with_attributes("html"), contains), 1, 1
    )
    source_url = F.get(
        F.transform(first_match, lambda src: absolute_url("url", src)), 0
    )
    return _keep_latest_fetch(pages, source_url.alias("source_url")).withColumn(
        "code", url_parameter("source_url", code_parameter)
    )


def extract_html_table(
    pages: DataFrame,
    index: int = 0,
    keep_empty: bool = False,
    urls: DataFrame | None = None,
) -> DataFrame:
    """Return the data rows of each page's table: `url`, `headers`, `row_no` and `cell_texts`.

    The table's first row is its header. With `keep_empty`, a header-only table yields
    one row with a null `row_no`. If `urls` is given, only those pages are parsed.
    """
    latest = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    if urls is not None:
        latest = latest.join(urls.toDF("url"), "url", "left_semi")
    pages = pages.join(measured(pin(latest)), ["url", "fetched_at"], "left_semi")
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        _keep_latest_fetch(pages, extract_table_rows("html", index).alias("rows"))
        .filter(F.size("rows") > 0)
        .withColumn("headers", cell_texts(F.get("rows", 0)))
        .select(
            "url",
            "headers",
            explode(F.slice("rows", 2, F.size("rows"))).alias("place", "row"),
        )
        .select(
            "url",
            "headers",
            (F.col("place") + 1).alias("row_no"),
            cell_texts("row").alias("cell_texts"),
        )
    )


def _keep_latest_fetch(pages: DataFrame, extracted: Column) -> DataFrame:
    fetches = spread(pages).select("url", "fetched_at", extracted)
    return dedupe_by_position(fetches, "url", desc("fetched_at")).drop("fetched_at")


def _extract_links(tags: Column) -> Column:
    hrefs = extract_attribute_values(tags, "href", "a")
    return F.filter(hrefs, lambda href: ~href.rlike(r"(?i)\A(#|javascript)"))


def _extract_sources(tags: Column, substring: str) -> Column:
    return F.filter(
        extract_attribute_values(tags, "src"), lambda src: src.contains(substring)
    )
