"""Peer benchmarks from the national panel, a wide table with a column per population, attendance and year."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import full_time_equivalent, rounded_ratio
from rollbook.functions.names import require_columns
from rollbook.operators import pin_first, split_peer_groups
from rollbook.plans import literal_table, pin
from rollbook.sources import lookup_list, read_table
from rollbook.storage import Outputs

HOME_INSTITUTION = "Orvanmere University-Main Campus"
PANEL_YEARS = (2020, 2021, 2022, 2023, 2024)
POPULATIONS = ("employees", "students", "undergrad", "graduate")
ATTENDANCES = ("total", "ft", "pt")


def panel_fte(population: str, year: int) -> Column:
    """Return a population's full-time equivalent (FTE) for the given year."""
    return full_time_equivalent(f"{population}_ft_{year}", f"{population}_pt_{year}")


def validate_panel_columns(panel: DataFrame, years: Sequence[int]) -> None:
    """Raise an error if the panel is missing any required column."""
    headcount_cols = [
        f"{p}_{a}_{year}" for year, p, a in product(years, POPULATIONS, ATTENDANCES)
    ]
    require_columns(
        panel, ["unit_id", "institution_name", *headcount_cols], "the institution panel"
    )


def compute_peer_ratios(
    panel: DataFrame, peers: DataFrame, home: str, years: Sequence[int]
) -> DataFrame:
    """Compute yearly staff-to-student ratios for `peers` and all others, with `home` first in both groups."""
    validate_panel_columns(panel, years)
    fte_structs = [
        F.struct(
            F.lit(year).alias("report_year"),
            panel_fte("employees", year).alias("staff_fte"),
            panel_fte("students", year).alias("student_fte"),
        )
        for year in years
    ]
    institutions = panel.select(
        "unit_id", "institution_name", F.array(*fte_structs).alias("figures")
    )
    grouped = split_peer_groups(
        institutions, "institution_name", peers, home, ("state", "other")
    )
    numbered = pin_first(
        grouped, "institution_name", home, "unit_id", by="peer_group", out="list_no"
    )
    return (
        pin(numbered)
        .select("*", F.inline("figures"))
        .select(
            "peer_group",
            "unit_id",
            "report_year",
            "list_no",
            "institution_name",
            "staff_fte",
            "student_fte",
            rounded_ratio("staff_fte", "student_fte").alias("ratio"),
        )
    )


def staff_student_ratios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    home: str = HOME_INSTITUTION,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Benchmark full-time-equivalent staff per student against state and other peers.

    Writes the latest year's ratios, partitioned by peer group and sorted within each group.
    """
    peers = lookup_list(read_table(spark, data_dir, "lookups"), "state_peer")
    panel = read_table(spark, data_dir, "institution_panel")
    ratios = compute_peer_ratios(
        panel, peers.selectExpr("label AS institution_name"), home, years
    )
    latest = ratios.filter(F.col("report_year") == max(years))
    Outputs(spark, output_dir, "staff_student_ratios").table(
        "ratios", latest, "peer_group", "list_no"
    )
    return ratios


def panel_year_series(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Unpivot the wide panel into time series for trend charts, with year-over-year changes."""
    series_keys = list(product(POPULATIONS, ATTENDANCES, years))
    index_by_key = {key: index for index, key in enumerate(series_keys)}
    structs_sql = ", ".join(
        f"struct('{population}' AS population, '{attendance}' AS attendance, {year} AS report_year,"
        f" {index} AS place, {index_by_key.get((population, attendance, year - 1), -1)} AS year_before)"
        for (population, attendance, year), index in index_by_key.items()
    )
    headcounts_sql = ", ".join("{}_{}_{}".format(*key) for key in series_keys)
    # The previous year's value is in the same row, so computing the change needs no window or shuffle.
    return (
        read_table(spark, data_dir, "institution_panel")
        .selectExpr("unit_id", f"array({headcounts_sql}) AS figures")
        .selectExpr("*", f"inline(array({structs_sql}))")
        .selectExpr(
            "* EXCEPT (figures, place, year_before)",
            "figures[place] AS headcount",
            "figures[place] - get(figures, year_before) AS year_change",
        )
    )


def panel_total_checks(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Sum the panel nationally, counting incomplete rows and totals that differ from full- plus part-time."""
    structs_sql = ", ".join(
        f"struct('{population}' AS population, {year} AS report_year, "
        + ", ".join(
            f"{population}_{attendance}_{year} AS {attendance}"
            for attendance in ATTENDANCES
        )
        + ")"
        for population, year in product(POPULATIONS, years)
    )
    panel = read_table(spark, data_dir, "institution_panel")
    discrepancy = F.col("total") - F.col("ft") - F.col("pt")
    totals = (
        panel.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("population", "report_year")
        .agg(
            *(
                F.sum(attendance).alias(f"sum_{attendance}")
                for attendance in ATTENDANCES
            ),
            F.count_if(discrepancy.isNull()).alias("n_incomplete"),
            F.count_if(discrepancy != 0).alias("n_mismatched"),
        )
    )
    population_years = literal_table(
        spark, product(POPULATIONS, years), "population string, report_year int"
    )
    return population_years.join(
        F.broadcast(totals), population_years.columns, "left"
    ).fillna(0)
