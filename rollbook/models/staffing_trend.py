"""Linear trends in each institution's staff-to-student ratio."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.reports.peers import PANEL_YEARS, panel_fte
from rollbook.sources import read_table

MIN_YEARS = 3


def fit_ratio_trends(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Fit a least-squares regression of staff per student on year and project the next year's ratio.

    The panel is in wide format, with one row per institution, so the fit needs no shuffle.
    """
    next_year = max(years) + 1
    points = [
        F.when(
            panel_fte("students", year) > 0,
            F.struct(
                F.lit(float(year - next_year)).alias("x"),
                (panel_fte("employees", year) / panel_fte("students", year)).alias("y"),
            ),
        )
        for year in years
    ]
    valid_points = F.filter(F.array(*points), lambda point: F.isnotnull(point["y"]))
    n_years = F.size("points")

    def mean(value_fn: Callable[[Column], Column]) -> Column:
        return F.try_divide(
            F.aggregate("points", F.lit(0.0), lambda acc, p: acc + value_fn(p)), n_years
        )

    x, y = F.col("mean_x"), F.col("mean_y")
    slope = F.try_divide(
        mean(lambda p: (p["x"] - x) * (p["y"] - y)), mean(lambda p: (p["x"] - x) ** 2)
    )
    projection = (y - F.col("slope") * x).alias(f"ratio_{next_year}")
    return (
        panel.select("unit_id", valid_points.alias("points"))
        .withColumns(
            {"mean_x": mean(lambda p: p["x"]), "mean_y": mean(lambda p: p["y"])}
        )
        .withColumn("slope", F.when(n_years >= MIN_YEARS, slope))
        .select("unit_id", n_years.alias("n_years"), "slope", projection)
    )


def staffing_ratio_trend(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Fit each institution's trend in staff per student and project it one year ahead."""
    return fit_ratio_trends(read_table(spark, data_dir, "institution_panel"), years)
