"""Clustering of institutions into peer groups by size, part-time share, graduate share and staffing."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import all_hold
from rollbook.plans import pin
from rollbook.reports.peers import panel_fte
from rollbook.sources import read_table

FEATURES = ("log_size", "part_time_share", "graduate_share", "staff_per_student")

# An acceptable clustering has no empty clusters and explains at least this fraction of the variance.
ENOUGH_EXPLAINED = 0.5
MAX_ATTEMPTS = 5
MAX_ITERATIONS = 100

logger = logging.getLogger(__name__)


def standardize_institution_features(panel: DataFrame, year: int) -> DataFrame:
    """Return z-scored features for institutions with complete data for the year."""
    input_names = (
        "students_ft",
        "students_pt",
        "graduate_total",
        "employees_ft",
        "employees_pt",
    )
    counts = {name: F.col(f"{name}_{year}") for name in input_names}
    students = counts["students_ft"] + counts["students_pt"]
    values = [
        F.log(panel_fte("students", year)),
        counts["students_pt"] / students,
        counts["graduate_total"] / students,
        panel_fte("employees", year) / panel_fte("students", year),
    ]
    valid_df = panel.filter(
        all_hold(count >= 0 for count in counts.values()) & (students > 0)
    )
    raw = valid_df.select(
        "unit_id", "institution_name", *(v.alias(n) for n, v in zip(FEATURES, values))
    )
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    ]
    means, stddevs = raw.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*stddev_exprs)
    ).first()
    return raw.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, means, stddevs)
        }
    )


def fit_best_kmeans(points: DataFrame, groups: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps until the quality checks pass.

    If no attempt passes, return the best model and log a warning listing its failed checks.
    """
    total_ss = sum(points.agg(*(F.sum(F.col(name) ** 2) for name in FEATURES)).first())
    attempts = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        model = KMeans(
            k=groups,
            seed=attempt,
            initSteps=2 * attempt,
            tol=0.01,
            maxIter=MAX_ITERATIONS,
        ).fit(points)
        cost = model.summary.trainingCost
        failures = {
            "leaves a group empty": sum(size > 0 for size in model.summary.clusterSizes)
            < groups,
            f"explains only {1 - cost / total_ss:.0%} of the variance": cost
            > (1 - ENOUGH_EXPLAINED) * total_ss,
            "has not converged": model.summary.numIter >= MAX_ITERATIONS,
        }
        if not any(failures.values()):
            return model
        attempts.append(
            (
                *failures.values(),
                cost,
                attempt,
                [msg for msg in failures if failures[msg]],
                model,
            )
        )
    *_, failed_checks, model = min(attempts)
    logger.warning(
        "the best of %d clusterings %s", MAX_ATTEMPTS, " and ".join(failed_checks)
    )
    return model


def assign_peer_groups(institutions: DataFrame, groups: int) -> DataFrame:
    """Return each institution's `peer_group`, numbered by lowest unit id, and `distance` to its centroid."""
    points = pin(institutions).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    groups = points.select(*FEATURES).distinct().limit(groups).count()
    if groups > 1:
        assigned = fit_best_kmeans(points, groups).transform(points)
    else:
        assigned = points.withColumn("prediction", F.lit(0))
    centroids = (
        assigned.groupBy("prediction")
        .agg(
            F.min("unit_id").alias("first"),
            F.array(*map(F.avg, FEATURES)).alias("center"),
        )
        .withColumn(
            "peer_group", F.row_number().over(Window.orderBy("first"))
        )  # one row per group
    )
    squared_diffs = [
        (F.col(name) - F.col("center")[i]) ** 2 for i, name in enumerate(FEATURES)
    ]
    return assigned.join(F.broadcast(centroids), "prediction").select(
        "unit_id",
        "institution_name",
        "peer_group",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )


def peer_institution_groups(
    spark: SparkSession, data_dir: str, *, year: int = 2024, groups: int = 6
) -> DataFrame:
    """Cluster similar institutions as an alternative to a manually curated peer list."""
    panel = read_table(spark, data_dir, "institution_panel")
    return assign_peer_groups(standardize_institution_features(panel, year), groups)
