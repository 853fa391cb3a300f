"""Whether trouble with a visa makes admitted international students defer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import holds
from rollbook.operators import count_where, dedupe_by_position, mark_membership
from rollbook.plans import collect_bounded, literal_table
from rollbook.sources import read_table, roster_list

FACTORS = ["intercept", "visa_pending", "visa_refused", "graduate"]
VISA_STATUSES = ("Issued", "Pending", "Refused")


def build_visa_features(applications: DataFrame, deferrals: DataFrame) -> DataFrame:
    """Build the factor indicators and `deferred` label for each international student's first offer."""
    visa = F.col("visa_status")
    offers = applications.filter(
        (F.col("offer_flag") == 1)
        & (F.col("residency") == "International")
        & visa.isin(*VISA_STATUSES)
        & F.isnotnull("student_id")
    )
    flags = [
        F.lit(True),
        visa == "Pending",
        visa == "Refused",
        holds(F.col("career") == "GRAD"),
    ]
    features = offers.select(
        "student_id", "row_id", *(col.alias(name) for name, col in zip(FACTORS, flags))
    )
    first_offers = dedupe_by_position(features, "student_id", "row_id")
    return mark_membership(first_offers, deferrals, "student_id", "deferred")


def fit_ridge_logistic(
    factors: np.ndarray, n_cases: np.ndarray, n_events: np.ndarray
) -> np.ndarray:
    """Fit logistic coefficients to grouped counts, minimizing total log loss plus half the squared L2 norm."""

    def loss(weights: np.ndarray) -> float:
        logits = factors @ weights
        return (
            n_cases @ np.logaddexp(0, logits)
            - n_events @ logits
            + weights @ weights / 2
        )

    weights = np.zeros(factors.shape[1])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -factors @ weights))
        gradient = factors.T @ (n_cases * probs - n_events) + weights
        hessian = (factors.T * (n_cases * probs * (1 - probs))) @ factors + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-3 and loss(weights - step) > loss(weights):
            step /= 2  # far from the minimum, a full Newton step can overshoot
        weights -= step
        if np.abs(step).max() < 1e-13:
            break
    return weights


def estimate_odds_ratios(features: DataFrame) -> DataFrame:
    """Return the case count, deferral count and fitted odds ratio for each factor.

    The factors are binary, so counts per combination are sufficient statistics. Spark aggregates
    the rows into these few counts in one pass, and fitting on them is exact.
    """
    counts = count_where(features, {"n_deferred": F.col("deferred")}, FACTORS)
    rows = collect_bounded(
        counts, "the table of factor combinations", 2 ** len(FACTORS)
    )
    cells = np.array(sorted(rows), dtype=np.int64).reshape(-1, len(FACTORS) + 2)
    factors = cells[:, :-2]
    n_cases = cells[:, -2]
    n_deferred = cells[:, -1]
    odds_ratios = np.exp(fit_ridge_logistic(factors, n_cases, n_deferred))
    return literal_table(
        features.sparkSession,
        zip(FACTORS, n_cases @ factors, n_deferred @ factors, odds_ratios),
        "factor string, n_cases long, n_deferred long, odds_ratio double",
    )


def deferral_visa_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how visa status changes the odds that an admitted international student defers."""
    deferrals = roster_list(
        read_table(spark, data_dir, "rosters"), "deferrals", "grad_deferrals"
    )
    return estimate_odds_ratios(
        build_visa_features(read_table(spark, data_dir, "applications"), deferrals)
    )
