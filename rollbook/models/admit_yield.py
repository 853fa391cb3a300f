"""Admissions yield model: predicts the probability that an admitted applicant enrolls."""

from __future__ import annotations

import logging
import sys

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import recode
from rollbook.operators import dedupe_by_position, drop_null_rows
from rollbook.plans import cached, pin
from rollbook.sources import read_table
from rollbook.storage import Outputs, new_edition

# Race and gender are deliberately excluded, since the scores inform scholarship offers.
CATEGORICAL_FEATURES = (
    "career",
    "degree_level",
    "residency",
    "first_generation",
    "low_income",
    "visa_status",
    "waitlist_flag",
    "honors_scholar_flag",
    "science_scholar_flag",
)
NUMERIC_FEATURES = (
    "aid_share",
    "log_aid",
    "aid_unknown",
    "percentile",
    "percentile_unknown",
)
NUM_HASH_FEATURES = 256
MAX_ITERATIONS = 50
# Maximum absolute difference between the mean predicted probability and the observed enrollment rate.
CALIBRATION_TOLERANCE = 0.05

logger = logging.getLogger(__name__)


def build_admit_features(applications: DataFrame) -> DataFrame:
    """Build the features and, where known, the `label` for each student's first offer per year."""

    def null_if_out_of_range(name: str, max_value: float) -> Column:
        return F.when(F.col(name).between(0, max_value), F.col(name))

    dedupe_keys = ["student_id", "reporting_year"]
    offers = drop_null_rows(
        applications.filter(F.col("offer_flag") == 1), dedupe_keys
    ).select(
        *dedupe_keys,
        "row_id",
        "enrollment_flag",
        "aid_offered",
        "percentile_rank",
        *CATEGORICAL_FEATURES,
    )
    aid = null_if_out_of_range("aid_offered", sys.float_info.max)
    percentile = null_if_out_of_range("percentile_rank", 100)
    return dedupe_by_position(offers, dedupe_keys, "row_id").withColumns(
        {
            "label": recode("enrollment_flag", {"Y": 1.0, "N": 0.0}),
            "aid": F.zeroifnull(F.nanvl("aid_offered", F.lit(0.0))),
            "aid_share": F.zeroifnull(aid / (aid + 100_000)),
            "log_aid": F.log1p(F.zeroifnull(aid) / 10_000),
            "aid_unknown": aid.isNull().cast("double"),
            "percentile": F.zeroifnull(percentile) / 100,
            "percentile_unknown": percentile.isNull().cast("double"),
        }
    )


def fit_yield_model(labelled: DataFrame) -> tuple[PipelineModel, bool]:
    """Fit a lightly regularized logistic regression and return the model and whether it converged.

    The model adds `probability`. Feature hashing needs no pass over the data, and iteratively reweighted
    least squares needs only a few. If either class is missing, the model predicts the smoothed base rate.
    """
    n_rows, n_enrolled = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_enrolled in (0, n_rows):
        base_rate = (n_enrolled + 1) / (n_rows + 2)
        baseline = SQLTransformer(
            statement=f"SELECT *, {base_rate}D AS probability FROM __THIS__"
        )
        return PipelineModel([baseline]), True
    hasher = FeatureHasher(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCol="traits",
        numFeatures=NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=["traits", *NUMERIC_FEATURES], outputCol="features"
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=1e-3,
        tol=1e-2,
        maxIter=MAX_ITERATIONS,
        predictionCol="probability",
    )
    with cached(
        assembler.transform(hasher.transform(labelled)).select("features", "label")
    ) as train_df:
        model = regression.fit(train_df)
        return (
            PipelineModel([hasher, assembler, model]),
            model.summary.numIterations < MAX_ITERATIONS,
        )


def evaluate_yield_model(scored: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics, including the AUC of an aid-only baseline."""
    labelled = scored.dropna(subset="label")

    def area_under_roc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return None if labelled.isEmpty() else evaluator.evaluate(labelled)

    return labelled.agg(
        F.count("*").alias("n_cases"),
        F.avg("label").alias("share_enrolled"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("brier_score"),
        F.lit(area_under_roc("probability")).cast("double").alias("auc"),
        F.lit(area_under_roc("aid")).cast("double").alias("auc_of_aid_alone"),
    ).withColumns(
        {
            "beats_aid_alone": F.col("auc") > F.col("auc_of_aid_alone"),
            "calibrated": F.abs(F.col("mean_probability") - F.col("share_enrolled"))
            <= CALIBRATION_TOLERANCE,
        }
    )


def admit_yield_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2526,
) -> DataFrame:
    """Train on earlier years and predict the enrollment probability of each applicant admitted in `year`.

    Saves the model, reloads it for scoring, and writes its quality metrics for that year. A model that does
    not converge, is miscalibrated or does not beat the aid-only baseline is flagged there and logged.
    """
    out = Outputs(spark, output_dir, "admit_yield_model")
    admits = pin(build_admit_features(read_table(spark, data_dir, "applications")))
    model, converged = fit_yield_model(
        admits.filter(F.col("reporting_year") < year).dropna(subset="label")
    )
    with new_edition(spark, out.path("model")) as model_dir:
        model.save(model_dir)
    predictions = PipelineModel.load(model_dir).transform(
        admits.filter(F.col("reporting_year") == year)
    )
    # Round away floating-point noise caused by the summation order varying between runs.
    probability = F.round("probability", 8).alias("probability")
    scored = pin(
        predictions.select("student_id", "row_id", probability, "label", "aid")
    )
    metrics = pin(
        evaluate_yield_model(scored).withColumn("converged", F.lit(converged))
    )
    out.csv("quality", metrics)
    if failed_checks := [
        check for check, passed in metrics.first().asDict().items() if passed is False
    ]:
        logger.warning(
            "the yield model misses these goals: %s", ", ".join(failed_checks)
        )
    return scored.drop("label", "aid")
