"""Maximum inner product search over sparse vectors, without scoring every query-vector pair.

Based on MaxScore from Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). A promising
seed vector is scored first to get a lower bound on the query's best score. Each feature's contribution has an
upper bound, so a vector can be pruned if it shares only the most frequent features, whose upper bounds sum to
less than that lower bound. Only the remaining (essential) features are joined to the postings to find candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import join_inner
from rollbook.plans import measured, staged

_SCORE_DECIMALS = 9
# Bounds are relaxed by more than the score rounding error, so vectors tied for best are never pruned.
_TOLERANCE = 1e-6


def best_matches(queries_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return the best `vector` for each `query`, with its `score` rounded to nine decimals.

    The inputs have one row per (`query`, `feature`) and per (`vector`, `feature`), with a non-negative `weight`.
    The result equals that of a brute-force search. Ties go to the greatest `vector`. Queries that share no
    feature with any vector are omitted. `vectors_df` is read several times, so `pin` it if it is expensive.
    """
    postings_df = measured(
        vectors_df.selectExpr("vector", "feature", "weight AS vector_weight")
    )
    terms_df = compute_term_bounds(queries_df, postings_df)
    candidates_df = (
        compute_partial_scores(terms_df, postings_df)
        .filter("score >= needed")
        .select("query", "vector")
    )
    best_match = F.max(
        F.struct(F.round("score", _SCORE_DECIMALS).alias("score"), "vector")
    ).alias("best")
    scored_df = _score_pairs(candidates_df, terms_df, postings_df)
    return (
        scored_df.groupBy("query")
        .agg(best_match)
        .select("query", "best.vector", "best.score")
    )


def compute_term_bounds(queries_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Compute a score upper bound for each query feature found in the postings.

    Adds the posting count `n_vectors`, the upper bound `ceiling` and the vector that attains it, `leader`.
    """
    feature_stats_df = postings_df.groupBy("feature").agg(
        F.count("*").alias("n_vectors"),
        F.max(F.struct("vector_weight", "vector")).alias("top"),
    )
    terms_df = join_inner(
        queries_df.select("query", "feature", "weight"), feature_stats_df, "feature"
    )
    bounds = {
        "ceiling": F.col("weight") * F.col("top.vector_weight"),
        "leader": F.col("top.vector"),
    }
    return staged(terms_df.withColumns(bounds).drop("top"))


def compute_partial_scores(terms_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return pairs that share essential features, with their partial `score` and pruning threshold `needed`."""
    votes_df = terms_df.groupBy("query", "leader").agg(
        F.round(F.sum("ceiling"), _SCORE_DECIMALS).alias("votes")
    )
    seeds_df = votes_df.groupBy("query").agg(
        F.max(F.struct("votes", "leader"))["leader"].alias("vector")
    )
    lower_bounds_df = _score_pairs(seeds_df, terms_df, postings_df).select(
        "query", (F.col("score") - _TOLERANCE).alias("floor")
    )
    query_window = Window.partitionBy(
        "query"
    )  # bounded by the number of features in one query
    cumulative_bound = F.sum("ceiling").over(
        query_window.orderBy(F.desc("n_vectors"), "feature")
    )
    is_nonessential = F.col("reach") < F.col("floor")
    nonessential_bound = F.zeroifnull(
        F.max(F.when(is_nonessential, F.col("reach"))).over(query_window)
    )
    essential_terms_df = (
        join_inner(terms_df, lower_bounds_df, "query")
        .withColumn("reach", cumulative_bound)
        .withColumn("needed", F.col("floor") - nonessential_bound)
        .filter(~is_nonessential)
    )
    grouped_pairs = join_inner(essential_terms_df, postings_df, "feature").groupBy(
        "query", "vector"
    )
    return grouped_pairs.agg(
        F.expr("sum(weight * vector_weight) AS score"), F.min("needed").alias("needed")
    )


def _score_pairs(
    pairs_df: DataFrame, terms_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    pair_terms_df = join_inner(
        pairs_df, terms_df.select("query", "feature", "weight"), "query"
    )
    matched_terms_df = join_inner(pair_terms_df, postings_df, ["vector", "feature"])
    return matched_terms_df.groupBy("query", "vector").agg(
        F.expr("sum(weight * vector_weight) AS score")
    )
