"""Program code prediction from free-text titles.

Known titles get their most frequent code. Other titles are represented as sets of character trigrams,
which are robust to typos, abbreviations and word reordering. Each code's profile is the sum of its
titles' trigrams with IDF-style weights, so common text such as `BA in` has little influence. A title
gets the code with the most similar profile. Only candidates that could be the best match are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import holds
from rollbook.operators import (
    best_matches,
    join_anti,
    join_inner,
    join_lookup,
    value_counts,
)
from rollbook.plans import pin, pin_together
from rollbook.sources import read_table
from rollbook.storage import Outputs

HOLDOUT_MODULUS = 10


def title_key() -> Column:
    """Trim and lowercase `program_title` for use as a join key."""
    return F.lower(F.trim("program_title")).alias("title")


def extract_trigrams(title: Column) -> Column:
    """Extract the distinct character trigrams of the title's words, including word boundaries."""
    padded = F.concat(
        F.lit("  "), F.regexp_replace(title, r"[^\p{L}\p{N}]+", "  "), F.lit(" ")
    )
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(r"(?=(.\S.|  \S))")))


def fit_code_profiles(examples: DataFrame) -> DataFrame:
    """Compute each code's L2-normalized `weight` per `fragment` from counts `n` by `title` and `cip_code`."""
    trigrams = examples.select(
        "cip_code", "n", F.explode(extract_trigrams(F.col("title"))).alias("fragment")
    )
    counts = pin(
        trigrams.groupBy("fragment", "cip_code").agg(
            F.sum("n").cast("double").alias("n")
        )
    )
    # Use the effective number of codes per trigram, which is robust to a few miscoded rows.
    n_effective_codes = F.sum("n") ** 2 / F.sum(F.col("n") ** 2)
    n_codes = counts.agg(F.count_distinct("cip_code")).first()[0]
    idf = counts.groupBy("fragment").agg(
        F.log1p(n_codes / n_effective_codes).alias("rarity")
    )
    weighted = join_inner(counts, idf, "fragment").withColumn(
        "weight", F.col("n") * F.col("rarity")
    )
    norms = weighted.groupBy("cip_code").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    return join_inner(weighted, norms, "cip_code").select(
        "fragment",
        "rarity",
        "cip_code",
        (F.col("weight") / F.col("length")).alias("weight"),
    )


def get_most_frequent_codes(examples: DataFrame) -> DataFrame:
    """Return each title's most frequent code and its share of rows, if that pair occurs more than once."""
    counts = examples.groupBy("title", "cip_code").agg(F.sum("n").alias("n"))
    titles = counts.groupBy("title").agg(
        F.max(F.struct("n", "cip_code")).alias("top"), F.sum("n").alias("n")
    )
    repeated = titles.filter("top.n > 1")
    return repeated.selectExpr(
        "title", "top.cip_code AS guessed_code", "top.n / n AS confidence"
    )


def find_nearest_codes(titles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the code with the nearest profile, and its cosine similarity, for each distinct title."""
    trigrams = titles.select(
        "title", F.explode(extract_trigrams(F.col("title"))).alias("fragment")
    )
    matched = join_inner(
        trigrams, profiles.select("fragment", "rarity").distinct(), "fragment"
    )
    queries = pin(
        matched.selectExpr("title AS query", "fragment AS feature", "rarity AS weight")
    )
    norms = queries.groupBy("query").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    best = best_matches(
        queries,
        profiles.selectExpr("cip_code AS vector", "fragment AS feature", "weight"),
    )
    return best.join(norms, "query").selectExpr(
        "query AS title",
        "vector AS guessed_code",
        "least(score / length, 1) AS confidence",
    )


def predict_codes(df: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `guessed_code` and `confidence` to rows with a `title`.

    A title that shares no trigram with any example falls back to the most frequent code, with confidence 0.
    """
    known_titles, profiles = pin_together(
        get_most_frequent_codes(examples), fit_code_profiles(examples)
    )
    unmatched_titles = join_anti(df.select("title").distinct(), known_titles, "title")
    predictions = known_titles.unionByName(
        find_nearest_codes(unmatched_titles, profiles)
    )
    code_counts = examples.groupBy("cip_code").agg(F.sum("n").alias("n"))
    fallback_code = code_counts.agg(
        F.max(F.struct("n", "cip_code"))["cip_code"]
    ).scalar()
    return join_lookup(df, predictions, "title").withColumns(
        {
            "guessed_code": F.coalesce("guessed_code", fallback_code),
            "confidence": F.zeroifnull("confidence"),
        }
    )


def evaluate_holdout_accuracy(examples: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of the `held_out` rows, after training on the rest."""
    scored = predict_codes(examples.filter("held_out"), examples.filter("NOT held_out"))
    correct = F.when(
        holds(F.col("guessed_code") == F.col("cip_code")), F.col("n")
    ).otherwise(0)
    return scored.agg(
        F.sum("n").alias("n_rows"),
        F.try_divide(F.sum(correct), F.sum("n")).alias("accuracy"),
    )


def program_code_best_guess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing degree program codes from their free-text titles.

    Also writes the model's accuracy on a holdout set of coded rows.
    """
    degrees = read_table(spark, data_dir, "completions").dropna(subset="program_title")
    held_out = (F.pmod(F.xxhash64("row_id"), F.lit(HOLDOUT_MODULUS)) == 0).alias(
        "held_out"
    )
    coded = degrees.dropna(subset="cip_code").select(title_key(), "cip_code", held_out)
    examples = pin(value_counts(coded, coded.columns))
    uncoded = degrees.filter(F.isnull("cip_code")).select(
        "row_id", "program_title", title_key()
    )
    out = Outputs(spark, output_dir, "program_code_best_guess")
    out.together(
        lambda: out.table("guesses", predict_codes(uncoded, examples).drop("title")),
        lambda: out.csv("accuracy", evaluate_holdout_accuracy(examples)),
    )
    return out.read("guesses")
