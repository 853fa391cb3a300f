"""Training data pipeline: filter, deduplicate, decontaminate, mask and pack raw documents.

Each stage takes a SparkSession, the previous stage's output and the table directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output in
all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.language_id import keep_known_languages, learn_profiles
from rollbook.llm.packing import pack_in_buckets
from rollbook.llm.sanitisation import sanitise_texts
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.stages import stored
from rollbook.llm.tokens import count_tokens
from rollbook.plans import spread
from rollbook.sources import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language labelled in the corpus.

    Unlabelled documents can still pass. If the corpus has no labels, every text with a letter is kept.
    """
    docs = spread(docs, "doc_id")
    return keep_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster, linking at Hamming distance <= 2.

    Null IDs sort last, identical rows count as duplicates, and all empty texts form one cluster.
    """
    return drop_near_duplicates(spread(docs, "doc_id"), shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        spread(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute `n_chars` if present. Null texts are kept."""
    masked_df = sanitise_texts(spread(docs, "doc_id"))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence a batch and slot. Null or empty text produces a row with no batch."""
    return pack_in_buckets(
        count_tokens(spread(docs.select("doc_id", "text"), "doc_id"))
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
