"""Quality filtering: length and repetition heuristics, followed by per-language perplexity bands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    encode,
    list_sums,
    parent_indices,
    concat_ranges,
    count_values,
)
from rollbook.llm.batches import Columns
from rollbook.llm.hashing import mix_bits, hash_windows
from rollbook.llm.kneser_ney import NgramModel, score_documents, train_model
from rollbook.llm.stages import stored
from rollbook.llm.words import Words, to_binary_array, is_continuation
from rollbook.plans import measured

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Histogram bin width and minimum interquartile range for log perplexity.
_BIN, _LEAST_SPREAD = 0.001, 0.05


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    band_widths: tuple[float, float] = (8.0, 12.0),
) -> DataFrame:
    """Flag each (`doc_id`, `lang`, `text`) row as `kept` if it passes the quality filters.

    `base_failed` is true if a document has fewer than `min_words` words, or more than `max_repeat_percent`
    of them in repeated 3-word windows. Otherwise it is kept if its `perplexity` is between `band_low` and
    `band_high`: lower values indicate boilerplate, higher values noise. Each language's band extends
    `band_widths` interquartile ranges below Q1 and above Q3 of log perplexity, computed over its documents
    that pass the base rules. `model` defaults to `train_quality_model(docs)`. The output also includes the
    `text_statistics` columns.

    Null text is treated as empty and fails. Rows with a null language form their own group. Band bounds are
    inclusive. Duplicate rows are counted individually and preserved; other columns are ignored.
    """
    scored = score_documents(
        docs, model or train_quality_model(docs), text_statistics, STATISTICS_SCHEMA
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    scored = stored(
        scored.withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
    )
    return apply_bands(
        scored,
        stored(
            compute_perplexity_bands(scored.filter("NOT base_failed"), *band_widths)
        ),
    )


def apply_bands(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """Join each row to its language's band and derive `kept` from `perplexity` and `base_failed`."""
    bands = measured(bands).withColumnRenamed("lang", "band_lang")
    in_band = F.col("perplexity").between(F.col("band_low"), F.col("band_high"))
    joined = scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & in_band).drop("band_lang")


def train_quality_model(
    docs: DataFrame, trusted: DataFrame | None = None
) -> NgramModel:
    """Train an n-gram model on the full text of every document, for scoring the same corpus.

    A model assigns low perplexity to its training data, so frequent low-quality text would score well. To
    prevent this, an n-gram backs off unless it occurs at least twice in the `trusted` documents, such as
    those labelled as high quality. If a language has no trusted documents, all of its documents are trusted.
    """
    return train_model(docs, min_count=2, trusted=trusted)


def compute_perplexity_bands(
    scored: DataFrame, lower_width: float, upper_width: float
) -> DataFrame:
    """Compute `band_low` and `band_high` for each `lang` from a histogram of all `perplexity` values."""
    log_bin = F.round(F.log("perplexity") / _BIN) * _BIN
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("level")) / F.sum("count").over(
        lang_window
    )
    histogram = (
        scored.groupBy("lang", log_bin.alias("level")).count().withColumn("share", cdf)
    )
    q1, q3 = (
        F.min(F.when(F.col("share") >= quartile, F.col("level")))
        for quartile in (0.25, 0.75)
    )
    iqr = F.greatest(q3 - q1, F.lit(_LEAST_SPREAD))
    return histogram.groupBy("lang").agg(
        F.exp(q1 - lower_width * iqr).alias("band_low"),
        F.exp(q3 + upper_width * iqr).alias("band_high"),
    )


def text_statistics(texts: pa.Array) -> Columns:
    """Count words, code points in words, symbols, duplicate lines and words in repeated windows per text.

    A line is a duplicate if it contains a word and equals an earlier line. A word counts as repeated if a
    3-word window containing it occurs more than once in the text.
    """
    words = Words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    word_bytes = list_sums(words.ends - words.starts, words.counts)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(is_continuation(words.data)),
        "n_symbols": sum(count_bytes(words.data == symbol) for symbol in SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_words_in_repeats(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    rows = np.searchsorted(words.text_offsets, offsets[:-1], "right") - 1
    line_keys, counts = count_values(
        (rows << 32 | encode(to_binary_array(words.data, offsets))[0])[has_word]
    )
    return np.bincount(line_keys >> 32, counts - 1, len(words.counts)).astype(np.int64)


def _count_words_in_repeats(words: Words) -> np.ndarray:
    hashes = (
        words.hashes()
        + mix_bits(np.arange(len(words.counts), dtype=np.uint64))[
            parent_indices(words.counts)
        ]
    )
    starts = concat_ranges(words.first, np.maximum(words.counts - REPEAT_WINDOW + 1, 0))
    window_ids = encode(hash_windows(hashes, REPEAT_WINDOW)[starts])[0]
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return list_sums(is_covered, words.counts)
