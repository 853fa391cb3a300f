"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most frequent
lowercase n-grams of one to three characters, with word boundaries marked. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import logging
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    encode,
    find_sorted,
    list_sums,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    sort_order,
    count_values,
)
from rollbook.llm.batches import Columns, with_kernel_columns, sum_slices
from rollbook.llm.stages import unused_column_name
from rollbook.llm.words import wrap_texts, get_text_buffers
from rollbook.plans import collect_bounded

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
DOCUMENT_PROFILE_SIZE = 300

# N-grams are packed into integers at 18 bits per letter, leaving 9 high bits for the row index in a slice.
_LETTER_BITS = 18
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_WORD_END = 1


@dataclass(frozen=True)
class Profiles:
    """N-gram ranks per language. An n-gram missing from a profile has rank `size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def learn_profiles(labelled_df: DataFrame, size: int = 1000) -> Profiles:
    """Build a profile of the `size` most frequent n-grams in `text` for each `lang`.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    Ties are broken by n-gram length, then by code points. Raises if the result exceeds `MAX_LANGUAGES`
    full profiles, because every task holds all profiles in memory.
    """
    training_df = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top_ngrams_df = (
        sum_slices(training_df, _count_by_language, "lang string, gram long")
        .select("lang", "gram", F.row_number().over(frequency_window).alias("place"))
        .filter(F.col("place") <= size)
    )
    entries = collect_bounded(
        top_ngrams_df, "the list of language profiles", MAX_LANGUAGES * size
    )
    languages, lang_indices = np.unique(
        np.array([row.lang for row in entries], object), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        np.array([row.gram for row in entries], np.int64), return_inverse=True
    )
    ranks = np.full((len(ngrams) + 1, len(languages)), size, np.min_scalar_type(size))
    ranks[ngram_indices, lang_indices] = [row.place - 1 for row in entries]
    return Profiles(list(languages), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: Profiles, document_size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add `lang_pred` and `score` columns, replacing any existing columns with those names.

    Compares the `document_size` most frequent n-grams of the full text with each profile. The score is one
    minus the out-of-place distance normalised by its maximum. Ties go to the language that sorts first.
    Null text, text with no letters, or empty profiles produce `und` with a score of 0.
    """
    return with_kernel_columns(
        docs,
        partial(_predict, profiles, document_size),
        "lang_pred string, score double",
    )


def keep_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.25
) -> DataFrame:
    """Filter to rows whose text scores at least `min_score` for a profiled language. Adds no columns.

    If the profiles are empty, logs a warning and keeps every row whose text contains a letter.
    """
    if not profiles.languages:
        logger.warning(
            "no language is labelled, so no text is rejected for its language"
        )
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    flag_col = unused_column_name(docs, "is_known")

    def is_known(texts: pa.Array) -> Columns:
        predictions = _predict(profiles, DOCUMENT_PROFILE_SIZE, texts)
        return {flag_col: predictions["judged"] & (predictions["score"] >= min_score)}

    return (
        with_kernel_columns(docs, is_known, f"{flag_col} boolean")
        .filter(flag_col)
        .drop(flag_col)
    )


def _count_by_language(rows: pa.RecordBatch) -> Columns:
    lang_ids, languages = encode(rows["lang"])
    letters, sizes, _ = _encode_letters(rows["text"])
    group_ids, ngrams, counts = _count_ngrams(letters, sizes, lang_ids)
    return {"lang": languages.take(group_ids), "gram": ngrams, "n": counts}


def _predict(profiles: Profiles, document_size: int, texts: pa.Array) -> Columns:
    letters, sizes, has_letter = _encode_letters(texts)
    row_ids, ngrams, counts = _count_ngrams(letters, sizes, np.arange(len(texts)))
    n_distinct = np.bincount(row_ids, minlength=len(texts))
    n_compared = np.minimum(n_distinct, min(document_size, profiles.size))
    top_indices = sort_order(row_ids, counts.max(initial=0) - counts)[
        concat_ranges(sizes_to_offsets(n_distinct)[:-1], n_compared)
    ]
    ngram_ids, unique_ngrams = encode(ngrams[top_indices])
    ranks = profiles.ranks[find_sorted(profiles.grams, unique_ngrams.to_numpy())].take(
        ngram_ids, axis=0
    )
    doc_ranks = concat_ranges(0, n_compared).astype(np.int32)[:, None]
    distances = list_sums(
        np.where(ranks == profiles.size, ranks, np.abs(ranks - doc_ranks)), n_compared
    )

    is_scorable = has_letter & (n_compared > 0) & bool(profiles.languages)
    predicted_ids = np.full(len(texts), len(profiles.languages))
    scores = np.zeros(len(texts))
    if is_scorable.any():
        predicted_ids[is_scorable] = distances[is_scorable].argmin(axis=1)
        scores[is_scorable] = 1 - distances[is_scorable].min(axis=1) / (
            n_compared[is_scorable] * profiles.size
        )
    labels = pa.array([*profiles.languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(predicted_ids),
        "score": scores,
        "judged": is_scorable,
    }


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercase code points with word boundaries marked, plus each text's length and has-letter flag."""
    texts = wrap_texts(texts, b" ", b" ")
    sizes = pc.utf8_length(texts.view(pa.large_string())).to_numpy()
    code_points = np.frombuffer(
        str(get_text_buffers(texts)[0].data, "utf-8", "replace").encode("utf-32-le"),
        np.uint32,
    )
    code_points = code_points.astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalized = np.zeros(alphabet[-1] + 1, np.int64)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    normalized[alphabet] = [
        _normalize_character(chr(code_point)) for code_point in alphabet
    ]
    is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]
    return (
        normalized.take(code_points),
        sizes,
        np.logical_or.reduceat(
            is_letter.take(code_points), sizes_to_offsets(sizes)[:-1]
        ),
    )


def _normalize_character(character: str) -> int:
    is_word_char = (
        unicodedata.category(character)[0] in "LM" and ord(character) <= _LETTER_MASK
    )
    return ord(character.lower()[0]) if is_word_char else _WORD_END


def _count_ngrams(
    letters: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray
) -> list[np.ndarray]:
    """Return each n-gram's group, code and count. Shorter n-grams are aggregated from the sorted trigrams."""
    keys = np.repeat(group_ids, sizes)[:-1]
    for shifted_letters in (
        letters[:-1],
        letters[1:],
        np.append(letters[2:], _WORD_END),
    ):
        keys <<= _LETTER_BITS
        keys |= shifted_letters
    keys, counts = count_values(keys)
    results = []
    for length in (3, 2, 1):
        bits = length * _LETTER_BITS
        codes = keys & ((1 << bits) - 1)
        last_char = codes & _LETTER_MASK
        prev_char = codes >> _LETTER_BITS & _LETTER_MASK
        valid_indices = np.flatnonzero(
            (prev_char if length == 3 else np.maximum(prev_char, last_char)) > _WORD_END
        )
        results.insert(
            0,
            (keys[valid_indices] >> bits, codes[valid_indices], counts[valid_indices]),
        )
        starts, _ = find_runs(keys >> _LETTER_BITS)
        keys = keys[starts] >> _LETTER_BITS
        counts = np.add.reduceat(counts, starts)
    return [np.concatenate(column) for column in zip(*results)]
