"""Finding licence names and notices in documents by diagonal voting, with built-in functions only.

The hash of every run of a few words is joined to the places that it has in the templates. A hit votes for
a diagonal: its place in the text less its place in the template. A copy of a template puts all votes on
one diagonal, and each word that was added or dropped moves the rest to a neighbouring one, so neighbours
are merged. The span under the merged votes is then verified on the words themselves.

The corpus is scanned once. Only the hits are shuffled, never a text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.license_templates import TEMPLATES, Template
from rollbook.llm.stages import stored
from rollbook.operators import join_lookup
from rollbook.plans import literal_table, measured

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MATCH_SCHEMA = "array<struct<first_word long, n_words long, template int, label string, similarity double>>"

_DOC_KEY_COLUMNS = ["doc_id", "text_key"]
_PAIR_KEY_COLUMNS = [*_DOC_KEY_COLUMNS, "template", "label", "length", "width"]
_NGRAM_SCHEMA = (
    "template int, label string, length int, width int, offset int, gram array<string>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_shift: int = 8,
    min_similarity: float = 0.8,
) -> DataFrame:
    """For each row its `doc_id`, `n_words`, `matches`, their distinct sorted `labels` and the best `score`.

    Words are split at every ASCII character but letters and digits, and A-Z matches a-z. A match has its
    `first_word`, counted from 0, its `n_words`, the number and `label` of its `template`, and a `similarity`:
    the words that agree in order, in runs of `gram_words` or more, as a share of the longer of span and
    template. A shorter template is one run. Votes merge across `max_shift` words that were added or dropped
    in one place, or a quarter of the template if that is less. Every exact copy is a match of its own. An
    inexact one gives way to a better match that overlaps most of it, as where two notices are almost alike.

    A null text is empty, and a text without a match has score 0. A similarity on the threshold reaches it.
    Rows without an id and repeated rows each get their own result. Other columns are ignored.
    """
    rows = [
        gram
        for number, template in enumerate(templates)
        for gram in _grams(number, template, gram_words)
    ]
    if not rows:
        raise ValueError("there is no template to look for")
    widths = sorted({width for _, _, _, width, _, _ in rows})
    scanned = stored(
        _find_ngram_hits(
            docs, literal_table(docs.sparkSession, rows, _NGRAM_SCHEMA), widths
        )
    )
    hits = scanned.select(*_DOC_KEY_COLUMNS, "place", "words", F.inline("positions"))
    spans = _verify_matches(
        _merge_diagonals(_count_diagonal_votes(hits), max_shift), min_similarity
    )
    found = spans.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    every_row = scanned.filter("place = 0").select(*_DOC_KEY_COLUMNS, "n_words")
    matches = F.coalesce(
        _filter_best_matches(F.col("matches")), F.array().cast(MATCH_SCHEMA)
    )
    return (
        join_lookup(every_row, found.hint("merge"), _DOC_KEY_COLUMNS)
        .select("doc_id", "n_words", matches.alias("matches"))
        .withColumn("labels", F.sort_array(F.array_distinct("matches.label")))
        .withColumn("score", F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)))
    )


def _grams(number: int, template: Template, gram_words: int) -> list[tuple]:
    words = re.findall(
        WORD_PATTERN,
        template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    width = min(gram_words, len(words))
    if width < 1:
        raise ValueError(f"the template {template} gives no run of words")
    offsets = range(len(words) - width + 1)
    return [
        (number, template.label, len(words), width, at, words[at : at + width])
        for at in offsets
    ]


def _find_ngram_hits(
    docs: DataFrame, grams: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """The `words` from each `place` that has `positions` in templates. Place 0 stands for its row anyway."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    shifted = [
        F.slice("words", n + 1, F.size("words")).alias(f"word_{n}")
        for n in range(max(widths))
    ]
    run = [F.col(f"run.word_{n}") for n in range(max(widths))]
    places = docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), words.alias("words")
    )
    places = places.withColumn("n_words", F.size("words").cast("long")).select(
        *_DOC_KEY_COLUMNS,
        "n_words",
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "run"),
    )
    for width in widths:
        index = grams.filter(F.col("width") == width).groupBy(
            F.xxhash64("gram").alias(f"hash_{width}")
        )
        index = index.agg(
            F.collect_list(F.struct(*grams.columns)).alias(f"positions_{width}")
        )
        places = places.join(
            measured(index), F.xxhash64(*run[:width]) == F.col(f"hash_{width}"), "left"
        )
    lists = [f"positions_{width}" for width in widths]
    return places.filter(
        (F.zeroifnull("place") == 0) | F.coalesce(*lists).isNotNull()
    ).select(
        *_DOC_KEY_COLUMNS,
        "n_words",
        F.zeroifnull("place").alias("place"),
        F.when(F.coalesce(*lists).isNotNull(), F.array(*run)).alias("words"),
        F.flatten(F.array(*(F.coalesce(name, F.array()) for name in lists))).alias(
            "positions"
        ),
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """The `votes` of each `diagonal`, at most one for each run of the template."""
    vote = F.struct(
        "place", "offset", F.slice("words", 1, F.col("width")).alias("words"), "gram"
    )
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    return hits.groupBy(*_PAIR_KEY_COLUMNS, diagonal).agg(
        F.collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """The `votes` of each band of neighbouring diagonals. One that has every vote is a band of its own."""
    unanimous = F.size("votes") == F.col("length") - F.col("width") + 1
    ascending = Window.partitionBy(*_PAIR_KEY_COLUMNS, "unanimous").orderBy("diagonal")
    reach = F.least(F.lit(max_shift), F.expr("length DIV 4"))
    joins = ~F.col("unanimous") & (
        F.col("diagonal") - F.lag("diagonal").over(ascending) <= reach
    )
    return (
        diagonals.withColumn("unanimous", unanimous)
        .withColumn("opens", ~joins.eqNullSafe(True))
        .withColumn("band", F.count_if("opens").over(ascending))
        .groupBy(*_PAIR_KEY_COLUMNS, "unanimous", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_matches(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Each `match`, from the votes whose words really are the template's and advance in both."""
    width = F.col("width")

    def progress(
        first: Column, end: Column, offset: Column, agreeing: Column
    ) -> Column:
        return F.struct(first, end, offset, agreeing).cast(
            "struct<first int, end int, offset int, agreeing int>"
        )

    def follow(span: Column, vote: Column) -> Column:
        end = vote["place"] + width
        offset = vote["offset"] + width
        gain = F.least(width, end - span["end"], offset - span["offset"])
        longer = progress(
            F.coalesce(span["first"], vote["place"]),
            end,
            offset,
            span["agreeing"] + gain,
        )
        return F.when((vote["words"] == vote["gram"]) & (gain > 0), longer).otherwise(
            span
        )

    n_words = F.col("span.end") - F.col("span.first")
    similarity = F.col("span.agreeing") / F.greatest("length", n_words)
    match = F.struct(
        F.col("span.first").cast("long").alias("first_word"),
        n_words.cast("long").alias("n_words"),
        "template",
        "label",
        similarity.alias("similarity"),
    )
    return (
        bands.withColumn(
            "span", F.aggregate("votes", progress(F.lit(None), *[F.lit(0)] * 3), follow)
        )
        .filter((F.col("span.agreeing") > 0) & (similarity >= min_similarity))
        .select(*_DOC_KEY_COLUMNS, match.alias("match"))
    )


def _filter_best_matches(matches: Column) -> Column:
    def stands(match: Column) -> Column:
        def beats(rival: Column) -> Column:
            ends = (each["first_word"] + each["n_words"] for each in (match, rival))
            overlap = F.least(*ends) - F.greatest(
                match["first_word"], rival["first_word"]
            )
            return (rival["similarity"] > match["similarity"]) & (
                2 * overlap > match["n_words"]
            )

        return (match["similarity"] == 1) | ~F.exists(matches, beats)

    return F.filter(matches, stands)
