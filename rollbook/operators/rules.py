"""Exact headcounts for any number of overlapping population rules at once.

Joining rows to rules would multiply the table by the number of rules. Instead, a bitmap index assigns
each rule one bit of a 64-bit word, with similar rules sharing words. A rule is indexed by the values of
its most selective column (its anchor), so a combination of values joins only to the words indexed by
one of those values. A combination matches the rules in the bitwise AND of its per-column masks, and a
person matches those in the bitwise OR of their rows' masks. Zero words are filtered out, so the cost
scales with the number of matching rules rather than the total number of rules.

The index is built on the executors, and the facts are scanned twice regardless of the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import column, columns
from rollbook.operators.counts import value_counts
from rollbook.operators.equijoin import equijoin
from rollbook.plans import measured, pin, pin_together, spread
from rollbook.plans.bounds import fits_broadcast

# A combination's matching words are collected into one row per page of this many rules.
RULES_PER_PAGE = 4096
# Approximate maximum number of words per task, used to choose the partition count when shuffling by id.
WORDS_PER_TASK = 2_000_000
_BITS_PER_WORD = 64


def count_by_rules(
    facts: DataFrame,
    rules: DataFrame,
    id_col: str | None = None,
    out: str = "headcount",
    rows_out: str | None = None,
) -> DataFrame:
    """Add to each rule the count of matching distinct non-null ids, or of matching rows without `id_col`.

    `rules` has one row per rule. Each array column that shares its name with a column of `facts`
    holds the allowed values for that column: a null element matches null, and a null array matches anything.
    `rows_out` also adds the row count. Duplicate rules are evaluated once, and the number of rules is unlimited.
    """
    dimensions = [
        name
        for name, dtype in rules.dtypes
        if dtype.startswith("array") and name in facts.columns
    ]
    if not dimensions:
        raise ValueError(
            "no list column of the rules is named like a column of the facts"
        )
    allowed_values = F.array(
        *(
            F.sort_array(F.array_distinct(c.cast("array<string>")))
            for c in columns(dimensions)
        )
    )
    keyed_rules, combinations = pin_together(
        rules.withColumn("_allowed", allowed_values),
        value_counts(facts, dimensions, out="_rows"),
    )
    index = _RuleIndex(
        keyed_rules.select("_allowed").distinct(), combinations, dimensions
    )
    output_cols = {out: F.zeroifnull("_people" if id_col else "_rows")}
    if rows_out:
        output_cols[rows_out] = F.zeroifnull("_rows")
    join_hint = _choose_join_strategy(index.rules.select("_allowed"))
    counts = _count_rule_matches(facts, dimensions, index.met(), id_col).join(
        index.rules.hint(join_hint), ["_word", "_bit"]
    )
    rule_counts = keyed_rules.join(
        counts.select("_allowed", "_people", "_rows").hint(join_hint),
        "_allowed",
        "left",
    )
    return rule_counts.withColumns(output_cols).drop("_allowed", "_people", "_rows")


class _RuleIndex:
    """Bitmap index that assigns each of the distinct `rules` a `_word` and `_bit` position."""

    def __init__(
        self, distinct: DataFrame, combinations: DataFrame, dimensions: Sequence[str]
    ):
        self._combinations = combinations
        self._dimensions = dimensions
        # Approximate cardinalities only affect anchor selection; the counts are the same for any anchor.
        cardinalities = combinations.agg(
            *map(F.approx_count_distinct, self._keys())
        ).first()
        selectivities = F.array(
            *(
                F.array_size(F.get("_allowed", i)) / max(n, 1)
                for i, n in enumerate(cardinalities)
            )
        )
        # The match-all rule uses a sentinel anchor one position past the last column.
        anchor = F.coalesce(
            F.array_position(selectivities, F.array_min(selectivities)) - 1,
            F.lit(len(dimensions)),
        )
        anchored_rules = distinct.withColumn("_anchor", anchor.cast("int"))
        sorted_rules = anchored_rules.orderBy(
            "_anchor", F.get("_allowed", "_anchor"), "_allowed"
        )
        self.rules = pin(
            sorted_rules.withColumn("_number", F.monotonically_increasing_id())
        ).selectExpr(
            "_allowed",
            "_anchor",
            f"_number DIV {RULES_PER_PAGE} AS _page",
            f"_number DIV {_BITS_PER_WORD} * {len(dimensions) + 1} + _anchor AS _word",
            f"int(_number % {_BITS_PER_WORD}) AS _bit",
        )

    def met(self) -> DataFrame:
        """Return the nonzero bitmasks of matching rules (`_met`) per value combination and `_word`."""
        entries, keys = pin(self._entries()), self._keys()
        join_hint = _choose_join_strategy(entries)
        anchors = entries.filter("_is_anchor").selectExpr(
            "_key", "_page", "_word", "_open", "_listed AS _met"
        )
        value_masks = entries.select("_word", "_key", "_listed").hint(join_hint)
        lookup_keys = F.explode(F.array(*keys, _key(F.lit(len(keys)), F.lit(None))))
        matches = (
            spread(self._combinations)
            .withColumn("_key", lookup_keys)
            .join(anchors.hint(join_hint), "_key")
        )
        for position, key in enumerate(keys):
            matches = matches.withColumn("_key", key).join(
                value_masks, ["_word", "_key"], "left"
            )
            matches = matches.withColumn(
                "_met", F.expr(f"_met & (nvl(_listed, 0) | _open[{position}])")
            )
            matches = matches.drop("_listed").filter("_met != 0")
        return matches.drop("_key", "_open")

    def _keys(self) -> list[Column]:
        return [
            _key(F.lit(position), value)
            for position, value in enumerate(columns(self._dimensions))
        ]

    def _entries(self) -> DataFrame:
        """Build rule bitmasks per word and value: explicit matches (`_listed`) and per-column wildcards (`_open`)."""
        rules = self.rules.withColumn("_mask", F.expr("shiftleft(1L, _bit)"))
        positions = range(len(self._dimensions))
        wildcard_masks = (
            F.expr(f"bit_or(if(_allowed[{position}] IS NULL, _mask, 0))")
            for position in positions
        )
        words = rules.groupBy("_word").agg(
            F.min("_page").alias("_page"), F.array(*wildcard_masks).alias("_open")
        )
        allowed_values = rules.selectExpr(
            "*", "posexplode(concat(_allowed, array(array(null)))) AS (_place, _values)"
        )
        return (
            allowed_values.withColumn("_value", F.explode("_values"))
            .groupBy("_word", _key(F.col("_place"), F.col("_value")).alias("_key"))
            .agg(
                F.bit_or("_mask").alias("_listed"),
                F.expr("bool_or(_place = _anchor) AS _is_anchor"),
            )
            .join(words.hint("merge"), "_word")
        )


def _key(place: Column, value: Column) -> Column:
    """Build a string join key from a column's position and value, or the position alone if the value is null."""
    return F.concat_ws(":", place.cast("string"), value.cast("string"))


def _choose_join_strategy(df: DataFrame) -> str:
    return "broadcast" if fits_broadcast(df) else "merge"


def _count_rule_matches(
    facts: DataFrame, dimensions: Sequence[str], matches: DataFrame, id_col: str | None
) -> DataFrame:
    """Aggregate the `_rows` and `_people` counts for each rule (`_word`, `_bit`) with at least one match."""
    if id_col is None:
        mask_counts = matches.selectExpr("_word", "_met", "_rows", "0 AS _people")
    else:
        pages = matches.groupBy(*columns(dimensions), "_rows", "_page")
        pages = pin(
            pages.agg(F.collect_list(F.struct("_word", "_met")).alias("_words"))
        )
        person_masks = _people(facts, dimensions, pages, id_col).selectExpr(
            "_word", "_met", "1 AS _people"
        )
        mask_counts = person_masks.unionByName(
            pages.select(F.inline("_words"), "_rows"), allowMissingColumns=True
        )
    sum_exprs = [F.sum(name).alias(name) for name in ("_rows", "_people")]
    return (
        mask_counts.groupBy("_word", "_met")
        .agg(*sum_exprs)
        .selectExpr("*", f"explode(sequence(0, {_BITS_PER_WORD - 1})) AS _bit")
        .filter("bit_get(_met, _bit) = 1")
        .groupBy("_word", "_bit")
        .agg(*sum_exprs)
    )


def _people(
    facts: DataFrame, dimensions: Sequence[str], pages: DataFrame, id_col: str
) -> DataFrame:
    """Return, per person and `_word`, the bitmask of rules matched by any of their rows (`_met`)."""
    n_words = pages.agg(F.sum(F.col("_rows") * F.size("_words"))).first()[0] or 0
    n_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        n_words // WORDS_PER_TASK + 1,
    )
    facts_with_id = facts.filter(column(id_col).isNotNull())
    facts_with_id = facts_with_id.select(
        column(id_col).alias("_id"), *columns(dimensions)
    ).distinct()
    id_pages = equijoin(
        facts_with_id, measured(pages.drop("_rows")), dimensions
    ).select("_id", "_page", "_words")
    words = id_pages.repartition(n_partitions, "_id", "_page").select(
        "_id", "_page", F.inline("_words")
    )
    return words.groupBy("_id", "_page", "_word").agg(F.bit_or("_met").alias("_met"))
