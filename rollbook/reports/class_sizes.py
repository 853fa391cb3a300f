"""Reports on class size changes between two terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.codes import SIZE_BANDS
from rollbook.functions import format_summary, ordinal_rank
from rollbook.functions.logic import level_from_rank
from rollbook.operators import (
    change_summary,
    crosstab_counts,
    desc,
    drop_null_rows,
    filter_in,
    head_rows,
    net_movement,
    stack_tables,
    top_movers,
    transition_matrix,
)
from rollbook.plans import pin
from rollbook.sources import read_table
from rollbook.storage import Outputs

BEFORE, AFTER = "2024 Fall", "2025 Fall"


def get_class_band_transitions(
    sections: DataFrame,
    before: str = BEFORE,
    after: str = AFTER,
    bands: Sequence[str] = SIZE_BANDS,
    lexicographic: bool = False,
) -> DataFrame:
    """Return the `from_band` and `to_band` of every class taught in both terms.

    A class takes the band of its largest section, or null if no section has a band in `bands`.
    `lexicographic` uses the band that sorts last as a string instead, to reproduce legacy reports.
    """
    band = F.col("size_band")
    sort_key = (
        band if lexicographic else F.coalesce(ordinal_rank(band, bands), F.lit(-1))
    )

    def get_max_band(term: str) -> Column:
        return F.max(F.when(F.col("term_desc") == term, sort_key))

    rows = drop_null_rows(
        filter_in(sections, "term_desc", [before, after]), ["class_title", "size_band"]
    )
    transitions = (
        rows.groupBy("class_title")
        .agg(
            get_max_band(before).alias("from_band"),
            get_max_band(after).alias("to_band"),
        )
        .dropna()
    )
    if lexicographic:
        return transitions
    return transitions.withColumns(
        {name: level_from_rank(name, bands) for name in ("from_band", "to_band")}
    )


def class_size_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before: str = BEFORE,
    after: str = AFTER,
    top: int = 20,
) -> DataFrame:
    """Build a transition matrix of class counts between size bands.

    Writes the matrix in wide format and the most frequent transitions.
    """
    transitions = get_class_band_transitions(
        read_table(spark, data_dir, "class_sections"), before, after
    )
    matrix = pin(transition_matrix(transitions, "from_band", "to_band", SIZE_BANDS))
    band_order = [ordinal_rank(name, SIZE_BANDS) for name in ("from_band", "to_band")]
    crosstab = crosstab_counts(matrix, "from_band", "to_band", SIZE_BANDS, weight="n")
    top_transitions = head_rows(
        matrix.filter("n > 0"), top, [desc("n"), *band_order], "rank_no"
    )
    out = Outputs(spark, output_dir, "class_size_transitions")
    out.together(
        lambda: out.csv("matrix", crosstab, order_by=band_order[0]),
        lambda: out.csv("top_transitions", top_transitions),
    )
    return matrix


def class_size_change_summary(
    spark: SparkSession, data_dir: str, *, before: str = BEFORE, after: str = AFTER
) -> DataFrame:
    """Count the classes that grew, shrank or kept their size band, with a summary sentence per outcome."""
    transitions = get_class_band_transitions(
        read_table(spark, data_dir, "class_sections"), before, after
    )
    return change_summary(transitions, "from_band", "to_band", SIZE_BANDS).withColumn(
        "sentence", format_summary("{outcome}: {n:,} classes ({portion:.1%})")
    )


def class_size_top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = BEFORE,
    after: str = AFTER,
    top: int = 20,
) -> DataFrame:
    """List the classes with the largest increases and decreases in size band."""
    transitions = get_class_band_transitions(
        read_table(spark, data_dir, "class_sections"), before, after
    )
    band_change = ordinal_rank("to_band", SIZE_BANDS) - ordinal_rank(
        "from_band", SIZE_BANDS
    )
    changes = transitions.withColumn("band_change", band_change)
    rankings = {
        direction: top_movers(changes, "class_title", "band_change", top, direction)
        for direction in ("increase", "decrease")
    }
    return stack_tables(rankings, "direction").select(
        "direction", "rank_no", *changes.columns
    )


def class_size_net_movement(
    spark: SparkSession, data_dir: str, *, before: str = BEFORE, after: str = AFTER
) -> DataFrame:
    """Count the continuing classes per size band in each term, with the net change."""
    transitions = get_class_band_transitions(
        read_table(spark, data_dir, "class_sections"), before, after
    )
    return net_movement(
        transitions, "from_band", "to_band", SIZE_BANDS
    ).withColumnsRenamed({"label": "size_band", "rank": "band_rank"})
