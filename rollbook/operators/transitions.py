"""Period-over-period transitions between ordered categories."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import ordinal_rank
from rollbook.functions.names import Names, column, columns, quoted
from rollbook.operators.counts import count_where, reindex_counts, value_counts
from rollbook.operators.filters import drop_null_rows, filter_in
from rollbook.operators.reshape import single_value_or_fail
from rollbook.plans import literal_table


def pair_periods(
    df: DataFrame,
    key_cols: Names,
    period_col: str,
    value_col: str,
    periods: Sequence[str],
) -> DataFrame:
    """Pivot `value_col` into one column per period, keeping entities with a non-null value in every period.

    The job fails if an entity has multiple rows in a period, so deduplicate first.
    """
    wide_df = (
        filter_in(df, period_col, periods)
        .groupBy(*columns(key_cols))
        .pivot(quoted(period_col), list(periods))
        .agg(
            single_value_or_fail(
                value_col, f"an entity has several rows for one {period_col}"
            )
        )
    )
    return drop_null_rows(wide_df, [str(name) for name in periods])


def transition_matrix(
    pairs: DataFrame,
    before: str,
    after: str,
    domain: Sequence[str],
    transitions: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Return the count `n` for every label pair, or only the given `transitions`, including zero counts."""
    schema = f"{quoted(before)} string, {quoted(after)} string"
    label_pairs = literal_table(
        pairs.sparkSession, transitions or product(domain, repeat=2), schema
    )
    valid_pairs = filter_in(filter_in(pairs, before, domain), after, domain)
    return label_pairs.join(
        value_counts(valid_pairs, [before, after]), [before, after], "left"
    ).fillna(0, "n")


def change_summary(
    pairs: DataFrame, before: str, after: str, levels: Sequence[str]
) -> DataFrame:
    """Return the entity count `n` and `portion` per outcome: `total`, `grew`, `shrank` and `no change`.

    Entities with a label outside `levels` count only toward the total.
    """
    change = F.col("change")
    outcomes = {"grew": change > 0, "shrank": change < 0, "no change": change == 0}
    rank_delta = ordinal_rank(after, levels) - ordinal_rank(before, levels)
    counts = count_where(
        pairs.select(rank_delta.alias("change")), {"total": F.lit(True), **outcomes}
    )
    return counts.unpivot("n_rows", None, "outcome", "n").select(
        "outcome", "n", F.try_divide("n", "n_rows").alias("portion")
    )


def net_movement(
    pairs: DataFrame, before: str, after: str, domain: Sequence[str]
) -> DataFrame:
    """Return each `label` with its `rank`, the counts `n_before` and `n_after`, and their `difference`."""
    long_df = pairs.unpivot([], [column(before), column(after)], "period", "label")
    conditions = {
        "n_before": F.col("period") == before,
        "n_after": F.col("period") == after,
    }
    counts = count_where(
        filter_in(long_df, "label", domain), conditions, by="label"
    ).drop("n_rows")
    return reindex_counts(counts, "label", domain).withColumn(
        "difference", F.col("n_after") - F.col("n_before")
    )
