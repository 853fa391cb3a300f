"""Table operators. Each takes and returns DataFrames, so they chain with `df.transform`."""

from rollbook.operators.compare import (
    diff_groups,
    diff_snapshots,
    distinct_rows,
    split_peer_groups,
    stack_tables,
    tables_equal,
    union_keys,
)
from rollbook.operators.counts import (
    count_duplicates,
    count_unique,
    count_where,
    dense_counts,
    distinct_values,
    frequency_table,
    profile_columns,
    value_counts,
    with_totals,
)
from rollbook.operators.dedupe import (
    dedupe_by_position,
    dedupe_by_priority,
    dedupe_by_value,
    dedupe_ignoring,
    flag_all_duplicates,
    flag_variants,
)
from rollbook.operators.filters import (
    drop_null_rows,
    filter_compare,
    filter_excluding,
    filter_in,
    filter_population,
    prune_zero_rows,
)
from rollbook.operators.graphs import connected_groups, shortest_depths
from rollbook.operators.joins import (
    align_by_position,
    carry_annotations,
    check_references,
    join_anti,
    join_crosswalk,
    join_inner,
    join_left,
    join_lookup,
    join_outer,
    join_semi,
    join_streamed_lookup,
    join_with_indicator,
    lookup_first,
    mark_membership,
)
from rollbook.operators.nearest import best_matches
from rollbook.operators.numbering import (
    assign_pseudonyms,
    number_rows,
    number_within_group,
    pseudonymize,
)
from rollbook.operators.ordering import (
    head_rows,
    pin_first,
    sort_rows,
    sort_within_blocks,
    top_groups,
    top_movers,
)
from rollbook.operators.pairing import pair_rows
from rollbook.operators.projections import (
    conform_to_template,
    first_populated_group,
    overwrite_where,
    project,
    prune_zero_columns,
    rename_by_rule,
    rename_columns,
    rename_positional,
    round_numeric,
    select_matching,
    trim_strings,
    with_constants,
)
from rollbook.operators.reshape import (
    collapse_repeats,
    crosstab_counts,
    numbered_columns,
    numbered_lines,
    pivot_mean,
    split_column_families,
    spread_repeats,
    transpose_table,
    unpivot_years,
    wide_lines,
)
from rollbook.operators.rules import count_by_rules
from rollbook.operators.similarity import join_similar, letter_grams
from rollbook.operators.skew import hot_keys, salted_join
from rollbook.operators.sort_keys import asc, desc, first_by
from rollbook.operators.transitions import (
    change_summary,
    net_movement,
    pair_periods,
    transition_matrix,
)

__all__ = [
    "align_by_position",
    "asc",
    "assign_pseudonyms",
    "best_matches",
    "carry_annotations",
    "change_summary",
    "check_references",
    "collapse_repeats",
    "conform_to_template",
    "connected_groups",
    "count_by_rules",
    "count_duplicates",
    "count_unique",
    "count_where",
    "crosstab_counts",
    "dedupe_by_position",
    "dedupe_by_priority",
    "dedupe_by_value",
    "dedupe_ignoring",
    "dense_counts",
    "desc",
    "diff_groups",
    "diff_snapshots",
    "distinct_rows",
    "distinct_values",
    "drop_null_rows",
    "filter_compare",
    "filter_excluding",
    "filter_in",
    "filter_population",
    "first_by",
    "first_populated_group",
    "flag_all_duplicates",
    "flag_variants",
    "frequency_table",
    "head_rows",
    "hot_keys",
    "join_anti",
    "join_crosswalk",
    "join_inner",
    "join_left",
    "join_lookup",
    "join_outer",
    "join_semi",
    "join_streamed_lookup",
    "join_similar",
    "join_with_indicator",
    "letter_grams",
    "lookup_first",
    "mark_membership",
    "net_movement",
    "number_rows",
    "number_within_group",
    "numbered_columns",
    "numbered_lines",
    "overwrite_where",
    "pair_periods",
    "pair_rows",
    "pin_first",
    "pivot_mean",
    "profile_columns",
    "project",
    "prune_zero_columns",
    "prune_zero_rows",
    "pseudonymize",
    "rename_by_rule",
    "rename_columns",
    "rename_positional",
    "round_numeric",
    "salted_join",
    "select_matching",
    "shortest_depths",
    "sort_rows",
    "sort_within_blocks",
    "split_column_families",
    "split_peer_groups",
    "spread_repeats",
    "stack_tables",
    "tables_equal",
    "top_groups",
    "top_movers",
    "transition_matrix",
    "transpose_table",
    "trim_strings",
    "union_keys",
    "unpivot_years",
    "value_counts",
    "wide_lines",
    "with_constants",
    "with_totals",
]
