"""Repair conversation structure with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. The
states of this grammar before and after each turn are the nodes of a lattice, and the edits are its arcs.
The `auction` module finds the shortest path.

Conversations are first split by size. Those that fit in a single auction run are collected into an array and
repaired after one shuffle. The rest are numbered, diagnosed and solved across tasks, so any length works.
"""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.auction import shortest_path_choices, find_shortest_paths
from rollbook.llm.stages import stored
from rollbook.operators import join_inner, join_lookup, number_within_group
from rollbook.operators.equijoin import equijoin
from rollbook.plans import measured

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE = "Delete"
INSERT = "Insert"
KEEP = "Keep"
REROLE = "Rerole"

_START, _PROMPTED, _ASKED, _ANSWERED = _STATES = range(4)
# The grammar as a transition table: (state, role initial) -> next state.
_TRANSITIONS = {
    (_START, "s"): _PROMPTED,
    (_START, "u"): _ASKED,
    (_PROMPTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_END = "end"
_UNKNOWN_ROLE = "?"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ARCS = "array<struct<source int, target int, cost long, edits array<struct<edit string, role string>>>>"
_KEY_COLUMNS = ["conv_id", "place"]
_SOLUTION_COLUMNS = [
    *_KEY_COLUMNS,
    "turn",
    "old_role",
    "text",
    "fault",
    "illegal",
    "kind",
    "choice",
]
_MAX_COLLECTED_BYTES = 2**22


@dataclass(frozen=True)
class EditCosts:
    """Positive integer costs for each edit type. `truncated` is the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), run_turns: int = 32
) -> DataFrame:
    """Find the minimum-cost edits that make rows of `conv_id`, `turn`, `role` and `text` valid conversations.

    The output has one row per `edit`, sequenced by `place` and `step`, with its `cost` and the resulting
    `role` and `text`. Insertions have empty text. Other edits also include the input row's `turn`, `old_role`
    and first `fault`, and whether its role was `illegal` after the previous one. A turn is blank if it
    contains only whitespace, a duplicate if its role and text appeared earlier, and truncated unless it ends
    in `.`, `!` or `?`. Blank and duplicate turns are always deleted. Roles are matched on their first
    character. Ties go to the repair with the lexicographically smallest edit sequence.

    Turns are ordered by `turn` (nulls first), then by role and text, so a repeated row is a duplicate. Null
    roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Empty input
    produces no rows. Other columns are ignored. `run_turns` affects only the query plan, not the result.
    """
    if min(astuple(costs)) < 1:
        raise ValueError("edit costs must be positive")
    normalized_turns = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS old_role",
        "coalesce(string(text), '') AS text",
    )
    total_bytes = F.sum(F.octet_length("old_role") + F.octet_length("text"))
    is_long = (
        (F.count("*") >= run_turns) | (total_bytes > _MAX_COLLECTED_BYTES)
    ).alias("is_long")
    long_ids = stored(
        normalized_turns.groupBy("conv_id")
        .agg(is_long)
        .filter("is_long")
        .select("conv_id")
    )
    if long_ids.isEmpty():
        layers = _solve_collected(normalized_turns, costs)
    else:
        long_ids = measured(long_ids)
        short_convs, long_convs = (
            equijoin(normalized_turns, long_ids, "conv_id", how=how)
            for how in ("left_anti", "left_semi")
        )
        layers = _solve_collected(short_convs, costs).union(
            _solve_in_runs(stored(long_convs), costs, run_turns)
        )
    selected_edits = _arcs_by_kind(costs)[F.col("kind")][F.col("choice")]["edits"]
    edits = layers.select("*", F.posexplode(selected_edits).alias("step", "made"))

    edit = F.col("made.edit")
    source_cols = [
        F.when(edit != INSERT, F.col(name)).alias(name)
        for name in ("turn", "old_role", "fault", "illegal")
    ]
    truncation_penalty = F.when(F.col("fault") == TRUNCATED, costs.truncated).otherwise(
        0
    )
    cost = F.when(edit == INSERT, costs.insert).when(edit == DELETE, costs.delete)
    cost = cost.when(edit == REROLE, costs.rerole + truncation_penalty).otherwise(
        truncation_penalty
    )
    return edits.select(
        *_KEY_COLUMNS,
        "step",
        edit,
        cost.cast("long").alias("cost"),
        F.coalesce("made.role", "old_role").alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"),
        *source_cols,
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Apply the edits and return the repaired conversations, with `turn` renumbered from 0."""
    repaired_turns = edits.filter(F.col("edit") != DELETE).select(
        *_KEY_COLUMNS, "step", "role", "text"
    )
    numbered_turns = number_within_group(
        repaired_turns, "conv_id", ["place", "step"], "turn"
    )
    return numbered_turns.selectExpr("conv_id", "turn - 1 AS turn", "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize each conversation's turn number `gaps`, faults, `illegal` roles and total repair `cost`."""
    return edits.groupBy("conv_id").agg(
        F.zeroifnull(
            F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        ).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def _solve_collected(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Solve short conversations, returning one row per layer with its diagnostics and arc `choice`."""
    turns = F.col("turns")

    def diagnose_turn(turn: Column, index: Column) -> Column:
        role, text = turn["old_role"], turn["text"]
        prev_turns = F.slice(turns, 1, index)
        is_duplicate = F.exists(
            prev_turns,
            lambda other: (other["old_role"] == role) & (other["text"] == text),
        )
        return F.struct(
            *_diagnostic_columns(
                role,
                _last_non_space_char(text),
                is_duplicate,
                F.get(turns, index - 1)["old_role"],
            )
        )

    conversations = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "old_role", "text"))).alias(
            "turns"
        )
    )
    kinds = F.array_append(F.col("findings.kind"), _END)
    arcs = {
        kind: [(a["source"], a["target"], a["cost"]) for a in _build_arcs(kind, costs)]
        for kind in _list_layer_kinds()
    }
    solved = conversations.withColumn(
        "findings", F.transform(turns, diagnose_turn)
    ).withColumns({"kind": kinds, "choice": shortest_path_choices(kinds, arcs)})
    layers = F.posexplode_outer(
        F.arrays_zip("turns", "findings", "kind", "choice")
    ).alias("place", "layer")
    fields = ("turns.*", "findings.fault", "findings.illegal", "kind", "choice")
    return solved.select("conv_id", layers).select(
        "conv_id", F.col("place").cast("long"), *(f"layer.{field}" for field in fields)
    )


def _solve_in_runs(df: DataFrame, costs: EditCosts, run_turns: int) -> DataFrame:
    """Like `_solve_collected`, for any length. No task holds more than one run of a conversation."""
    sort_keys = [F.isnotnull("turn"), "turn", "old_role", "text"]
    df = number_within_group(df, "conv_id", sort_keys, "place", size_col="size")
    df = df.withColumn("place", F.col("place") - 1)
    layers = stored(_add_end_layers(_diagnose_turns(df)))
    arcs = _arcs_by_kind(costs)[F.col("kind")].alias("arcs")
    paths = find_shortest_paths(
        layers.select(F.col("conv_id").alias("lattice"), "place", "size", arcs),
        run_turns,
    )
    solved = join_inner(
        layers,
        paths.withColumnRenamed("lattice", "conv_id").hint("merge"),
        _KEY_COLUMNS,
    )
    return join_lookup(solved, df.hint("merge"), _KEY_COLUMNS, "text").select(
        *_SOLUTION_COLUMNS
    )


def _last_non_space_char(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(_WHITE_SPACE)), F.lit(1))


def _diagnostic_columns(
    role: Column, last_char: Column, is_duplicate: Column, prev_role: Column
) -> list[Column]:
    """Return a turn's first `fault`, its `illegal` role flag, and the layer `kind` that selects its arcs."""
    initial, prev_initial = (F.substring(col, 1, 1) for col in (role, prev_role))
    fault = (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    is_illegal = F.coalesce(
        ~F.concat(prev_initial, initial).isin(*_VALID_ROLE_PAIRS), F.lit(False)
    )
    kind = F.concat_ws(
        " ", F.when(initial.isin(*"sua"), initial).otherwise(_UNKNOWN_ROLE), fault
    )
    return [fault.alias("fault"), is_illegal.alias("illegal"), kind.alias("kind")]


def _diagnose_turns(df: DataFrame) -> DataFrame:
    """Add diagnostic columns to the numbered turns and drop their text."""
    hashed_turns = stored(
        df.withColumns(
            {
                "last": _last_non_space_char(F.col("text")),
                "text": F.unhex(F.sha2("text", 256)),
            }
        )
    )
    first_seen = hashed_turns.groupBy("conv_id", "old_role", "text").agg(
        F.min("place").alias("place")
    )
    first_seen = first_seen.select(*_KEY_COLUMNS, F.lit(True).alias("is_first"))
    prev_roles = hashed_turns.selectExpr(
        "conv_id", "place + 1 AS place", "old_role AS before"
    )
    diagnostics = _diagnostic_columns(
        F.col("old_role"), F.col("last"), F.isnull("is_first"), F.col("before")
    )
    return join_lookup(
        join_lookup(hashed_turns, first_seen.hint("merge"), _KEY_COLUMNS),
        prev_roles.hint("merge"),
        _KEY_COLUMNS,
    ).select(*_KEY_COLUMNS, "size", "turn", "old_role", *diagnostics)


def _add_end_layers(df: DataFrame) -> DataFrame:
    """Append an end layer to each conversation so that missing turns can be inserted after the last turn."""
    layer_offset = F.explode(
        F.sequence(F.lit(0), (F.col("place") + 1 == F.col("size")).cast("int"))
    )
    updated_cols = {
        "place": F.col("place") + F.col("extra"),
        "size": F.col("size") + 1,
        "kind": F.when(F.col("extra") == 1, _END).otherwise(F.col("kind")),
    }
    return df.withColumn("extra", layer_offset).withColumns(updated_cols).drop("extra")


def _list_layer_kinds() -> list[str]:
    kinds = [
        f"{initial} {fault}".strip()
        for initial in (*"sua", _UNKNOWN_ROLE)
        for fault in ("", *FAULTS)
    ]
    return [*kinds, _END]


def _arcs_by_kind(costs: EditCosts) -> Column:
    arcs = {kind: _build_arcs(kind, costs) for kind in _list_layer_kinds()}
    return F.from_json(F.lit(json.dumps(arcs)), f"map<string, {_ARCS}>")


def _build_arcs(kind: str, costs: EditCosts) -> list[dict]:
    """Build a layer's minimum-cost arc for each pair of states: any insertions, then an edit of the turn.

    At most two insertions are tried, as a third reaches the same state as the first. Arcs are sorted by edits.
    """
    initial, _, fault = kind.partition(" ")
    truncation_penalty = costs.truncated * (fault == TRUNCATED)
    candidates = []
    for source in _STATES:
        state, insertions = source, []
        for _ in range(3):
            expected_role = "assistant" if state == _ASKED else "user"
            next_state = _TRANSITIONS[state, expected_role[0]]
            insert_cost = len(insertions) * costs.insert
            if kind != _END:
                candidates.append(
                    (
                        insert_cost + costs.delete,
                        [*insertions, (DELETE, None)],
                        source,
                        state,
                    )
                )
            elif state in (_START, _ANSWERED):
                candidates.append((insert_cost, insertions, source, _START))
            if kind != _END and fault not in (BLANK, DUPLICATE):
                candidates.append(
                    (
                        insert_cost + costs.rerole + truncation_penalty,
                        [*insertions, (REROLE, expected_role)],
                        source,
                        next_state,
                    )
                )
                if keep_state := _TRANSITIONS.get((state, initial)):
                    candidates.append(
                        (
                            insert_cost + truncation_penalty,
                            [*insertions, (KEEP, None)],
                            source,
                            keep_state,
                        )
                    )
            state = next_state
            insertions = [*insertions, (INSERT, expected_role)]
    best_arcs = {
        (source, target): (edits, cost)
        for cost, edits, source, target in sorted(candidates, reverse=True)
    }
    return [
        {
            "source": source,
            "target": target,
            "cost": cost,
            "edits": [{"edit": edit, "role": role} for edit, role in edits],
        }
        for (source, target), (edits, cost) in sorted(
            best_arcs.items(), key=lambda arc: arc[1]
        )
    ]
