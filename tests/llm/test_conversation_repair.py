"""Tests for conversation repair. All conversations are synthetic."""

import math
import random
from dataclasses import astuple
from itertools import product

import pytest
from pyspark.sql import functions as F

from rollbook.llm.auction import AuctionSolver, find_shortest_paths
from rollbook.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    apply_edits,
)
from rollbook.llm.queries import compute_repair_digests
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import EDGE_CASE_TEXTS, find_min_cost_repair, repair_summary

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def random_lattice(rng, num_layers):
    return [
        [(rng.randrange(3), rng.randrange(3), rng.randrange(3)) for _ in range(5)]
        for _ in range(num_layers)
    ]


def brute_force_best_path(layers, origin, destination):
    best = (math.inf, [])
    for path in product(*(range(len(arcs)) for arcs in layers)):
        sources, targets, costs = zip(
            *(arcs[arc_index] for arcs, arc_index in zip(layers, path))
        )
        if (origin, *targets) == (*sources, destination):
            best = min(best, (sum(costs), list(path)))
    return best


@pytest.mark.parametrize("seed", range(30))
def test_auction_converges_to_feasible_prices_and_first_shortest_path(seed):
    layers = random_lattice(random.Random(seed), 5)
    solver = AuctionSolver(layers, 2)
    for origin in range(3):
        cost = solver.converge(origin)
        path = solver.trace(origin) if cost < math.inf else []
        assert (cost, path) == brute_force_best_path(layers, origin, 2)
    for arcs, prices, next_prices in zip(layers, solver.prices, solver.prices[1:]):
        assert all(
            prices[source] <= cost + next_prices[target]
            for source, target, cost in arcs
        )


def test_chunked_shortest_paths_match_full_lattice_search(table):
    rng = random.Random(0)
    lattices = {
        lattice_id: random_lattice(rng, rng.randint(1, 5))
        for lattice_id in [None, *range(60)]
    }
    rows = [
        (lattice_id, n, len(layers), arcs)
        for lattice_id, layers in lattices.items()
        for n, arcs in enumerate(layers)
    ]
    schema = "lattice long, place long, size long, arcs array<struct<source int, target int, cost long>>"
    expected = [
        (lattice_id, *step)
        for lattice_id, layers in lattices.items()
        for step in enumerate(brute_force_best_path(layers, 0, 0)[1])
    ]
    assert_rows_equal(find_shortest_paths(table(schema, *rows), run_layers=2), expected)


def test_repair_returns_expected_edits_and_ignores_extra_columns(table):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "assistant", "Hello! \n"),
        (7, 2, "user", "Why?"),
        (7, 3, "user", "Why?"),
        (7, 5, "tool", "Because"),
        (7, 6, "user", " \t"),
    ]
    conflicting_cols = {
        name: F.lit("?")
        for name in ("place", "size", "edit", "fault", "old_role", "_range")
    }
    edits_df = repair_conversations(
        table(TURNS_SCHEMA, *rows).withColumns(conflicting_cols)
    )
    assert_rows_equal(
        edits_df.drop("conv_id"),
        [
            (0, 0, "Keep", 0, "system", "Be brief.", 0, "system", None, False),
            (1, 0, "Insert", 2, "user", "", None, None, None, None),
            (1, 1, "Keep", 0, "assistant", "Hello! \n", 1, "assistant", None, True),
            (2, 0, "Keep", 0, "user", "Why?", 2, "user", None, False),
            (3, 0, "Delete", 3, "user", "Why?", 3, "user", "duplicate", True),
            (4, 0, "Rerole", 3, "assistant", "Because", 5, "tool", "truncated", True),
            (5, 0, "Delete", 3, "user", " \t", 6, "user", "blank", True),
        ],
    )
    expected_roles = ["system", "user", "assistant", "user", "assistant"]
    assert_rows_equal(
        apply_edits(edits_df).select("turn", "role"), enumerate(expected_roles)
    )


def test_short_and_edge_case_conversations_match_brute_force(table):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    conversations = {
        conv_id: [
            (turn, role, text.format(turn)) for turn, (role, text) in enumerate(turns)
        ]
        for conv_id, turns in enumerate(
            turns for size in range(5) for turns in product(turn_templates, repeat=size)
        )
    }
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "User", "", None]
    texts = [*EDGE_CASE_TEXTS, "ok.", "ok?\r\n", "no!\xa0"]
    for conv_id in [None, *range(-40, 0)]:
        turn_numbers = rng.choices([None, *range(-3, 9)], k=12)
        conversations[conv_id] = [
            (turn, rng.choice(roles), rng.choice(texts)) for turn in turn_numbers
        ] * 2
    conversations[-50] = [
        (0, "user", "é" * 1_000_000),
        (1, "assistant", "." + " " * 1_000_000),
    ]
    conversations[-51] = [
        (2 * n, rng.choice(roles), f"{rng.randrange(3000)}.") for n in range(1500)
    ]

    turns_df = table(
        TURNS_SCHEMA,
        *((conv_id, *row) for conv_id, rows in conversations.items() for row in rows),
    )
    digests_df = compute_repair_digests(
        turns_df, table("conv_id long", *((conv_id,) for conv_id in conversations))
    )
    assert_rows_equal(
        digests_df,
        [(conv_id, *repair_summary(rows)) for conv_id, rows in conversations.items()],
    )


def test_chunked_and_unchunked_repairs_match_on_edge_cases(table):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "User", "", None]
    texts = [*EDGE_CASE_TEXTS, "ok.", "ok?\r\n", "no!\xa0"]
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(40)]
        for turn in rng.choices([None, *range(-3, 9)], k=12)
    ]
    turns_df = table(TURNS_SCHEMA, *rows, *rows)
    unchunked_df = repair_conversations(turns_df)
    plan = get_physical_plan(unchunked_df)
    assert "Join" not in plan and plan.count("hashpartitioning") == 1
    assert_rows_equal(
        repair_conversations(turns_df, run_turns=5), unchunked_df.collect()
    )


def test_repair_minimizes_custom_edit_costs(table):
    rng = random.Random(2)
    costs = EditCosts(rerole=4, delete=7, insert=1, truncated=5)
    roles = ["system", "user", "assistant"]
    conversations = [
        [(rng.choice(roles), f"{n}{rng.choice('..,')}") for n in range(1 + conv_id % 9)]
        for conv_id in range(200)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    edits = (
        repair_conversations(table(TURNS_SCHEMA, *rows), costs, run_turns=4)
        .orderBy("place", "step")
        .collect()
    )
    for conv_id, turns in enumerate(conversations):
        conv_edits = [row for row in edits if row.conv_id == conv_id]
        repaired = [(row.role, row.text) for row in conv_edits if row.edit != "Delete"]
        actual = (
            sum(row.cost for row in conv_edits),
            "".join(row.edit[0] for row in conv_edits),
            repaired,
        )
        assert actual == find_min_cost_repair(turns, *astuple(costs))


def test_empty_input_returns_no_rows_and_zero_edit_cost_raises(table):
    assert compute_repair_digests(table(TURNS_SCHEMA), table(TURNS_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="positive"):
        repair_conversations(table(TURNS_SCHEMA), EditCosts(insert=0))
