"""Tests for row pairing and set similarity joins against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.codes import OVERVIEW_SHEETS
from rollbook.operators.nearest import compute_term_bounds, compute_partial_scores
from rollbook.operators.similarity import find_candidate_pairs
from rollbook.operators.transport import solve_transport_problem
from rollbook.reports.comment_matching import comment_row_matching
from rollbook.reports.title_matches import match_titles
from tests.comparing import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)


def best_total(old_sets, new_sets):
    """Return the maximum total number of shared features over all one-to-one pairings."""
    smaller, larger = sorted((old_sets, new_sets), key=len)

    @cache
    def max_score(i, used_mask):
        if i == len(smaller):
            return 0
        available = (n for n in range(len(larger)) if not used_mask >> n & 1)
        return max(
            len(smaller[i] & larger[n]) + max_score(i + 1, used_mask | 1 << n)
            for n in available
        )

    return max_score(0, 0)


def test_transport_solution_is_feasible_and_optimal():
    for rng in map(random.Random, range(300)):
        sources, targets = (
            [set(rng.sample(range(7), 4)) for _ in range(size)] for size in (3, 4)
        )
        supply, demand = rng.choices([1, 2], k=3), [2, 2, *rng.choices([1, 2], k=2)]
        weights = np.array(
            [[len(source & target) for target in targets] for source in sources]
        )
        flows = solve_transport_problem(weights.__getitem__, supply, demand)
        assert sum(flows, Counter()) == dict(enumerate(supply))
        assert all(
            inflow.total() <= capacity for inflow, capacity in zip(flows, demand)
        )
        total = sum(
            weights[source, n] * amount
            for n in range(4)
            for source, amount in flows[n].items()
        )
        assert total == best_total(
            list(np.repeat(sources, supply)), list(np.repeat(targets, demand))
        )


def test_pair_rows_matches_brute_force_optimum(table):
    rng = random.Random(0)
    schema = "person int, id int, facts array<int>"

    def generate_rows():
        sizes = {person: rng.randrange(7) for person in [None, *range(200)]}
        rows = [
            (person, n, rng.choices(range(6), k=rng.randrange(5)))
            for person in sizes
            for n in range(sizes[person])
        ]
        return rows + [(-1, 0, None), (-1, 1, [None])]

    sides = generate_rows(), generate_rows()
    old, new = ({row[:2]: set(row[2] or ()) for row in rows} for rows in sides)
    pairs = collect_sorted_rows(
        ops.pair_rows(
            *(table(schema, *rows) for rows in sides), "person", "id", "facts"
        )
    )
    assert all(
        n_shared == len(old[person, a] & new[person, b])
        for person, a, b, n_shared in pairs
    )
    for person in [None, *range(-1, 200)]:
        old_sets, new_sets = (
            [facts for key, facts in side.items() if key[0] == person]
            for side in (old, new)
        )
        group = [pair for pair in pairs if pair[0] == person]
        assert (
            len(group)
            == len({p[1] for p in group})
            == len({p[2] for p in group})
            == min(len(old_sets), len(new_sets))
        )
        assert sum(pair[3] for pair in group) == best_total(old_sets, new_sets)
    shuffled_dfs = (table(schema, *reversed(rows)).repartition(7) for rows in sides)
    assert_rows_equal(ops.pair_rows(*shuffled_dfs, "person", "id", "facts"), pairs)


def test_pair_rows_is_optimal_for_skewed_placeholder_key(spark):
    # Synthetic data: every row changes between versions, and a third of the rows are duplicates.
    def build_version(version_no):
        facts_expr = f"array(string(if(id % 3 = 0, -1, id)), 'v{version_no}', if(id % 3 = 0 OR id = 1, 'x', 'y'))"
        return spark.range(60_000).selectExpr(
            "0 AS person", "id", f"{facts_expr} AS facts"
        )

    new_df = build_version(2).withColumn(
        "facts", F.expr("if(id % 3 = 0, array_remove(facts, 'x'), facts)")
    )
    pairs_df = ops.pair_rows(build_version(1), new_df, "person", "id", "facts")
    totals_df = pairs_df.agg(
        F.count_distinct("old_id"),
        F.count_distinct("new_id"),
        F.count("*"),
        F.sum("n_shared"),
    )
    assert_rows_equal(totals_df, [(60_000, 60_000, 60_000, 100_000)])


def test_comments_are_carried_to_matched_rows_or_reported(run, rough):
    source_rows = read_table_rows(rough, "error_rows")
    rows_by_id = {}
    facts_by_key = defaultdict(list)
    versions = {(row["report"], row["version_no"]) for row in source_rows}
    for row in (
        row
        for row in source_rows
        if row["sheet"].strip().lower() not in OVERVIEW_SHEETS
    ):
        cells = [(cell["header"], cell["content"]) for cell in row["cells"]]
        comments = [
            cell
            for cell in cells
            if "comments" in (cell[0] or "").lower() and cell[1] is not None
        ]
        row["facts"] = {
            c
            for c in cells
            if c[1] is not None and c not in comments and c[0] != "FAKeyint"
        }
        row["comment"] = comments[0][1] if comments else None
        row["person"] = (
            row["report"],
            row["sheet"],
            next((c[1] for c in cells if c[0] == "SOCSEC1"), None),
        )
        version_nos = [
            version_no for report, version_no in versions if report == row["report"]
        ]
        row["before"] = max(
            (n for n in version_nos if n < row["version_no"]), default=None
        )
        row["is_last"] = row["version_no"] == max(version_nos)
        rows_by_id[row["row_id"]] = row
        facts_by_key[row["person"], row["version_no"]].append(row["facts"])

    result_df, out = run(comment_row_matching)
    matches, totals = result_df.collect(), Counter()
    assert sorted(match.row_id for match in matches) == sorted(
        n for n in rows_by_id if rows_by_id[n]["before"] is not None
    )
    for match in (match for match in matches if match.old_row_id is not None):
        row, old_row = rows_by_id[match.row_id], rows_by_id[match.old_row_id]
        assert (old_row["person"], old_row["version_no"]) == (
            row["person"],
            row["before"],
        )
        assert (match.n_shared, match.old_comment) == (
            len(row["facts"] & old_row["facts"]),
            old_row["comment"],
        )
        assert (
            match.state_id is not None
            and old_row.setdefault("taken_by", match.row_id) == match.row_id
        )
        totals[row["person"], row["version_no"]] += match.n_shared
    for match in matches:
        row = rows_by_id[match.row_id]
        old_sets, new_sets = (
            facts_by_key[row["person"], row[name]] for name in ("before", "version_no")
        )
        optimum = None if match.state_id is None else best_total(old_sets, new_sets)
        assert match.best_total == optimum and totals[
            row["person"], row["version_no"]
        ] == (optimum or 0)
    expected_uncarried = [
        (n,)
        for n, row in rows_by_id.items()
        if row["comment"] is not None and not row["is_last"] and "taken_by" not in row
    ]
    assert_rows_equal(
        out.read("uncarried_comments").select("row_id"), expected_uncarried
    )


@pytest.mark.parametrize("threshold", [0.2, 0.6, 1])
def test_similarity_join_matches_brute_force(table, threshold):
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 31)]
    item_lists = [
        rng.choices(range(30), weights, k=rng.randrange(14)) for _ in range(500)
    ]
    left_lists, right_lists = (
        [*half, None, [None, 1]] for half in (item_lists[:250], item_lists[250:])
    )
    expected = []
    for a, left in enumerate(set(items or ()) - {None} for items in left_lists):
        for b, right in enumerate(set(items or ()) - {None} for items in right_lists):
            if (
                left
                and (similarity := len(left & right) / len(left | right)) >= threshold
            ):
                expected.append((a, b, similarity))
    left, right = (
        table("id int, items array<int>", *enumerate(side))
        for side in (left_lists, right_lists)
    )
    assert_rows_equal(
        ops.join_similar(left, right, "items", "items", threshold).drop(
            "items_x", "items_y"
        ),
        expected,
    )


def test_item_common_to_all_sets_adds_no_candidate_pairs(spark):
    sets_df = spark.range(20_000).selectExpr(
        "id AS _set",
        "array(-1, id DIV 2, 50000 + id DIV 2) AS items",
        "id % 2 = 0 AS on_left",
        "id % 2 = 1 AS on_right",
    )
    candidates_df = find_candidate_pairs(sets_df, 0.5)
    assert candidates_df.count() == 10_000
    assert "NestedLoop" not in get_physical_plan(
        candidates_df
    ) and "Cartesian" not in get_physical_plan(candidates_df)


def test_titles_are_ranked_by_similarity_then_frequency(table):
    uncoded = table(
        "program_title string", ("ART!",), ("ART!",), ("𐐀𐐁",), ("??",), (None,)
    )
    coded = [
        ("art", "2"),
        ("art", "2"),
        ("Art", "1"),
        ("art", "1"),
        ("art x", "3"),
        ("arts", "4"),
        ("??", "5"),
    ]
    coded = table(
        "program_title string, cip_code string", *coded, ("𐐨𐐩", "6"), ("art", None)
    )
    expected = [
        ("ART!", "art", "2", 1.0, 2, 1),
        ("ART!", "Art", "1", 1.0, 1, 2),
        ("ART!", "art", "1", 1.0, 1, 3),
        ("ART!", "art x", "3", 0.6, 1, 4),
        ("𐐀𐐁", "𐐨𐐩", "6", 1.0, 1, 1),
        ("??", None, None, None, None, None),
    ]
    assert_rows_equal(match_titles(uncoded, coded, 0.6), expected)


def test_best_matches_equals_brute_force_with_ties_zeros_and_nulls(table):
    rng = random.Random(5)
    features = [None, *range(24)]

    def make_sparse_vector(size):
        return {
            feature: float(rng.randrange(4)) for feature in rng.sample(features, size)
        }

    vectors = {key: make_sparse_vector(rng.randint(1, 9)) for key in range(40)}
    queries = {
        key: make_sparse_vector(rng.randint(1, 7)) for key in [None, *range(200)]
    } | {-1: {99: 1.0}}
    expected = []
    for query, query_weights in queries.items():
        scores = [
            (
                sum(query_weights[feature] * weights[feature] for feature in shared),
                vector,
            )
            for vector, weights in vectors.items()
            if (shared := query_weights.keys() & weights.keys())
        ]
        if scores:
            expected.append((query, *reversed(max(scores))))

    def to_long_df(id_col, weights_by_id):
        rows = (
            (key, *entry)
            for key, weights in weights_by_id.items()
            for entry in weights.items()
        )
        return table(f"{id_col} long, feature long, weight double", *rows)

    assert_rows_equal(
        ops.best_matches(to_long_df("query", queries), to_long_df("vector", vectors)),
        expected,
    )
    assert ops.best_matches(
        to_long_df("query", queries), to_long_df("vector", {})
    ).isEmpty()


def test_feature_common_to_all_vectors_adds_no_candidate_pairs(table):
    rows = [entry for key in range(300) for entry in ((key, -1, 0.3), (key, key, 1.0))]
    postings_df = table("vector long, feature long, vector_weight double", *rows)
    terms_df = compute_term_bounds(
        table("query long, feature long, weight double", *rows), postings_df
    )
    assert compute_partial_scores(terms_df, postings_df).count() == 300
