import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from rollbook.operators import connected_groups
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    connected_components,
    generate_text,
    simhash,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_clusters(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = connected_components(fingerprints, 2)
    component_doc_ids = defaultdict(set)
    for (doc_id, _), fp in zip(rows, fingerprints):
        component_doc_ids[components[fp]].add(doc_id)
    return [
        (i, fp, min(component_doc_ids[components[fp]] - {None}, default=None))
        for (i, _), fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [2, 3])
def test_small_tiles_preserve_connectivity_in_dense_clusters_and_chains(
    table, settings, radius
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, fingerprints = random.Random(radius), {0, 2**64 - 1, 2**63}
    for fp in (rng.getrandbits(64) for _ in range(12)):
        fingerprints |= {fp ^ rng.getrandbits(12) << 20 for _ in range(25)}
        for _ in range(25):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fp)
    edges_df = find_fingerprint_edges(
        table("fingerprint long", *((to_signed_int64(v),) for v in fingerprints)),
        radius,
        tile_size=4,
    )
    roots = dict(connected_groups(edges_df).collect())
    expected = connected_components(fingerprints, radius)
    label_pairs = {
        (roots.get(to_signed_int64(fp), to_signed_int64(fp)), expected[fp])
        for fp in fingerprints
    }
    assert (
        len(label_pairs)
        == len({root for root, _ in label_pairs})
        == len(set(expected.values()))
    )


def test_fingerprints_and_groups_match_brute_force_on_edge_cases(documents):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "É x",
        "é x",
        "one two three four",
        "w" * 99,
        long_text,
        f"{long_text} more",
    ]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (3, "other text"),
        (None, "a b"),
        (None, "no id at all"),
    ]
    groups_df = find_near_duplicate_groups(
        documents(*rows).withColumn("fingerprint", F.lit("?"))
    )
    assert_rows_equal(
        groups_df,
        [
            (i, to_signed_int64(fp), min_id)
            for i, fp, min_id in reference_clusters(rows)
        ],
    )
    assert find_near_duplicate_groups(documents()).count() == 0


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(documents):
    docs_df = documents(
        (5, "a b"),
        (4, "A B"),
        (4, "A B"),
        (None, "a b"),
        (None, "c"),
        (7, None),
        (8, ""),
        (7, "d"),
    )
    deduped_df = drop_near_duplicates(
        docs_df.withColumns({name: F.lit(0) for name in ("id", "row", "member")})
    )
    assert_rows_equal(
        deduped_df,
        [(*row, 0, 0, 0) for row in [(4, "A B"), (None, "c"), (7, None), (7, "d")]],
    )


def test_corpus_query_matches_brute_force(spark, medium, corpus):
    expected = reference_clusters([(row["doc_id"], row["text"]) for row in corpus])
    assert_rows_equal(
        queries.simhash_components(spark, medium),
        [(i, f"{fp:016x}", min_id) for i, fp, min_id in expected],
    )
