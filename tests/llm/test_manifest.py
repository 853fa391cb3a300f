import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm.manifest import MerkleFrontier, build_manifest, leaf_hash, verify_rows
from rollbook.llm.queries import build_and_verify_manifest
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    compute_root_from_proof,
    hash_leaf,
    build_merkle_manifest,
    sha256,
)

LEAVES_SCHEMA = "doc_id long, lang string, leaf string"


def test_partial_proof_accumulates_right_siblings():
    frontier = MerkleFrontier(arity=3, height=2)
    right_siblings = []
    for digest in "abcd":
        frontier.append(digest)
        right_siblings.append(frontier.right[0][0])
    assert right_siblings == ["", "b", "bc", "bc"] and frontier.right[1] == [""]
    assert frontier.seal() == sha256(sha256("abc") + sha256("d"))
    assert (frontier.left[1], frontier.right[1]) == (
        ["", sha256("abc")],
        [sha256("d"), ""],
    )


@pytest.mark.parametrize(("arity", "block_levels"), [(8, 4), (8, 1), (3, 2)])
def test_manifest_matches_reference_tree_for_any_block_size(table, arity, block_levels):
    rng = random.Random(0)
    shard_sizes = {
        None: 9,
        "": 1,
        "B": 2,
        "a": 7,
        "b": 8,
        "c": 64,
        "d": 65,
        "e": 81,
        "\uffff": 3,
        "😀": 1,
    }
    rows = [
        (rng.randrange(-999, 999), lang, sha256(f"{lang}{n}"))
        for lang in shard_sizes
        for n in range(shard_sizes[lang])
    ]
    rows += [
        (None, "z", sha256("x")),
        (None, "z", sha256("y")),
        *[(5, "z", sha256("z"))] * 2,
        (6, "z", None),
    ]
    manifest = build_manifest(
        table(LEAVES_SCHEMA, *rows), arity=arity, block_levels=block_levels
    )
    assert_rows_equal(manifest, build_merkle_manifest(rows, arity))


def test_only_unchanged_rows_verify_and_extra_columns_are_preserved(documents):
    def build_leaves(*rows):
        conflicting_columns = {
            name: F.lit("?")
            for name in ("tree", "place", "row", "digest", "root", "verified")
        }
        leaf = leaf_hash(["doc_id", "text"]).alias("leaf")
        return documents(*rows).select("doc_id", leaf).withColumns(conflicting_columns)

    manifest = build_manifest(
        build_leaves((1, "a"), (2, None), (3, "-"), (4, "b")), shard_by="tree"
    ).cache()
    assert_rows_equal(
        manifest.select("tree", "place", "row", "digest").distinct(), [("?",) * 4]
    )
    received_df = build_leaves((1, "a"), (1, "a"), (2, ""), (3, None), (5, "b"))
    root = manifest.first().root
    result = verify_rows(received_df, manifest, root).select("doc_id", "verified")
    assert_rows_equal(
        result, [(1, True), (1, True), (2, False), (3, False), (5, False)]
    )
    # Synthetic test data: a manifest whose leaf hashes were forged to match the modified rows.
    forged_manifest = manifest.drop("leaf").join(
        received_df.select("doc_id", "leaf"), "doc_id"
    )
    assert (
        verify_rows(received_df, forged_manifest, root)
        .filter("verified AND doc_id > 1")
        .isEmpty()
    )


def test_single_leaf_is_the_root_and_empty_table_returns_no_rows(table):
    assert_rows_equal(
        build_manifest(table(LEAVES_SCHEMA, (1, None, "ab"))),
        [(1, None, "ab", [], "ab", "ab")],
    )
    assert build_manifest(table(LEAVES_SCHEMA)).count() == 0


def test_proofs_detect_modified_text_in_edge_case_documents(table):
    # Synthetic test data: every second received text is uppercased.
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000, "-", "1:-"] * 2
    docs = [
        (n - 5, [None, "wéb"][n % 2], [None, "en", "fr"][n % 3], n or None, text)
        for n, text in enumerate(texts)
    ]
    received_texts = {
        doc[0]: doc[-1].upper() if doc[-1] and doc[0] % 2 else doc[-1] for doc in docs
    }
    received_hashes = {
        doc[0]: hash_leaf(*doc[:-1], received_texts[doc[0]]) for doc in docs
    }
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            sha256("".join(map("".join, proof))),
            compute_root_from_proof(received_hashes[doc_id], proof),
            received_hashes[doc_id] == leaf,
        )
        for doc_id, _, leaf, proof, subroot, root in build_merkle_manifest(
            [(d[0], d[2], hash_leaf(*d)) for d in docs]
        )
    ]
    schema = "doc_id long, source string, lang string, n_chars long, text string, received_text string"
    assert_rows_equal(
        build_and_verify_manifest(
            table(schema, *((*doc, received_texts[doc[0]]) for doc in docs))
        ),
        expected,
    )
