import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.anchors import ByteSymbols, WindowConfig, find_segments
from rollbook.llm.arrays import sizes_to_offsets, sort_order
from rollbook.llm.batches import slice_by_size, rebatch_by_key
from rollbook.llm.hashing import xxh64_slices
from rollbook.llm.lyndon import build_suffix_arrays
from rollbook.llm.suffix_trees import build_suffix_tree
from rollbook.llm.words import Words
from tests.llm.brute_force import split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c \0", max_size=90), max_size=6
)


@hypothesis_settings
@given(texts_strategy)
def test_words_are_tokenized_and_hashed_by_content(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    tokens = [word for row in expected for word in row]
    assert words.counts.tolist() == [len(row) for row in expected]
    assert words.spaced[0].tobytes().decode() == "".join(f"{word} " for word in tokens)
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_similar_long_words_have_distinct_hashes():
    tokens = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(Words(pa.array(tokens)).hashes())) == len(tokens)


def test_xxh64_matches_xxhash_library_at_every_size():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    sizes = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[size : 2 * size].tobytes(), 42) for size in sizes
    ]
    assert xxh64_slices(data, sizes, sizes, 42).tolist() == expected


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5) | st.integers(0, 2**62)))
)
def test_sort_order_is_stable_whether_or_not_keys_fit_in_64_bits(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert sort_order(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_slice_by_size_covers_all_rows_and_isolates_oversized_rows():
    slices = slice_by_size(np.array([4, 4, 30, 0, 0, 0, 0, 9]), 10, 3)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4])]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 2)
    ] == [[1], [2] * 4, [3], [4]]


@hypothesis_settings
@given(texts_strategy, st.integers(1, 12), st.integers(0, 12))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_size
):
    config = WindowConfig(ByteSymbols, ngram_size + extra_size, ngram_size, False)
    data = "".join(filter(None, texts)).encode()
    symbols = config.read(pa.array(texts, pa.string()))
    anchors, positions = {}, []
    for start, length, anchor, key in zip(*find_segments(symbols, config)):
        for position in range(start, start + length - config.size + 1):
            window_anchor = (anchor - position, key)
            assert (
                anchors.setdefault(
                    data[position : position + config.size], window_anchor
                )
                == window_anchor
            )
            positions.append(position)
    bounds = zip(symbols.first, symbols.counts)
    assert positions == [
        position
        for offset, n in bounds
        for position in range(offset, offset + n - config.size + 1)
    ]


@settings(hypothesis_settings, max_examples=300)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5))
def test_lyndon_suffix_arrays_match_naive_sort(sequences):
    symbols, expected = [], []
    for text in ([*seq, 0] for seq in sequences):
        expected += [
            len(symbols) + start
            for start in sorted(range(len(text)), key=lambda i: text[i:])
        ]
        symbols += text
    assert (
        build_suffix_arrays(
            np.array(symbols), np.array([len(seq) + 1 for seq in sequences])
        ).tolist()
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=6), min_size=1, max_size=12
    )
)
def test_lowest_common_ancestor_depth_equals_common_prefix_length(suffixes):
    lengths = np.array([len(suffix) for suffix in suffixes])
    tree = build_suffix_tree(
        np.concatenate(suffixes), sizes_to_offsets(lengths)[:-1], lengths
    )

    def get_path_to_root(node):
        return {node} | (get_path_to_root(tree.parent[node]) if node else set())

    for i, left in enumerate(suffixes):
        for j, right in enumerate(suffixes[:i]):
            lcp_length = max(
                n
                for n in range(min(len(left), len(right)) + 1)
                if left[:n] == right[:n]
            )
            common_ancestors = get_path_to_root(tree.leaf_parent[i]) & get_path_to_root(
                tree.leaf_parent[j]
            )
            assert max(tree.depth[node] for node in common_ancestors) == lcp_length
    child_counts = np.bincount(
        [*tree.parent[1:], *tree.leaf_parent], minlength=len(tree.parent)
    )
    assert (child_counts[1:] >= 2).all()
