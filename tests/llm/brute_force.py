"""Brute-force reference implementations of the corpus operators, and synthetic test texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from heapq import heappop, heappush

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic edge cases: empty, blank and non-Latin text, and unusual whitespace.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "a b c\x1cd\x0be\x0cf",
    "日本語 の 文 😀😀 ünï\0côde",
    "12 34 -- ??",
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstuß", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def mark_repeated_windows(
    rows, tokenize, window_size: int, within: bool
) -> list[list[bool]]:
    """Return a mask per `(id, text)` row marking tokens covered by a duplicate of an earlier window."""
    sequences = [tokenize(text) for _, text in rows]
    first_seen = {}

    def get_windows(doc_id, sequence):
        starts = range(len(sequence) - window_size + 1) if doc_id is not None else ()
        return [
            (start, sequence[start : start + window_size], (doc_id, start * within))
            for start in starts
        ]

    for (doc_id, _), sequence in zip(rows, sequences):
        for _, window, position in get_windows(doc_id, sequence):
            first_seen[window] = min(position, first_seen.get(window, position))
    masks = [[False] * len(sequence) for sequence in sequences]
    for (doc_id, _), sequence, mask in zip(rows, sequences, masks):
        for start, window, position in get_windows(doc_id, sequence):
            if position > first_seen[window]:
                mask[start : start + window_size] = [True] * window_size
    return masks


def find_covered_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(fingerprints, max_distance: int) -> dict[int, int]:
    """Map each unsigned fingerprint to a representative of its connected component."""
    unvisited, representatives = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            representatives[node] = component[0]
            neighbors = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
    return representatives


def text_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        ) % 10 == 0

    detectors = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(get_digits(m)) <= 19 and passes_luhn(get_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(get_digits(m)) <= 15,
        ),
    )
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


class KneserNey:
    """Byte-level Kneser-Ney language model using the textbook recursion over dictionaries."""

    def __init__(self, texts, order: int, min_count: int):
        self.order = order
        self.followers = defaultdict(dict)
        ngrams = [ngram for text in texts for ngram in self._grams(text)]
        counts = Counter(ngrams)
        for length in range(order, 0, -1):
            discounts = self._discounts(Counter(counts.values()))
            occurrences = Counter(g[-length:] for g in ngrams)
            for ngram, count in counts.items():
                discount = (
                    discounts[min(count, 3)]
                    if occurrences[ngram] >= min_count
                    else count
                )
                self.followers[ngram[:-1]][ngram[-1]] = count, discount
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        (count, discount), (total, total_discount) = followers.get(
            ngram[-1], (0, 0)
        ), map(sum, zip(*followers.values()))
        return (count - discount + total_discount * backoff_prob) / total

    def perplexity(self, text: str | None) -> float:
        ngrams = self._grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )

    def _grams(self, text: str | None) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    @staticmethod
    def _discounts(count_freqs: Counter) -> list[float]:
        if all(count_freqs[k] for k in (1, 2, 3, 4)):
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            estimates = [
                k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1.0, 1.5]


def find_turn_errors(turns) -> list[str | None]:
    """Return the first validation error for each `(role, text)` turn, or None if it is valid."""
    seen, errors = set(), []
    for role, text in turns:
        words = split_words(text)
        if not words or (role, text) in seen:
            errors.append("duplicate" if words else "blank")
        else:
            errors.append(None if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def find_min_cost_repair(
    turns, rerole=2, delete=3, insert=2, truncated=1
) -> tuple[int, str, list]:
    """Repair `(role, text)` turns by best-first search; return the minimum cost, edit codes and new turns."""
    errors = find_turn_errors(turns)
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, edit_codes, position, role_codes, repaired = heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_codes, list(repaired)
        transitions = [("I", insert, 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            heappush(
                heap,
                (cost + delete, edit_codes + "D", position + 1, role_codes, repaired),
            )
            if errors[position] in (None, "truncated"):
                (role, text), penalty = turns[position], truncated * bool(
                    errors[position]
                )
                transitions += [
                    ("R", rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                transitions.append(("K", penalty, 1, role, text))
        for edit, edit_cost, consumed, role, text in transitions:
            next_state = role_codes + (role[:1] or "?"), (*repaired, (role, text))
            heappush(
                heap,
                (cost + edit_cost, edit_codes + edit, position + consumed, *next_state),
            )


def repair_summary(rows) -> tuple:
    """Summarize the repair of one conversation's `(turn, role, text)` rows.

    Return the gap, error and invalid role transition counts, then the cost, edit codes and digest.
    """
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}
    turns = [row[2:] for row in rows]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au")
        for (a, _), (b, _) in zip(turns, turns[1:])
    )
    cost, edit_codes, repaired = find_min_cost_repair(turns)
    error_counts = map(
        find_turn_errors(turns).count, ("blank", "duplicate", "truncated")
    )
    return (
        gaps,
        *error_counts,
        invalid_transitions,
        cost,
        edit_codes,
        sha256("\n".join(map(":".join, repaired))),
    )


def hash_leaf(*fields) -> str:
    return sha256(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build the full Merkle tree level by level and return its root and each leaf's inclusion proof."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(group)) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_merkle_manifest(rows, arity: int = 8) -> list[tuple]:
    """Return each `(id, shard, leaf)` row with its inclusion proof, shard root and global root appended."""
    shard_names = sorted(
        {shard for _, shard, _ in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[2] or ""))
    shards = [[row for row in rows if row[1] == name] for name in shard_names]
    trees = [
        build_merkle_tree([leaf or "" for _, _, leaf in shard], arity)
        for shard in shards
    ]
    root, shard_proofs = build_merkle_tree(
        [shard_root for shard_root, _ in trees], arity
    )
    return [
        (*row, leaf_proof + shard_proof, shard_root, root)
        for shard, (shard_root, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard, leaf_proofs)
    ]


def compute_root_from_proof(node_hash: str, proof) -> str:
    for left, right in proof:
        node_hash = sha256(left + node_hash + right)
    return node_hash
