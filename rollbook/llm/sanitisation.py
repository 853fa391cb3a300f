"""Mask personally identifiable information (PII) and the terms that could disclose it.

Based on Sanchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016).
Each identifier detected by `identifiers` is a protected entity. The disclosure risk of a term for an entity
is their pointwise mutual information divided by the entity's information content, both estimated from the
corpus. A risk of 1 means that the term fully identifies the entity, e.g. a rare surname that only ever
co-occurs with one address.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import holds
from rollbook.llm.arrays import encode, parent_indices, count_values
from rollbook.llm.batches import Columns, with_kernel_columns, map_slices, sum_slices
from rollbook.llm.identifiers import PREFILTER_PATTERN, KINDS, Span, find_identifiers
from rollbook.llm.stages import stored, unused_column_name
from rollbook.llm.words import Words, is_continuation
from rollbook.plans.bounds import MAX_BROADCAST_BYTES, fits_broadcast

GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*KINDS, GENERALISED, REMOVED)

_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_FILTER_BITS = 2**22


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure risk thresholds for generalising or removing a term.

    A term co-occurs with an entity if it is within `context_words` of a mention. Co-occurrence must be at
    least twice as likely as by chance. A single co-occurrence can be enough; duplicate passages count once.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    context_words: int = 10


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the PII `spans` found in each row's `text`, and the `sanitised` text.

    Spans have a `kind`, `start` and exclusive `end` in code points, and are sorted by start, then in
    `SPAN_KINDS` order. Identifiers are replaced with placeholders such as `[EMAIL]`; overlapping identifiers
    share the first one's placeholder. A term that discloses an identifier is generalised to `[NAME]`,
    `[NUMBER]` or `[TERM]`, or removed, throughout any document containing that identifier. Terms are split
    on any punctuation and matched ignoring ASCII case.

    Documents without identifiers are unchanged; a null text stays null and has no spans. Thresholds are
    inclusive. Duplicate rows are preserved, and existing `spans` and `sanitised` columns are replaced.
    """
    return _with_sanitised_columns(
        docs.drop("spans", "sanitised"), policy, "spans", "sanitised"
    )


def sanitise_texts(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Replace `text` with its sanitised form (see `sanitise`), preserving all rows and all other columns."""
    spans = unused_column_name(docs, "spans")
    sanitised = unused_column_name(docs, "sanitised")
    annotated = _with_sanitised_columns(docs, policy, spans, sanitised)
    return annotated.withColumn("text", F.col(sanitised)).drop(spans, sanitised)


def find_mentions(docs: DataFrame, context_words: int) -> DataFrame:
    """Return one row per identifier mention, with hashes of the text, `entity`, `context` and context `terms`.

    `new_terms` excludes terms in the context of an earlier mention of the entity in the same text.
    """
    schema = "text_key long, entity long, context long, terms array<long>, new_terms array<long>"
    return map_slices(
        _select_keyed_texts(docs), partial(_extract_mentions, context_words), schema
    )


def compute_disclosure_risks(
    docs: DataFrame, mentions: DataFrame, context_words: int
) -> DataFrame:
    """Compute the `disclosure` risk of each `entity` and `term` pair that co-occurs more often than by chance.

    `mentions` is the output of `find_mentions`. Each risk is discounted by the probability that any context
    word co-occurs with the entity that many times by chance, so a single co-occurrence is weak evidence in
    a few dozen documents but strong evidence in thousands.
    """
    cooccurrences = mentions.select(
        "entity", "context", "new_terms", F.explode("terms").alias("term")
    )
    pair_counts = stored(
        cooccurrences.groupBy("entity", "term").agg(
            F.count_distinct("context").alias("together"),
            F.count_if(F.array_contains("new_terms", F.col("term"))).alias("documents"),
        )
    )
    entity_counts = cooccurrences.groupBy("entity").agg(
        F.count_distinct("context").alias("contexts")
    )
    count_documents = partial(
        _count_document_frequencies, _broadcast_term_filter(pair_counts)
    )
    doc_frequencies = sum_slices(
        docs.selectExpr("string(text) AS text"), count_documents, "term long"
    )

    prior = F.col("contexts") / max(docs.count(), 1)
    posterior = F.expr("together / (together + greatest(n - documents, 0))")
    pmi_ratio = F.try_divide(F.log(posterior / prior), -F.log(prior))
    confidence = F.pow(1 - F.pow(prior, "together"), 2 * context_words)
    # Spark can split a join skewed by a common term or entity only if the other side is not an aggregate.
    return (
        pair_counts.join(stored(entity_counts), "entity")
        .join(stored(doc_frequencies), "term")
        .filter(posterior >= 2 * prior)
        .select("entity", "term", (pmi_ratio * confidence).alias("disclosure"))
    )


def _with_sanitised_columns(
    docs: DataFrame, policy: DisclosurePolicy, spans: str, sanitised: str
) -> DataFrame:
    mentions = stored(find_mentions(docs, policy.context_words))
    risks = compute_disclosure_risks(docs, mentions, policy.context_words)
    risks = stored(
        risks.filter(F.col("disclosure") >= min(policy.generalise_at, policy.remove_at))
    )
    action = F.struct("term", (F.col("disclosure") >= policy.remove_at).alias("remove"))
    join_key = unused_column_name(docs, "text_key")
    actions_col = unused_column_name(docs, "actions")
    text = F.col("text").cast("string")
    actions_by_text = _join_risks_to_texts(docs, mentions, risks).groupBy(
        F.col("text_key").alias(join_key)
    )
    actions_by_text = stored(
        actions_by_text.agg(F.collect_set(action).alias(actions_col))
    )
    keyed_docs = docs.withColumn(join_key, F.xxhash64(text))
    if fits_broadcast(actions_by_text, MAX_BROADCAST_BYTES):
        joined = keyed_docs.join(F.broadcast(actions_by_text), join_key, "left")
    else:
        # Shuffle only the texts that may contain an identifier.
        is_candidate = holds(text.rlike(PREFILTER_PATTERN))
        joined = keyed_docs.filter(is_candidate).join(
            actions_by_text.hint("merge"), join_key, "left"
        )
        joined = joined.unionByName(
            keyed_docs.filter(~is_candidate), allowMissingColumns=True
        )

    def kernel(texts: pa.Array, actions: pa.Array) -> Columns:
        return dict(zip((spans, sanitised), _sanitise(texts, actions)))

    annotated = with_kernel_columns(
        joined, kernel, f"{spans} {_SPANS_SCHEMA}, {sanitised} string", actions_col
    )
    return annotated.withColumn(sanitised, F.coalesce(sanitised, "text")).drop(
        join_key, actions_col
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("string(text) AS text", "xxhash64(string(text)) AS text_key")


def _join_risks_to_texts(
    docs: DataFrame, mentions: DataFrame, risks: DataFrame
) -> DataFrame:
    """Join each risk to the `text_key` of every text that contains both its entity and its term.

    Join on term first to limit fan-out: a term discloses few entities, whereas an entity's term count grows
    with the number of texts that mention it.
    """
    extract_terms = partial(_extract_candidate_terms, _broadcast_term_filter(risks))
    terms = stored(
        map_slices(
            _select_keyed_texts(docs), extract_terms, "text_key long, term long"
        ).distinct()
    )
    return terms.join(risks, "term").join(mentions, ["text_key", "entity"], "left_semi")


def _broadcast_term_filter(pairs: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap of candidate terms. False positives are possible, false negatives are not."""
    bits = pairs.select(F.pmod("term", F.lit(_FILTER_BITS)).alias("bit"))
    masks = (
        bits.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(bitmap)


def _might_contain(wanted: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return wanted.value[(hashes & _FILTER_BITS - 1) >> 6] >> (hashes & 63) & 1 != 0


def _hash_terms(words: Words) -> np.ndarray:
    return words.hashes(ignore_case=True).view(np.int64)


def _count_document_frequencies(wanted: Broadcast, rows: pa.RecordBatch) -> Columns:
    words = Words(rows["text"], punctuation=False)
    hashes = _hash_terms(words)
    candidates = np.flatnonzero(_might_contain(wanted, hashes))
    term_ids, terms = encode(hashes[candidates])
    term_doc_keys = count_values(
        term_ids * len(rows) + parent_indices(words.counts)[candidates]
    )[0]
    return {
        "term": terms,
        "n": np.bincount(term_doc_keys // len(rows), minlength=len(terms)),
    }


class _ScannedText:
    """A text, its detected identifiers and the terms outside their spans."""

    def __init__(self, text: bytes, identifiers: list[Span]):
        self.text, self.identifiers = text, identifiers
        words = Words(pa.array([text]), punctuation=False)
        in_identifier = np.zeros(len(text), bool)
        for span in identifiers:
            in_identifier[span.start : span.end] = True
        is_term = ~in_identifier[words.starts] & ~in_identifier[words.ends - 1]
        self.starts = words.starts[is_term]
        self.ends = words.ends[is_term]
        self.terms = _hash_terms(words)[is_term]


def _scan_texts(texts: pa.Array) -> Iterator[tuple[int, _ScannedText]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    ).to_pylist():
        text = texts[row].as_buffer().to_pybytes()
        if identifiers := find_identifiers(text):
            yield row, _ScannedText(text, identifiers)


def _extract_mentions(context_words: int, rows: pa.RecordBatch) -> Columns:
    columns = {
        "text_key": [],
        "entity": [],
        "context": [],
        "terms": [],
        "new_terms": [],
    }
    for row, scanned in _scan_texts(rows["text"]):
        seen_terms = defaultdict(set)
        for kind, start, end in scanned.identifiers:
            position = int(np.searchsorted(scanned.starts, start))
            context_terms = scanned.terms[
                max(0, position - context_words) : position + context_words
            ]
            mention = scanned.text[start:end].lower()
            entity = (
                mention.translate(None, b" ().-")
                if kind in ("card", "phone")
                else mention
            )
            columns["text_key"].append(rows["text_key"][row].as_py())
            columns["entity"].append(xxhash.xxh64_intdigest(entity) >> 1)
            columns["context"].append(
                xxhash.xxh64_intdigest(context_terms.tobytes()) >> 1
            )
            columns["terms"].append(np.unique(context_terms))
            columns["new_terms"].append(
                sorted(set(context_terms.tolist()) - seen_terms[entity])
            )
            seen_terms[entity].update(context_terms.tolist())
    return columns


def _extract_candidate_terms(wanted: Broadcast, rows: pa.RecordBatch) -> Columns:
    columns = {"text_key": [], "term": []}
    for row, scanned in _scan_texts(rows["text"]):
        terms = np.unique(scanned.terms[_might_contain(wanted, scanned.terms)]).tolist()
        columns["text_key"] += [rows["text_key"][row].as_py()] * len(terms)
        columns["term"] += terms
    return columns


def _sanitise(texts: pa.Array, actions: pa.Array) -> tuple[list, list]:
    spans_by_row = [[]] * len(texts)
    sanitised_texts = [None] * len(texts)
    for row, scanned in _scan_texts(texts):
        spans = scanned.identifiers + _find_term_spans(
            scanned, actions[row].as_py() or []
        )
        spans.sort(key=lambda span: (span.start, SPAN_KINDS.index(span.kind)))
        continuation_offsets = np.flatnonzero(
            is_continuation(np.frombuffer(scanned.text, np.uint8))
        )
        byte_bounds = np.array([span[1:] for span in spans])
        code_point_bounds = (
            byte_bounds - np.searchsorted(continuation_offsets, byte_bounds)
        ).tolist()
        spans_by_row[row] = [
            (span.kind, *bounds) for span, bounds in zip(spans, code_point_bounds)
        ]
        text = _mask_spans(scanned.text, spans)
        # Masking can expose a number that went undetected because it was joined to adjacent text.
        while exposed := find_identifiers(text):
            text = _mask_spans(text, sorted(exposed, key=lambda span: span.start))
        sanitised_texts[row] = text.decode(errors="replace")
    return spans_by_row, sanitised_texts


def _find_term_spans(scanned: _ScannedText, actions: Sequence[dict]) -> list[Span]:
    if not actions:
        return []
    terms_to_remove = {action["term"] for action in actions if action["remove"]}
    has_action = np.isin(scanned.terms, [action["term"] for action in actions])
    matches = zip(
        *(
            column[has_action].tolist()
            for column in (scanned.terms, scanned.starts, scanned.ends)
        )
    )
    return [
        Span(REMOVED if term in terms_to_remove else GENERALISED, start, end)
        for term, start, end in matches
    ]


def _mask_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [
                text[cursor:start],
                _placeholder(kind, text[start:end].decode(errors="replace")).encode(),
            ]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])


def _placeholder(kind: str, span_text: str) -> str:
    if kind == GENERALISED:
        return (
            "[NUMBER]"
            if span_text.isdigit()
            else "[NAME]" if span_text[0].isupper() else "[TERM]"
        )
    return "" if kind == REMOVED else f"[{kind.upper()}]"
