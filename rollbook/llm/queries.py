"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import ddl_to_arrow_schema
from rollbook.llm.chat import (
    format_conversations,
    extract_trained_text,
    parse_turns,
    text_to_parts,
)
from rollbook.llm.conversation_repair import (
    DELETE,
    repair_conversations,
    build_repair_report,
)
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.identifiers import KINDS
from rollbook.llm.language_id import identify_languages, learn_profiles
from rollbook.llm.license_templates import FAMILY_NAMES
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.manifest import build_manifest, compute_merkle_root, leaf_hash
from rollbook.llm.packing import pack_in_buckets
from rollbook.llm.quality import evaluate_quality, train_quality_model
from rollbook.llm.sanitisation import sanitise
from rollbook.llm.simhash import find_near_duplicate_groups
from rollbook.llm.stages import stored
from rollbook.llm.suffix_arrays import remove_repeated_bytes
from rollbook.llm.suffix_trees import remove_repeated_passages
from rollbook.llm.tokens import count_tokens
from rollbook.llm.url_reputation import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from rollbook.operators import join_lookup
from rollbook.plans import measured, spread
from rollbook.sources import read_table

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that also start earlier in the corpus, and summarise the result per document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 20, keep_layout=False
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"), n_spans
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens and assign each sequence a batch and slot."""
    return pack_in_buckets(count_tokens(_read_documents(spark, data_dir)))


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then extract and hash the turns and the text in the loss spans."""
    examples = format_conversations(
        conversations.withColumn("parts", text_to_parts(F.col("text")))
    )
    formatted = F.col("formatted")
    turns = F.col("turns")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_columns = {
        "turns": parse_turns(formatted),
        "trained": extract_trained_text(formatted, F.col("loss_spans")),
    }
    return examples.withColumns(parsed_columns).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _sha256("trained").alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles trained with a quarter of the documents held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarise the result per document."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"), 50)
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256("kept").alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's perplexity band.

    Documents labelled as high quality determine which n-grams the model trusts.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = _read_documents(spark, data_dir, "lang")
    trusted_ids = measured(
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    evaluated = evaluate_quality(
        docs, train_quality_model(docs, docs.join(trusted_ids, "doc_id", "left_semi"))
    )
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "perplexity",
        "band_low",
        "band_high",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to host reputation.

    A page's URL path ends in the ID of its document. The page is flagged as `bad` if that document is
    labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(\.\w+|/)?$", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    outcomes = pages.withColumn("doc_id", doc_id).join(
        labels.agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS bad")), "doc_id"
    )
    classified = classify_urls(pages, outcomes, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans (identifiers and terms that reveal them) and counts by kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ),
        _sha256(format_spans(filter_by_kind(*KINDS))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def compute_repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the fault counts, edit initials and repaired-text digest for each `conv_id` in `expected`.

    A conversation with no turns needs no edits.
    """
    edits = stored(repair_conversations(turns))
    reports = join_lookup(
        expected.select("conv_id").distinct(),
        build_repair_report(edits).hint("merge"),
        "conv_id",
    )
    audited = join_lookup(reports, _summarize_edits(edits).hint("merge"), "conv_id")
    return audited.fillna(0, reports.columns[1:]).fillna(
        {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    )


def build_and_verify_manifest(docs: DataFrame) -> DataFrame:
    """Build a manifest sharded by language and verify each document's `received_text` against it."""
    metadata_cols = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_hash([*metadata_cols, "text"]).alias("leaf"),
        leaf_hash([*metadata_cols, "received_text"]).alias("received"),
    )
    siblings = F.transform(
        "witness", lambda level: F.concat(level["left"], level["right"])
    )
    proofs = build_manifest(leaves, shard_by="lang", order_by="doc_id").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _sha256(F.array_join(siblings, "")).alias("proof_sha256"),
        compute_merkle_root("received").alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of common licence family names and all detected licences for each document."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    family_matches = F.filter(
        "matches",
        lambda m: (m["template"] < len(FAMILY_NAMES)) & (m["similarity"] == 1),
    )
    return scanned.withColumn("named", family_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _summarize_edits(edits: DataFrame) -> DataFrame:
    """Summarise edits per conversation, streaming turns in batches because partial digests cannot be merged."""
    schema = "conv_id long, audit string, repaired_sha256 string"
    output_type = pa.struct(ddl_to_arrow_schema(schema))

    def summarize_conversation(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        initials = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, initial, line in rows:
            initials += initial
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, initials.decode(), digest.hexdigest()

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            summarize_conversation(*conversation)
            for conversation in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(results, 4096)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, output_type))

    line = F.when(F.col("edit") != DELETE, F.concat_ws(":", "role", "text"))
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step"
    )
    return sorted_edits.select(
        F.col("conv_id").cast("long"),
        F.substring("edit", 1, 1).cast("binary").alias("initial"),
        line.cast("binary").alias("line"),
    ).mapInArrow(summarize_partition, schema)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols),
        "doc_id",
    )


def _sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)
