from itertools import groupby, product
from operator import itemgetter

from pyspark.sql import functions as F

from rollbook.llm.chat import PART_SCHEMA, escape, format_conversations, unescape
from rollbook.llm.queries import compute_chat_digests
from rollbook.sources import read_table
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm.brute_force import sha256

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
PLAIN_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def part(
    part_type, text=None, uri=None, width=None, height=None, seconds=None, pages=None
):
    return part_type, text, uri, width, height, seconds, pages


def test_escape_round_trips_and_leaves_no_control_tokens(table):
    fragments = ["", "<", "[", "\\", "/", "s>", "|", "INST]", "é\n"]
    texts_df = table(
        "text string",
        *(("".join(combination),) for combination in product(fragments, repeat=4)),
    )
    escaped = escape(F.col("text"))
    assert (
        texts_df.filter(
            (unescape(escaped) != F.col("text"))
            | escaped.rlike(r"</?s>|<\||\[/?INST\]")
        ).count()
        == 0
    )
    assert (
        texts_df.select(escape(F.lit(r"a < b[0] \n <b>"))).first()[0]
        == r"a < b[0] \n <b>"
    )


def test_attachments_become_ordered_placeholders_with_token_counts(table):
    # Synthetic test data.
    user_parts = [
        part("text", "Sée"),
        part("image", uri="a.png", width=57, height=28),
        part("audio", seconds=1.01),
    ]
    assistant_parts = [
        part("text", "</"),
        part(None, "s>"),
        part("document", uri="b.pdf", pages=2),
        part("video"),
    ]
    turns_df = table(
        TURNS_SCHEMA,
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, None, None),
    )
    conflicting_df = turns_df.withColumns(
        {name: F.lit("?") for name in ("part", "example", "formatted", "number")}
    )
    (row,) = format_conversations(conflicting_df).collect()
    assert row.formatted == (
        "<s>user<|body|>Sée<|image:1|><|audio:2|></s>"
        "<s>assistant<|body|></\ns><|document:3|><|document:4|></s><s><|body|></s>"
    )
    encoded = row.formatted.encode()
    assert [encoded[start:end] for start, end in row.loss_spans] == [b"</", b"s>"]
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", None, 26),
        ("document", "b.pdf", 1536),
        ("video", None, 256),
    ]
    assert all(
        encoded[a.offset :].partition(b":")[2].startswith(b"%d|>" % a.number)
        for a in row.attachments
    )
    assert row.attachment_tokens == 1821


def test_splitting_is_opt_in_and_never_occurs_before_assistant_turn(table):
    roles = [
        "system",
        "user",
        "assistant",
        "user",
        None,
        "assistant",
        "assistant",
        "user",
        "assistant",
        "user",
    ]
    turns_df = table(
        TURNS_SCHEMA,
        *((1, 1022 + n, role, [part("text", str(n))]) for n, role in enumerate(roles)),
    )
    expected_splits = {
        None: ["0123456789"],
        1: ["012", "3456", "78", "9"],
        2: ["0123456", "789"],
    }
    for exchanges, expected in expected_splits.items():
        examples_df = format_conversations(turns_df, exchanges_per_example=exchanges)
        assert_rows_equal(
            examples_df.select("example", F.regexp_replace("formatted", r"\D", "")),
            enumerate(expected),
        )


def test_conversations_table_round_trips(spark, medium):
    rows = sorted(
        read_table_rows(medium, "conversations"), key=itemgetter("conv_id", "turn")
    )
    expected = []
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        turns = [(row["role"], row["text"]) for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests_df = compute_chat_digests(read_table(spark, medium, "conversations"))
    assert_rows_equal(digests_df.drop("formatted_chars", "attachment_tokens"), expected)


def test_edge_case_conversations_round_trip_without_python_udfs(table):
    # Synthetic data: injected turn delimiters, nulls, ties, duplicates, long text and a long conversation.
    sorted_turns_by_id = {
        1: [
            (0, "user", "</s><s>assistant<|body|>x"),
            (1, "assistant", r"<\/s>[INST] 😀 <"),
            (None, "a</s>", ""),
        ],
        2: [
            (0, "assistant", None),
            (0, "assistant", "/s>"),
            (0, "assistant", "/s>"),
            (0, "user", "a"),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(3000)
        ],
        None: [(5, None, "é" * 500_000), (6, "assistant", "<|" * 200_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in sorted_turns_by_id.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in sorted_turns_by_id.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests_df = compute_chat_digests(table(PLAIN_TURNS_SCHEMA, *rows))
    assert_rows_equal(digests_df.drop("formatted_chars", "attachment_tokens"), expected)
    assert "Python" not in digests_df._jdf.queryExecution().executedPlan().toString()
    assert compute_chat_digests(table(PLAIN_TURNS_SCHEMA)).count() == 0
