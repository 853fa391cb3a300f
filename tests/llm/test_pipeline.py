import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.stages import stored
from tests.comparing import read_table_rows
from tests.llm.brute_force import EDGE_CASE_TEXTS, connected_components, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = (
    "score",
    "fingerprint",
    "matches",
    "spans",
    "n_tokens",
    "row",
    "id",
    "hash",
    "member",
    "IS_KNOWN",
)
EXTRA_COLUMNS += (
    "_is_known",
    "_known_language",
    "_matches",
    "_spans",
    "sanitised",
    "text_key",
    "actions",
)
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, table, small):
    item = read_table_rows(small, "benchmark")[0]["text"]
    text_a = "the cat sat on the mat and the other cat ran"
    text_b = "then they went to the sea"
    text_c = "there is the rest"
    # Synthetic test data, including the email address.
    texts = [
        text_a,
        "1234 !!",
        text_a.upper(),
        f"{text_b} {item}",
        f"{text_c} ann@example.org",
        text_b,
    ]
    docs = table(
        SCHEMA, *((n, text, "en", "web", len(text)) for n, text in enumerate(texts))
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, stored(stage(spark, docs, small))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    assert tuple(stage_input.filter("doc_id = 4").first()) == (
        4,
        f"{text_c} [EMAIL]",
        "en",
        "web",
        len(text_c) + 8,
    )


@pytest.mark.parametrize(("name", "rows_left"), list(zip(STAGES, [6, 7, 11, 11, 11])))
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, table, small, name, rows_left
):
    rows = [(n, text, "en", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, None, None, None)
    ]
    rows += [
        (9, "a b " * 200_000, None, "web", 0),
        *[(8, "same row", "en", "web", 8)] * 2,
    ]
    docs = table(SCHEMA, *rows).withColumns(
        {column: F.lit(column) for column in EXTRA_COLUMNS}
    )
    result = STAGES[name](spark, docs, small)
    if name == "packing":
        result = result.filter("token_start = 0")
    else:
        assert result.columns == docs.columns and {
            row[5:] for row in result.collect()
        } == {EXTRA_COLUMNS}
    assert result.count() == rows_left
    assert STAGES[name](spark, table(SCHEMA), small).count() == 0


def test_language_id_does_not_drop_entire_unlabelled_corpus(
    spark, table, small, caplog
):
    docs = table(
        SCHEMA,
        *(
            (n, text, None, None, None)
            for n, text in enumerate(["é", "12 !", None, "a b"])
        ),
    )
    assert sorted(
        row.doc_id for row in STAGES["language_id"](spark, docs, small).collect()
    ) == [0, 3]
    assert "no language is labelled" in caplog.text


@pytest.mark.parametrize("name", ["language_id", "decontamination", "packing"])
def test_decoding_stages_tolerate_invalid_utf8(spark, small, name):
    # Synthetic test data: a text with two invalid UTF-8 bytes.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "concat('the ', string(X'FF80')) AS text", "'en' AS lang"
    )
    assert STAGES[name](spark, docs, small).count() == 1


def test_pipeline_packs_deduplicated_and_decontaminated_documents(spark, small):
    docs = read_table_rows(small, "documents")
    items = read_table_rows(small, "benchmark")
    clusters = connected_components([simhash(row["text"]) for row in docs], 2)
    representatives = {}
    for row in sorted(docs, key=lambda row: row["doc_id"]):
        representatives.setdefault(clusters[simhash(row["text"])], row)
    expected_ids = {
        row["doc_id"]
        for row in representatives.values()
        if not any(item["text"] in row["text"] for item in items)
    }
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, small).collect()
    } == expected_ids
