"""Test that each pipeline stage handles the bad records injected for it and leaves other rows unchanged."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    reference_token_ids,
    random_text,
    unpack_token_ids,
)
from tests.support import make_df, collect_records, write_table
from tickloom.llm.stages import keep_known_languages
from tickloom.session import materialize
from tickloom.sources.inputs import read_table

ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(20)
    clean_docs = [
        (random_text(rng, count, lang), lang)
        for lang in SYLLABLES
        for count in (4, 90, 90, 3000)
    ]
    item = random_text(rng, 20)
    unique_line = random_text(rng, 30)
    bad_docs = {
        20: (None, "aa"),
        21: ("12 34", "aa"),
        22: ("Ελληνικά γράμματα", None),
        30: clean_docs[1],
        31: (f"{clean_docs[2][0]}\n{unique_line}", None),
        40: (f"{clean_docs[5][0]} zu", "bb"),
        None: (random_text(rng, 30), "aa"),
        50: (f"{random_text(rng, 200)} {item}", "aa"),
    }
    entries = [*enumerate(clean_docs), (3, clean_docs[3]), *bad_docs.items()]
    rows = [
        (doc_id, text, lang, None, text and len(text), "junk", "junk")
        for doc_id, (text, lang) in entries
    ]
    write_table(
        tmp_path,
        "documents",
        rows,
        f"{DOCUMENTS_SCHEMA}, score string, removed_lines string",
    )
    write_table(tmp_path, "benchmark", [(0, item)], ITEMS_SCHEMA)

    input_df = docs = read_table(spark, str(tmp_path), "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [{20, 21, 22}, {30}, {40, None}, {50}]
    expected = [
        *rows[: len(clean_docs)],
        (31, unique_line, None, None, len(unique_line), "junk", "junk"),
    ]
    assert sorted(docs.collect()) == expected

    pieces = sorted(
        collect_records(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))),
        key=lambda row: row["start"],
    )
    for doc_id, text, *_ in expected:
        assert unpack_token_ids(
            b"".join(row["ids"] for row in pieces if row["doc_id"] == doc_id)
        ) == reference_token_ids(text) + [0]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    write_table(tmp_path, "benchmark", [], ITEMS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = make_df(
        spark,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(["word", "12", None])
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [row.doc_id for row in keep_known_languages(spark, docs, "").collect()] == [
        0
    ]
