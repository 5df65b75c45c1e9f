"""Test incrementally maintained token totals against a full recomputation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, random_text
from tests.support import make_df
from tickloom.errors import InputError
from tickloom.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
    add_subtotals,
)
from tickloom.llm.tokenizing import BYTE_BPE, WORD_BPE, get_tokenizer_path
from tickloom.sources import files

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens long, n_chars long"
)


def reference_totals(rows: list[tuple], tokenizer_name: str) -> Counter:
    totals = Counter()
    for _, text, source, lang in rows:
        for metric_index, value in enumerate(
            (1, len(reference_token_ids(text, tokenizer_name)), len(text or ""))
        ):
            totals[source, lang, tokenizer_name, metric_index] += value
    return totals


def collect_totals(totals) -> Counter:
    return Counter(
        {
            (*row[:3], metric_index): value
            for row in totals.collect()
            for metric_index, value in enumerate(row[3:])
        }
    )


def test_applies_inserts_deletes_and_updates_exactly_once(spark, tmp_path):
    def make_counts_df(rows: list[tuple], tokenizer_name: str = WORD_BPE):
        docs = make_df(
            spark, rows, "doc_id long, text string, source string, lang string"
        )
        conflicting_cols = {"n_tokens": lit("junk"), "tokenizer": lit(0)}
        return count_tokens(
            docs.withColumns(conflicting_cols),
            get_tokenizer_path(tokenizer_name),
            tokenizer_name,
        )

    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, 30) for _ in range(20)),
    ]
    rows = [
        (doc_id, text, rng.choice(["web", None]), rng.choice(["aa", "bb", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[9], (None, "no id", "gone", "aa")]
    updated_rows = [
        (doc_id, "now shorter", source, "cc") for doc_id, _, source, _ in rows[:3]
    ]
    batches = [
        insert_deltas(make_counts_df(rows)),
        delete_deltas(make_counts_df(rows[-4:])),
        update_deltas(make_counts_df(rows[:3]), make_counts_df(updated_rows)),
        insert_deltas(make_counts_df([])),
        insert_deltas(make_counts_df(updated_rows, BYTE_BPE)),
    ]
    for expected in (True, False):
        rollup = TokenRollup(spark, str(tmp_path))
        assert [
            rollup.apply(deltas, batch_id) for batch_id, deltas in enumerate(batches)
        ] == [expected] * 5
    assert collect_totals(rollup.totals()) == reference_totals(
        updated_rows + rows[3:-4], WORD_BPE
    ) + reference_totals(updated_rows, BYTE_BPE)
    assert collect_totals(rollup.totals(version=1)) == reference_totals(rows, WORD_BPE)
    grand_totals = (
        add_subtotals(rollup.totals())
        .filter("level = 'all'")
        .select("tokenizer", "n_docs")
    )
    assert dict(grand_totals.collect()) == {WORD_BPE: len(rows) - 4, BYTE_BPE: 3}


def test_batch_that_fails_before_commit_is_applied_on_retry(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas = insert_deltas(make_df(spark, [("web", "aa", "v1", 7, 20)], COUNTS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish", lambda *_: 1 / 0)
        rollup.apply(deltas, "first")
    assert rollup.totals().isEmpty()
    assert [
        rollup.apply(deltas, batch_id) for batch_id in ("second", "first", "first")
    ] == [True, True, False]
    assert rollup.totals().collect() == [("web", "aa", "v1", 2, 14, 40)]


def test_rejects_delete_without_prior_insert(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    with pytest.raises(InputError, match="never added"):
        rollup.apply(
            delete_deltas(make_df(spark, [("web", "aa", "v1", 7, 20)], COUNTS_SCHEMA)),
            0,
        )
    assert rollup.version == 0
