"""Test containment search against a brute-force comparison of all documents and benchmark items."""

import random
import re

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, make_texts_df
from tests.support import assert_same_rows, make_df
from tickloom.llm.decontamination import (
    ContainmentParams,
    drop_contaminated,
    find_contamination,
)
from tickloom.llm.queries_sql import CONTAINED_ITEMS_SQL

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("shortest", [5, 14])
def test_matches_brute_force_search(spark, shortest):
    rng = random.Random(shortest)
    items = [random_text(rng, count, "bb") for count in (shortest, 16, 24, 44, 70, 300)]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 200),
        f"{random_text(rng, 30_000)} {items[0]}",
        " ".join(items),
    ]
    for item in items:
        words, middle = item.split(), len(item.split()) // 2
        reordered = [*words[middle - 2 :], random_text(rng, 50), *words[: middle + 2]]
        texts += [
            item,
            " ".join(reordered),
            f"{random_text(rng, rng.randint(1, 40))}\n{'!! '.join(words).upper()} end",
        ]
        texts += [
            " ".join(
                [random_text(rng, 9), *words[: 4 + (len(words) - 4) * 3 // 4 - trim]]
            )
            for trim in (0, 1)
        ]
    rows = list(enumerate(texts))
    item_rows = list(enumerate([*items, items[1], None, "", "too few words"]))

    shingled_items = [
        (item_id, shingles(item)) for item_id, item in item_rows if shingles(item)
    ]
    scored_pairs = [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "containment": len(doc_shingles & item_shingles) / len(item_shingles),
        }
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
    ]
    expected = [pair for pair in scored_pairs if pair["containment"] >= 0.75]
    assert any(pair["containment"] == 0.75 for pair in expected)
    docs = make_texts_df(
        spark, [*rows, rows[8], (None, items[0])], "item_id", "shingles", "salt"
    )
    benchmark = make_df(
        spark, [*item_rows, item_rows[0], (None, items[2])], ITEMS_SCHEMA
    )
    assert_same_rows(find_contamination(docs, benchmark), expected)


def test_items_shorter_than_a_shingle_are_matched_exactly(spark):
    # The benchmark items and the documents that quote them are synthetic.
    items = [
        "Zorp",
        "blue fen",
        "who ate it?",
        "one two three four",
        "a b c d e",
        "?!",
        None,
    ]
    texts = [
        "zorp",
        "So WHO, ate\nit by the blue fen? Blue fen!",
        "a b c d e one two three four",
    ]
    texts += ["zorps blue fence", "it ate who", "one two three and four", "?!", None]
    docs = make_texts_df(spark, list(enumerate(texts)))
    benchmark = make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    expected = [(0, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (2, 4, 1.0)]
    assert sorted(find_contamination(docs, benchmark).collect()) == expected
    assert_same_rows(
        drop_contaminated(docs, benchmark.filter("item_id < 4")),
        docs.filter("doc_id > 2"),
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        conn.register("benchmark", benchmark.toArrow())
        assert sorted(conn.sql(CONTAINED_ITEMS_SQL).fetchall()) == expected


def test_keeps_clean_rows_and_handles_empty_inputs(spark):
    item = random_text(random.Random(11), 12)
    docs = make_texts_df(
        spark,
        [
            (1, f"quoted: {item}"),
            (2, "clean"),
            (2, "clean"),
            (3, None),
            (None, "no id"),
        ],
    )
    benchmark = make_df(spark, [(0, item)], ITEMS_SCHEMA)
    assert_same_rows(
        drop_contaminated(docs, benchmark), docs.filter("doc_id is distinct from 1")
    )
    assert find_contamination(docs, benchmark.limit(0)).isEmpty()
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_required_votes_increase_with_item_size():
    params = ContainmentParams()
    permutations = params.permutations(8, window=16)
    assert (1 - params.agreement(8, 16)) ** permutations <= params.miss_probability
    votes = [params.required_votes(size, 16, permutations) for size in (8, 16, 32, 256)]
    assert votes[0] == 1 and votes == sorted(set(votes))
