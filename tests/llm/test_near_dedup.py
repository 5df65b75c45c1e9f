"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, make_texts_df, random_words
from tests.support import assert_same_rows, make_df
from tickloom.llm.components import connected_components
from tickloom.llm.near_dedup import (
    SimilarityParams,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tickloom.llm.shingles import MinMaxHash


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize(
    "chunk_documents", [400, 6], ids=["whole cells", "chunked cells"]
)
def test_matches_brute_force_comparison(spark, chunk_documents):
    rng = random.Random(7)
    base_doc = random_words(rng, 120)
    edit_chain = [random_words(rng, 60)]
    threshold_doc = random_words(rng, 44)
    long_doc = random_words(rng, 30_000)
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    outlier = apply_random_edits(rng, base_doc, 5)
    word_lists = [
        *(apply_random_edits(rng, base_doc, rng.randint(1, 6)) for _ in range(70)),
        outlier,
        apply_random_edits(rng, outlier, 1),
        *edit_chain,
    ]
    word_lists += [
        threshold_doc,
        threshold_doc[:34],
        threshold_doc[11:],
        long_doc,
        apply_random_edits(rng, long_doc, 99),
    ]
    texts = [
        *map(" ".join, word_lists),
        "two Words",
        "TWO\x0bwords ",
        "two words more",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + [texts[0]] * 40))
    rows.append(rows[3])

    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingled_docs, 2)
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    roots = reference_components(edges)
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": roots.get(doc_id, doc_id),
            "kept": roots.get(doc_id, doc_id) == doc_id,
        }
        for doc_id, doc_shingles in shingled_docs
    ]
    docs = make_texts_df(spark, [*rows, (None, "two words")], "kept", "bands", "cell")
    result_df = near_duplicate_groups(
        docs, SimilarityParams(chunk_documents=chunk_documents)
    )
    assert_same_rows(
        result_df,
        [
            *expected,
            {"doc_id": None, "n_shingles": 1, "component_id": None, "kept": False},
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(8), 20)
    docs = make_texts_df(
        spark,
        [(5, text), (2, text), (2, text), (3, None), (4, None), (None, "no id")],
        "kept",
    )
    expected = [(2, text), (3, None), (4, None)]
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (*row, "junk", "junk") for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_texts_df(spark, [])).isEmpty()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(9).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 70))]
    result_df = connected_components(
        make_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
        )
    )
    assert sorted(result_df.collect()) == sorted(
        item for item in reference_components(edges).items() if item[0] != item[1]
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHash(bands=48, band_size=5)
    rng = np.random.default_rng(10)
    unions = rng.integers(1 << 64, size=(300, 100), dtype=np.uint64)
    matches = np.array(
        [
            hasher.signature(union[:80]) == hasher.signature(union[20:])
            for union in unions
        ]
    )
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
