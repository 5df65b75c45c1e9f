"""Test that sequence packing preserves all tokens, leaves no gaps, and is about as efficient as best-fit decreasing."""

import bisect
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    make_texts_df,
    unpack_token_ids,
)
from tests.support import make_df, collect_by_key, collect_records
from tickloom.errors import InputError
from tickloom.llm.packing import assemble_sequences, tokenize_and_split, pack
from tickloom.llm.tokenizing import get_tokenizer_path


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_efficiency_matches_sequential_best_fit_on_skewed_lengths(
    spark, many_partitions
):
    rng = random.Random(2)
    lengths = [min(200, round(rng.lognormvariate(3.9, 0.8))) for _ in range(1000)] + [
        3
    ] * 600
    pieces = make_df(
        spark,
        [(length, "junk", "junk") for length in lengths],
        "length int, OFFSET string, size string",
    )
    packed = collect_records(pack(pieces, 200))
    assert sorted((row["length"], row["size"]) for row in packed) == [
        (length, "junk") for length in sorted(lengths)
    ]
    assert count_valid_sequences(packed, 200) <= 1.005 * sequential_best_fit(
        lengths, 200
    )


def test_sequences_preserve_all_token_ids(spark):
    rng = random.Random(3)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(rng, 9000), "a " * 31, "a " * 32]),
        (None, "no id"),
        (4, "x"),
    ]
    packed = pack(
        tokenize_and_split(
            make_texts_df(spark, rows, "ids", "piece", "start"),
            get_tokenizer_path(),
            0,
            32,
        ),
        32,
    )
    pieces = collect_records(packed)
    sequences = collect_by_key(assemble_sequences(packed), "sequence_id")
    assert count_valid_sequences(pieces, 32) == len(sequences)

    def get_token_ids(piece: dict) -> list[int]:
        return unpack_token_ids(sequences[piece["sequence_id"]]["ids"])[
            piece["offset"] :
        ][: piece["length"]]

    expected = [
        (doc_id, start // 32, start, ids[start : start + 32])
        for doc_id, ids in (
            (doc_id, reference_token_ids(text) + [0]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 32)
    ]
    actual = [
        (piece["doc_id"], piece["piece"], piece["start"], get_token_ids(piece))
        for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_pieces(spark):
    assert pack(
        tokenize_and_split(make_texts_df(spark, []), get_tokenizer_path(), 0)
    ).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack(make_df(spark, [(None,), (0,), (5,), (11,)], "length int"), 10)
