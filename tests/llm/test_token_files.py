"""Test that length-limited Huffman codes are optimal and token files round-trip losslessly."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    make_texts_df,
    unpack_token_ids,
)
from tests.support import collect_records
from tickloom.errors import InputError
from tickloom.llm.huffman import BLOCK_TOKENS, HuffmanCode, length_limited_code_lengths
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizing import get_tokenizer_path


@settings(deadline=None, database=None)
@given(
    counts=st.lists(st.integers(1, 300), min_size=2, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = length_limited_code_lengths(np.array(counts), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(InputError, match="5 distinct ids in 2 bits"):
        length_limited_code_lengths(np.ones(5, np.int64), 2)


@settings(deadline=None, database=None)
@given(
    seed=st.integers(0, 99),
    count=st.integers(1, 4 * BLOCK_TOKENS),
    spread=st.sampled_from([1, 2, 50, 70_000]),
)
def test_blocks_decode_together_and_independently(seed, count, spread):
    ids = np.random.default_rng(seed).zipf(1.3, count) % spread
    distinct_ids, counts = np.unique(ids, return_counts=True)
    code = HuffmanCode(distinct_ids, length_limited_code_lengths(counts, 11))
    payload, checkpoints = code.encode(ids)
    assert code.decode(payload, checkpoints, count).tolist() == ids.tolist()
    last_block = ids[(len(checkpoints) - 1) * BLOCK_TOKENS :]
    assert (
        code.decode(payload, checkpoints[-1:], len(last_block)).tolist()
        == last_block.tolist()
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_order_and_are_compressed(
    spark, tmp_path, many_partitions, end_id
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "tokens")
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 30_000),
                *(random_text(rng, 40) for _ in range(60)),
            ],
            start=-3,
        )
    )
    rows = [(None, "no id"), *rows, rows[-1]]
    docs = make_texts_df(spark, rng.sample(rows, len(rows)), "ids", "start", "shard")
    write_token_files(
        docs, output_dir, get_tokenizer_path(), end_id, segment_tokens=300
    )

    actual = sorted(
        collect_records(read_token_files(spark, output_dir)),
        key=lambda row: row["start"],
    )
    expected = [(doc_id, reference_token_ids(text) + [end_id]) for doc_id, text in rows]
    assert [(row["doc_id"], unpack_token_ids(row["ids"])) for row in actual] == expected
    end_offsets = list(accumulate(len(ids) for _, ids in expected))
    assert [row["start"] + row["n_tokens"] for row in actual] == end_offsets
    segments = collect_records(spark.read.parquet(f"{output_dir}/segments"))
    assert len(segments) > len({segment["shard"] for segment in segments}) > 1
    assert sum(len(segment["payload"]) for segment in segments) < end_offsets[-1]


def test_empty_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_token_files(make_texts_df(spark, []), str(tmp_path), get_tokenizer_path(), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            make_texts_df(spark, []), str(tmp_path), get_tokenizer_path(), 2
        )
