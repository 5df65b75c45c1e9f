"""Test that piecewise encoding produces the same token IDs as full-text encoding."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import reference_token_ids
from tickloom.llm.tasks import iter_slices
from tickloom.llm.tokenizing import BYTE_BPE, WORD_BPE, load_encoder, get_tokenizer_path

FRAGMENTS = [
    *"aZéÿßİΣ'.,!)1 \n\t\r\x0b\x1c\x85\xa0\u2003\u0301世",
    "'s",
    "'ll",
    "word",
    " Word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def encode_to_lists(path: str, texts: list[str]) -> list[list[int]]:
    ids, offsets = load_encoder(path).encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    assert load_encoder(get_tokenizer_path(name)).by_pieces
    assert encode_to_lists(get_tokenizer_path(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    text = "one,\ntwo. three"
    path.write_text(json.dumps(config))
    assert encode_to_lists(str(path), [text]) == [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    ]


def test_slices_respect_byte_and_row_limits_and_cover_all_rows():
    values = pa.array(["aa", "bb", "c" * 9, "", "", "", "d"])
    assert list(iter_slices(values, max_bytes=4, max_rows=3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_whitespace_before_special_token_is_not_split():
    text = "end\n\n<|endoftext|>"
    assert encode_to_lists(get_tokenizer_path(BYTE_BPE), [text]) == [
        reference_token_ids(text, BYTE_BPE)
    ]
