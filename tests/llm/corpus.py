"""Helpers for generating and tokenizing small synthetic test documents."""

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df
from tickloom.llm.tokenizing import WORD_BPE, get_tokenizer_path

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "the an ing er st th on re wh ly".split(),
    "bb": "sch ung ein keit ge ü ach zu pf ö".split(),
    "cc": "ción os ñ mente que ado rr í ez ja".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "12 + 34", "x", "É 世界 🙂 ́a b\u2003c\x00d"]


def random_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    """Generate `count` random words from the syllables of `lang`."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    """Generate a single line of `count` random words."""
    return " ".join(random_words(rng, count, lang))


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    """Build a multi-partition (`doc_id`, `text`) DataFrame, adding dummy columns to test name collisions."""
    return (
        make_df(spark, rows, TEXTS_SCHEMA)
        .repartition(3)
        .withColumns({name: lit("junk") for name in ("extra", *conflicting_cols)})
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    """Return the token IDs from encoding the full text directly with the `tokenizers` library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode a binary column value of little-endian uint32 token IDs into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()
