"""Tokenize full texts using a tokenizer file from the `tokenizers` library.

Words repeat throughout a corpus, so texts are split into pieces at boundaries no token can cross, and
each worker calls the library only on cache misses. The ids match those from encoding the full text.
If that does not hold for a probe text, the tokenizer falls back to encoding full texts.
"""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickloom.llm.tasks import with_text_results

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
ID_BYTES = 4

_MAX_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_OVERHEAD = 130
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_LATIN_LETTERS}]+$"
_PROBE_TEXT = "It's  a Test,\n\nof the\t12.5% élan!!! Straße ÉTÉ x.y ...  z ́e 世界 <|endoftext|> it is. \r\n"

# Bit flags for byte-pair types. Text is split before the first type, and between the bytes of the other two.
_BLANK_AND_WORD = 1
_BREAK_AND_WORD = 2
_LETTER_AND_MARK = 4
# Lookup tables of the pair types that each byte can begin and end.
_BEGINS, _ENDS = np.zeros((2, 256), np.uint8)
_BEGINS[list(string.whitespace.encode())] = _BLANK_AND_WORD | _BREAK_AND_WORD
_BEGINS[ord(" ")] = _BLANK_AND_WORD
_BEGINS[list(string.ascii_letters.encode())] = _LETTER_AND_MARK
_ENDS[ord("!") :] = _BLANK_AND_WORD | _BREAK_AND_WORD
_ENDS[[0xC2, 0xE1, 0xE2, 0xE3]] = (
    0  # These UTF-8 lead bytes may start non-ASCII whitespace.
)
_ENDS[ord("<")] = (
    0  # May start a special token, before which whitespace must not be split.
)
_ENDS[list(b'.,;:!?#$%&*")')] |= _LETTER_AND_MARK


def get_tokenizer_path(name: str = WORD_BPE, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder` (default: `TOKENIZER_DIR`). The same path must exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_vocabulary_size(tokenizer_path: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return 1 + max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, eos_id: int, id_bytes: int = ID_BYTES
) -> DataFrame:
    """Add `ids`: all token ids of `text` (none for null) followed by `eos_id`, as unsigned little-endian integers."""

    def tokenize_batch(texts: pa.Array) -> dict:
        ids, offsets = load_encoder(tokenizer_path).encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
            f"<u{id_bytes}", copy=False
        )
        return {"ids": pack_ids(ids_with_eos, offsets + np.arange(len(offsets)))}

    return with_text_results(docs, tokenize_batch, "ids binary")


def with_token_count(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` (0 for null)."""

    def count_batch_tokens(texts: pa.Array) -> dict:
        return {"n_tokens": np.diff(load_encoder(tokenizer_path).encode(texts)[1])}

    return with_text_results(docs, count_batch_tokens, "n_tokens long")


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `ids` between consecutive `offsets`."""
    byte_offsets = (offsets * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )


def unpack_ids(
    values: pa.Array, id_bytes: int = ID_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary values into flat ids and offsets. The inverse of `pack_ids`."""
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    ids = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        f"<u{id_bytes}"
    )
    return ids, (offsets - offsets[0]) // id_bytes


class CachingEncoder:
    """A tokenizer with a size-bounded cache that maps the bytes of text pieces to their packed token ids."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory: dict[bytes, bytes] = {}
        self._held_bytes = 0
        self._spelling = {
            ord(letter): self._prepare(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._prepare(" a").removesuffix(self._prepare("a"))
        self.by_pieces = True
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._encode_text(
            _PROBE_TEXT
        ):
            self.by_pieces = False
            self._forget(down_to=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        text_bytes, offsets = unpack_ids(texts, 1)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self.by_pieces:
            pair_flags = _BEGINS.take(text_bytes[:-1]) & _ENDS.take(text_bytes[1:])
            is_boundary[:-2] = pair_flags & _BLANK_AND_WORD
            is_boundary[1:-1] |= pair_flags > _BLANK_AND_WORD
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pc.dictionary_encode(pack_ids(text_bytes, boundaries))
        ids, piece_offsets = unpack_ids(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return ids, piece_offsets[boundaries.searchsorted(offsets)]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct pieces, encoding and caching any misses."""
        if self._held_bytes > _MAX_CACHE_BYTES:
            self._forget(down_to=_MAX_CACHE_BYTES * 2 // 3)
        cached = pa.array(
            list(map(self._memory.get, _fast_to_pylist(pieces))), pa.binary()
        )
        misses = pieces.filter(cached.is_null())
        encoded = self._encode_pieces(misses.cast(pa.string()))
        self._memory.update(zip(_fast_to_pylist(misses), _fast_to_pylist(encoded)))
        self._held_bytes += (
            misses.total_values_length
            + encoded.total_values_length
            + len(misses) * _CACHE_ENTRY_OVERHEAD
        )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _forget(self, down_to: int) -> None:
        """Shrink the cache to `down_to` bytes. Evict newest first, since frequent pieces tend to be cached early."""
        while self._held_bytes > down_to:
            piece, ids = self._memory.popitem()
            self._held_bytes -= len(piece) + len(ids) + _CACHE_ENTRY_OVERHEAD

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces. A plain word is one pre-token, so translate its characters and call the model directly."""
        plain_mask = _fast_to_pylist(
            pc.and_(pc.match_substring_regex(pieces, _PLAIN_WORD), self.by_pieces)
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        id_lists = [
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if is_plain
                else self._encode_text(piece)
            )
            for piece, is_plain in zip(_fast_to_pylist(pieces), plain_mask)
        ]
        ids = pa.array(id_lists, pa.list_(pa.uint32()))
        return pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _prepare(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> CachingEncoder:
    """Return this process's encoder for a tokenizer file, reused across tasks until another file is requested."""
    return CachingEncoder(path)


def _fast_to_pylist(values: pa.Array) -> list:
    """Convert to a Python list via NumPy, which is many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()
