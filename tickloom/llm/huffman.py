"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

from tickloom.errors import InputError

BLOCK_TOKENS = 512
MAX_TABLE_BITS = 24


def length_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` from symbol counts, using the package-merge algorithm."""
    if max_bits > MAX_TABLE_BITS or len(counts) > 1 << max_bits:
        raise InputError(
            f"cannot code {len(counts)} distinct ids in {max_bits} bits (at most {MAX_TABLE_BITS})"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    symbol_order = counts.argsort(kind="stable")
    leaves = counts[symbol_order]
    weights, is_leaf_by_level = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, weights[0:-1:2] + weights[1::2]])
        weight_order = weights.argsort(kind="stable")
        weights = weights[weight_order]
        is_leaf_by_level.append(weight_order < len(leaves))
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(is_leaf_by_level):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[symbol_order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for `ids` with the given code `lengths`. Codewords are ordered by length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        canonical_order = np.lexsort([ids, lengths])
        self._ids = ids[canonical_order].astype("<u4")
        self._lengths = lengths[canonical_order].astype(np.uint8)
        self._longest = int(lengths.max(initial=1))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids, returning the MSB-first bitstream and the bit offset of each block."""
        codewords, lengths = (table.take(ids) for table in self._encoding)
        bit_offsets = lengths.cumsum(dtype=np.uint64) - lengths
        # A codeword starts in every 32-bit word except possibly the last, and spans at most two words.
        word_starts = np.flatnonzero(np.diff(bit_offsets >> 5, prepend=np.uint64(1)))
        windows = np.bitwise_or.reduceat(codewords >> (bit_offsets & 31), word_starts)
        words = np.zeros(len(windows) + 1, np.uint32)
        words[:-1] = windows >> 32
        words[1:] |= windows.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::BLOCK_TOKENS].astype(
            np.int64
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids from the blocks at `block_offsets`, vectorizing table lookups across blocks."""
        ids, lengths = self._decoding
        words = np.frombuffer(payload + bytes(4), ">u4").astype(np.uint64)
        windows = words[:-1] << 32 | words[1:]
        cursors = np.array(block_offsets, np.uint64)
        decoded = np.empty((min(count, BLOCK_TOKENS), len(cursors)), ids.dtype)
        for row in decoded:
            lookahead = windows.take((cursors >> 5).view(np.int64), mode="clip") << (
                cursors & 31
            )
            table_indices = (lookahead >> (64 - self._longest)).view(np.int64)
            row[:] = ids.take(table_indices, mode="clip")
            cursors += lengths.take(table_indices, mode="clip")
        return decoded.T.ravel()[:count]

    @property
    def _spans(self) -> np.ndarray:
        """Number of decoding table entries (maximum-length bit strings) prefixed by each codeword."""
        return 1 << (self._longest - self._lengths.astype(np.int64))

    @cached_property
    def _encoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each id to its codeword (left-aligned in 64 bits) and code length."""
        table_size = int(self._ids.max()) + 1
        codewords = np.zeros(table_size, np.uint64)
        lengths = np.zeros(table_size, np.uint8)
        codewords[self._ids] = (self._spans.cumsum() - self._spans).astype(
            np.uint64
        ) << (64 - self._longest)
        lengths[self._ids] = self._lengths
        return codewords, lengths

    @cached_property
    def _decoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each maximum-length bit string to the id and length of its leading codeword."""
        return self._ids.repeat(self._spans), self._lengths.repeat(self._spans)
