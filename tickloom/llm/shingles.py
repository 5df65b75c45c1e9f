"""Task-local helpers for word shingling, LSH banding and exact Jaccard comparison."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.defaults import SEED

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SIZE = 2048
# Splitting blank text yields a single empty word.
_EMPTY_WORD_HASH = xxhash.xxh3_64_intdigest(b"")


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Non-blank text under `width` words yields one shingle.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).take(
        words.indices.to_numpy()
    )
    padded = np.pad(hashes, (0, width))
    shingle_hashes = _combine_hashes(
        [padded[start : start + len(hashes)] for start in range(width)]
    )
    offsets, sets = word_lists.offsets.to_pylist(), []
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                hashes[:0]
                if hashes[start] == _EMPTY_WORD_HASH
                else _combine_hashes(hashes[start:stop, None])
            )
    return sets


class MinMaxHash:
    """Compute LSH band keys from the minimum and maximum hash under each permutation (Ji et al., 2013).

    For two sets, the minima and the maxima each collide with probability equal to the Jaccard similarity, so
    a signature needs half as many permutations as MinHash. All minima precede all maxima, which puts a
    permutation's two values in different bands and keeps the values within a band independent.
    """

    def __init__(self, bands: int, band_size: int) -> None:
        self._shape = (bands, band_size)
        coeffs = np.random.default_rng(SEED).integers(
            1 << 32, size=(2, -(-bands * band_size // 2), 1), dtype=np.uint32
        )
        self._factors = coeffs[0] | 1
        self._shifts = coeffs[1]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty shingle set: all minima followed by all maxima."""
        values = (shingles >> 32).astype(np.uint32)
        minima = np.uint32(0xFFFFFFFF)
        maxima = np.uint32(0)
        for start in range(0, len(values), _BLOCK_SIZE):
            permuted = self._factors * values[start : start + _BLOCK_SIZE]
            permuted += self._shifts
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def band_keys(self, sets: Sequence[np.ndarray]) -> pa.Array:
        """Return a list of 64-bit keys for each shingle set, one per band. An empty set yields an empty list."""
        bands, band_size = self._shape
        signatures = [
            self.signature(shingles)[: bands * band_size]
            for shingles in sets
            if len(shingles)
        ]
        values = np.array(signatures, np.uint64).reshape(-1, band_size)
        keys = _combine_hashes(
            [np.tile(np.arange(bands, dtype=np.uint64), len(signatures)), *values.T]
        )
        offsets = np.cumsum(
            [0, *(bands * bool(len(shingles)) for shingles in sets)], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64))


def cluster_by_jaccard(sets: Sequence[np.ndarray], min_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Edges join sets with a Jaccard similarity of at least `min_percent` percent. Intended for a few hundred sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _count_intersections(
        np.concatenate(sets), np.arange(len(sets)).repeat(sizes), len(sets)
    )
    adjacency = (
        100 * intersections >= min_percent * (sizes[:, None] + sizes - intersections)
    ) & (intersections > 0)
    labels = np.arange(len(sets))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(sets)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _count_intersections(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute intersection sizes between different sets as a blockwise product of the incidence matrix and its transpose."""
    _, columns, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_ids = set_ids[is_shared[columns]]
    columns = (is_shared.cumsum() - 1)[columns[is_shared[columns]]]
    intersections = np.zeros((n_sets, n_sets), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _BLOCK_SIZE):
        in_block = (columns >= start) & (columns < start + _BLOCK_SIZE)
        incidence = np.zeros((n_sets, min(_BLOCK_SIZE, n_shared - start)), np.float32)
        incidence[set_ids[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into one array of order-sensitive hashes."""
    combined = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        combined += part
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> 29
    return combined
