"""Conversion of texts to sets of word shingles, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventdock.llm.batches import split_words

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    ASCII case is ignored. A text with fewer than ``width`` words yields one shingle, and a text
    with no words yields none.
    """
    words, row_indices = split_words(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so shingles don't cross text boundaries and short texts fill a shingle.
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words)) + row_indices * width] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        mix_bits(shingles)

    n_words = np.bincount(row_indices, minlength=len(texts))
    starts = np.cumsum(n_words + width) - n_words - width
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers in place."""
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[first_occurrence_mask(sorted_values)]
