"""Prefix filtering: generate signatures such that any two similar sets share at least one.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency and assigned to frequency classes 1, 2 and 3. Within a group of class k, every
combination of k prefix tokens is a signature, so rare tokens are indexed individually and frequent
ones in combinations. A set that matches none of these shares at most k - 1 of the group's tokens.
The prefix is extended until such a set would be missing too many tokens to meet the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

from eventdock.llm.shingles import first_occurrence_mask, mix_bits

# Document frequencies above which a token is indexed in pairs and in triples, respectively.
CLASS_LIMITS = (64, 4096)

# Each frequent class gets one group for roughly this many tokens in the set, which keeps the number
# of combinations proportional to the set size.
_TOKENS_PER_GROUP = 8


def min_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum overlap with any similar set, which is also that set's minimum size."""
    return ceil(threshold * size)


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    class_limits: tuple[int, int] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of ``size`` tokens and the number of ``misses`` before each.

    ``tokens`` holds only the tokens that also occur in other sets. Unique tokens sort first and
    need no signature. If the first signature shared with another set has m misses, that set is
    missing at least m of this set's tokens.
    """
    order = np.lexsort((tokens, frequencies))
    tokens = mix_bits(mix_bits(tokens[order]))
    classes = np.searchsorted(class_limits, frequencies[order]) + 1
    initial_misses = size - len(tokens)
    max_misses = size - min_overlap(size, threshold)

    chunks = [
        chunk
        for n_groups in _group_counts(size, threshold)
        for chunk in _iter_prefix_signatures(
            tokens, classes, n_groups, initial_misses, max_misses
        )
    ]
    values, misses = map(np.concatenate, zip(*chunks))
    miss_order = np.argsort(misses, kind="stable")
    values, first_indices = np.unique(values[miss_order], return_index=True)
    return values.view(np.int64), misses[miss_order][first_indices].astype(np.int32)


def _group_counts(size: int, threshold: Fraction) -> set[int]:
    """Return the group counts to generate signatures for.

    Two sets are matched using the smaller set's group count: a power of two, or 0 for tiny sets.
    """
    exponents = range(min_overlap(size, threshold).bit_length() - 1, size.bit_length())
    return {(1 << exponent) // _TOKENS_PER_GROUP for exponent in exponents}


def _iter_prefix_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    n_groups: int,
    initial_misses: int,
    max_misses: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n_rare = np.count_nonzero(classes == 1) if n_groups else len(tokens)
    single_tokens = tokens[: min(n_rare, max(max_misses + 1 - initial_misses, 0))]
    yield single_tokens, initial_misses + np.arange(len(single_tokens))
    if initial_misses + n_rare > max_misses:
        return

    tokens = tokens[n_rare:]
    classes = classes[n_rare:]
    groups = classes * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[group_order] = np.arange(len(tokens)) - np.searchsorted(
        groups[group_order], groups[group_order]
    )
    counts_as_miss = rank_in_group >= classes - 1
    misses = initial_misses + n_rare + np.cumsum(counts_as_miss) - counts_as_miss

    prefix = group_order[misses[group_order] <= max_misses]
    starts = np.flatnonzero(first_occurrence_mask(groups[prefix]))
    lengths = np.diff(starts, append=len(prefix))
    arities = classes[prefix[starts]]
    for length, arity in set(zip(lengths.tolist(), arities.tolist())):
        if length >= arity:
            combination_offsets = np.array(list(combinations(range(length), arity)))
            matching_starts = starts[(lengths == length) & (arities == arity)]
            token_indices = prefix[
                matching_starts[:, None, None] + combination_offsets
            ].reshape(-1, arity)
            yield tokens[token_indices].sum(axis=1), misses[token_indices[:, -1]]
