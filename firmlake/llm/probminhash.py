"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020). If no shingle repeats, the similarity equals the ordinary Jaccard index.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from firmlake.llm.words import GOLDEN_RATIO_64, WordBatch, hash_ngrams, mix64

# Sorted distinct shingle hashes and their occurrence counts.
ShingleBag = tuple[np.ndarray, np.ndarray]


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[ShingleBag]:
    """Build a bag of word shingles for each text, lowercasing ASCII letters only.

    A text with fewer than `shingle_size` words becomes a single shingle.
    """
    words = WordBatch(texts, lower=True)
    ngram_hashes = hash_ngrams(words.hashes, shingle_size)
    bags = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            shingles = ngram_hashes[start : end - shingle_size + 1]
        else:
            shingles = hash_ngrams(words.hashes[start:end], end - start)
        bags.append(np.unique(shingles, return_counts=True))
    return bags


def compute_signatures(bags: list[ShingleBag], n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature, one row of shingle hashes, for each bag.

    The probability that two signatures match in a register equals the similarity of their bags.

    Each shingle generates arrivals from a Poisson process seeded by its hash, with its weight as
    the rate. Arrivals are assigned to random registers, and each register keeps the earliest. A
    shingle is pruned once its arrival time exceeds every register's minimum, usually on the first
    draw. A bag of n shingles thus needs about n + m log m draws for m registers instead of n * m.
    """
    hashes, weights = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(shingles) for shingles, _ in bags])
    min_times = np.full(len(bags) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    elapsed, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # Grow the batch of draws so that very small bags fill their registers in few iterations.
        draw_ids = np.arange(
            n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64
        ) + np.uint64(1)
        bits = mix64(hashes + draw_ids[:, None] * GOLDEN_RATIO_64).view(np.int64)
        intervals = -np.log(((bits & (1 << 40) - 1) + 0.5) / (1 << 40)) / weights
        times = elapsed + (
            np.cumsum(intervals, axis=0) if len(draw_ids) > 1 else intervals
        )
        slots = bag_ids * n_registers + (
            (((bits >> 40) & (1 << 24) - 1) * n_registers) >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[bag_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        bag_ids = bag_ids[active]
        elapsed = times[-1][active]
        n_draws += len(draw_ids)
    return signatures.reshape(-1, n_registers)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index to keep bands distinct."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + registers)
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return the probability Jaccard similarity of two bags.

    This is the sum over shared shingles i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).
    """
    right_indices = np.searchsorted(right[0][:-1], left[0])
    is_shared = right[0][right_indices] == left[0]
    x = left[1][is_shared]
    y = right[1][right_indices[is_shared]]
    # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
    ratio_order = np.argsort(x / y, kind="stable")
    x, y = x[ratio_order], y[ratio_order]
    x_suffix = left[1].sum() - x.cumsum()
    y_prefix = right[1].sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix / x + y_prefix / y)).sum())
