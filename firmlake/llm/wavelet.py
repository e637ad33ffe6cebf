"""A compressed sequence that supports rank queries without decompression.

Implements a Huffman-shaped wavelet tree with a pointerless, level-wise layout (Claude, Navarro and
Ordonez, 2015). Each level stores one bit for every entry whose code reaches that level, and stably
partitions the entries with zeros before ones. Codes are assigned so that those ending at a level
sort last in it and do not move again. An entry's final position is therefore its position in the
sorted sequence.
"""

from typing import NamedTuple

import numpy as np

from firmlake.llm.words import offsets

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _Level(NamedTuple):
    """Bit vector for entries below `alphabet`, packed into 64-bit words with prefix popcounts."""

    alphabet: int
    packed: np.ndarray
    ones_before: np.ndarray
    zeros: int


class WaveletTree:
    """Stores a sequence of symbols in `range(alphabet_size)` using `n_bits` bits.

    The size is close to the sequence's entropy if symbols are numbered by ascending frequency.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        lengths = huffman_code_lengths(
            np.sort(np.bincount(symbols, minlength=alphabet_size))
        )
        self._codes = _assign_codes(lengths)
        self._levels = []
        self.n_bits = 0
        counts = np.bincount(lengths[symbols], minlength=lengths[0] + 1)
        codes = self._codes[symbols]
        for level in range(lengths[0]):
            bits = (codes & (1 << level)) != 0
            packed = np.zeros(len(bits) // 64 + 1, "<u8")
            packed.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
                bits, bitorder="little"
            )
            ones_before = offsets(np.bitwise_count(packed)).astype(np.int32)
            n_zeros = len(bits) - int(ones_before[-1])
            self._levels.append(
                _Level(int((lengths > level).sum()), packed, ones_before, n_zeros)
            )
            self.n_bits += len(bits)
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
            codes = codes[: len(codes) - counts[level + 1]]

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the entries smaller than each symbol, plus equal entries before its position.

        The last axis of `positions` is aligned with `symbols`.
        """
        longest_first = np.argsort(symbols)
        symbols = symbols[longest_first]
        indices = positions.take(longest_first, axis=-1)
        codes = self._codes[symbols].astype(np.int64)
        for level, (alphabet_size, packed, ones_before, n_zeros) in enumerate(
            self._levels
        ):
            active = indices[..., : symbols.searchsorted(alphabet_size)]
            block = active >> 6
            low_bits = packed.take(block) & LOW_BIT_MASKS.take(active & 63)
            n_ones = ones_before.take(block) + np.bitwise_count(low_bits)
            active -= n_ones
            active += ((codes[: active.shape[-1]] >> level) & 1) * (
                n_zeros + n_ones - active
            )
        ranks = np.empty_like(indices)
        ranks[..., longest_first] = indices
        return ranks


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return Huffman code lengths, longest first, for `counts` sorted in ascending order.

    No merged pair weighs less than the first, so all weights up to its sum are paired in one step.
    """
    weights, merge_steps = counts, []
    while len(weights) > 1:
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], side="right") // 2
        merged = np.append(
            weights[2 * n_pairs :], weights[: 2 * n_pairs].reshape(-1, 2).sum(axis=1)
        )
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        merge_steps.append((n_pairs, order))
    depths = np.zeros(1, np.int64)
    for n_pairs, order in reversed(merge_steps):
        depths[order] = depths.copy()
        depths = np.append(np.repeat(depths[-n_pairs:] + 1, 2), depths[:-n_pairs])
    return np.sort(depths)[::-1]


def _assign_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes of the given lengths, placing leaves last in each level."""
    internal_nodes = np.zeros(1, np.min_scalar_type(1 << int(lengths[0])))
    leaves = []
    for level, n_leaves in enumerate(np.bincount(lengths)[1:]):
        nodes = np.concatenate([internal_nodes, internal_nodes | (1 << level)])
        internal_nodes, level_leaves = np.split(nodes, [len(nodes) - n_leaves])
        leaves.append(level_leaves)
    return np.concatenate([internal_nodes, *reversed(leaves)])
