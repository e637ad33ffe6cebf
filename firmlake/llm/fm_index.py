"""FM-index for one shard of passages, with streaming search over query texts.

The index (Ferragina and Manzini, 2000) is word-level. Instead of the text or its suffix array, it
stores the Burrows-Wheeler transform, compressed in a Huffman-shaped wavelet tree. Matching
statistics follow Ohlebusch, Gog and Kügel (2010): extend the match to the left by backward search,
and on a mismatch, shorten it on the right by moving to the parent suffix interval.
"""

import numpy as np

from firmlake.llm.wavelet import WaveletTree


class FMIndex:
    """Index of encoded passages, each with an owner, for matches of up to `max_length` words.

    Passage `i` is `codes[bounds[i]:bounds[i + 1]]`. `codes` must contain at least one word.
    """

    def __init__(
        self, codes: np.ndarray, bounds: np.ndarray, owners: np.ndarray, max_length: int
    ):
        # Token ID 0 terminates a passage, and the last ID represents out-of-vocabulary words.
        token_ids = np.insert(codes.astype(np.int32) + 1, bounds[1:], 0)
        rarest_first = np.argsort(np.append(np.bincount(token_ids), 0), kind="stable")
        self._symbols = np.argsort(rarest_first).astype(np.int32)
        text = self._symbols[token_ids]
        self._size, self._longest = len(text), max_length
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._transform = WaveletTree(text[suffixes - 1], len(self._symbols))
        self._shared = np.concatenate([[-1], np.minimum(lcp, max_length), [-1]])
        self._shared = self._shared.astype(np.min_scalar_type(-max_length - 1))

        self._owners, owner = np.unique(owners, return_inverse=True)
        owner = np.repeat(
            owner.astype(np.min_scalar_type(len(owners))), np.diff(bounds) + 1
        )
        owner = owner[suffixes]
        left, left_owner = _find_previous_smaller_lcp(self._shared, owner)
        right, right_owner = (
            arr[::-1]
            for arr in _find_previous_smaller_lcp(self._shared[::-1], owner[::-1])
        )
        self._around = np.stack([left, self._size - right]).astype(np.int32)
        self._around[:, [0, -1]] = [[0], [self._size]]
        self._first_owner = np.zeros(2 * self._size + 2, owner.dtype)
        self._first_owner[self._slot(np.arange(self._size) + [[0], [1]])] = owner
        min_owner = np.minimum(left_owner, right_owner)[1:-1]
        self._first_owner[self._slot(self._around[:, 1:-1])] = min_owner

    def matching_statistics(
        self, codes: np.ndarray, bounds: np.ndarray, owner_limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and minimum owner of the longest match starting at each query word.

        Text `i` is matched only against passages whose owner is less than `owner_limit[i]`. Match
        lengths are capped at `max_length`. All texts are scanned in lockstep, from right to left.
        """
        symbols = self._symbols.take(codes.astype(np.int64) + 1, mode="clip")
        lengths = np.zeros(len(codes), np.int32)
        sources = np.zeros(len(codes), np.int64)
        pos, start = bounds[1:] - 1, bounds[:-1]
        span = np.tile([[0], [self._size]], len(pos))
        length = np.zeros(len(pos), np.int64)
        while (active := pos >= start).any():
            pos = pos[active]
            start = start[active]
            owner_limit = owner_limit[active]
            length = length[active]
            span = span.compress(active, axis=1)
            extended = self._transform.sorted_rank(symbols[pos], span)
            matched = extended[0] < extended[1]
            parent, parent_length = self._enclosing(extended)
            extended = np.where(parent_length == self._longest, parent, extended)
            source = self._owners[self._first_owner[self._slot(extended)]]
            matched &= source < owner_limit

            fallback, fallback_length = self._enclosing(span)
            should_advance = matched | (length == 0)
            span = np.where(matched, extended, fallback)
            length = np.where(matched, length + 1, fallback_length).clip(
                0, self._longest
            )
            lengths[pos[matched]], sources[pos[matched]] = (
                length[matched],
                source[matched],
            )
            pos = pos - should_advance
        return lengths, sources

    def _enclosing(self, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent suffix interval and its longest common prefix (LCP) length in words."""
        boundary = np.where(
            self._shared[span[0]] > self._shared[span[1]], span[0], span[1]
        )
        return self._around.take(boundary, axis=1), self._shared[boundary]

    def _slot(self, span: np.ndarray) -> np.ndarray:
        """Return a unique index for each suffix interval.

        Every interval is the widest to use one of its endpoints, so that endpoint identifies it.
        """
        use_start = self._shared[span[0]] > self._shared[span[1]]
        return np.where(use_start, 2 * span[0], 2 * span[1] + 1)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP length of adjacent suffixes.

    The last symbol of `text` is the passage terminator. Each terminator is treated as distinct.
    """
    size, is_end = len(text), text == text[-1]
    rank_offsets = np.where(is_end, np.cumsum(is_end), (text > text[-1]) * is_end.sum())
    ranks = [(text + rank_offsets).astype(np.int32)]
    num_distinct = 0
    while num_distinct < size:
        stride = 1 << (len(ranks) - 1)
        pairs = ranks[-1].astype(np.int64) << 32
        pairs[:-stride] |= ranks[-1][stride:]
        suffixes = np.argsort(pairs)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffixes] = np.cumsum(np.diff(pairs[suffixes], prepend=0) != 0)
        num_distinct = ranks[-1][suffixes[-1]]
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) << level
    return suffixes, lcp


def _find_previous_smaller_lcp(
    lcp: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each LCP entry's previous-smaller-value index and the minimum owner in between."""
    psv = np.arange(-1, len(owner))
    min_owner = np.insert(owner, 0, 0)
    active = np.arange(1, len(owner))
    while len(active := active[lcp[psv[active]] >= lcp[active]]):
        prev = psv[active]
        min_owner[active], psv[active] = (
            np.minimum(min_owner[active], min_owner[prev]),
            psv[prev],
        )
    return psv, min_owner
