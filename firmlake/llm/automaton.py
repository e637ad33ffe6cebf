"""N-gram extraction and a weighted backoff automaton for scoring a block of text.

States represent contexts. An arc consumes a token observed after its context, and a failure arc
backs off to the context without its oldest token (Allauzen, Mohri and Roark, 2003). The empty
context has an arc for every token, so a transition is always found.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from firmlake.llm.words import GOLDEN_RATIO_64, mix64, offsets

# End-of-text token ID. It also serves as the initial context of the next text.
END = 0
ROOT = 0
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Recursive interpolation with lower-order contexts, down to add-one smoothed unigrams.

    p(w | h) = (c(hw) + m p(w | shorter h)) / (c(h) + m), where m = `strength` * c(h) ** `growth`.
    This is Witten-Bell smoothing with the number of distinct continuations of h estimated by
    Heaps' law. The probabilities sum to one and require only raw counts.
    """

    strength: float = 8.0
    growth: float = 0.85

    def reserve(self, context_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(context_counts, 1) ** self.growth


@dataclass
class NGrams:
    """Distinct n-grams of a single order, sorted by context and last token.

    `context` and `suffix` are the indices of the (n-1)-grams obtained by dropping the last and
    first token, respectively. `trained` is the n-gram's count in the block's training texts.
    """

    key: np.ndarray
    context: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    trained: np.ndarray


def extract_ngrams(
    tokens: np.ndarray, train_mask: np.ndarray, vocabulary: np.ndarray, order: int
) -> list[NGrams]:
    """Extract n-grams up to `order` within each of the concatenated, END-terminated texts."""
    vocab_size = len(vocabulary)
    zeros = np.zeros(vocab_size, np.int32)
    counts = np.bincount(tokens[train_mask], minlength=vocab_size)
    levels = [
        NGrams(vocabulary, zeros, np.arange(vocab_size, dtype=np.int32), zeros, counts)
    ]
    prev_tokens = np.append(END, tokens[:-1])
    suffix_ids, context_ids = tokens, prev_tokens
    for _ in range(order - 1):
        pos = np.flatnonzero(context_ids >= 0)
        pairs, inverse = np.unique(
            context_ids[pos] * vocab_size + tokens[pos], return_inverse=True
        )
        prefix, token = (part.astype(np.int32) for part in np.divmod(pairs, vocab_size))
        suffix = np.zeros(len(pairs), np.int32)
        suffix[inverse] = suffix_ids[pos]
        key = mix64(levels[-1].key[prefix] * GOLDEN_RATIO_64 + vocabulary[token])
        counts = np.bincount(inverse[train_mask[pos]], minlength=len(pairs)).astype(
            np.int32
        )
        levels.append(NGrams(key, prefix, token, suffix, counts))
        suffix_ids = np.full(len(tokens), -1, np.int32)
        suffix_ids[pos] = inverse
        context_ids = np.where(prev_tokens == END, -1, np.append(-1, suffix_ids[:-1]))
    return levels


class BackoffAutomaton:
    """Subset of the model reachable from a block, built from its n-grams and corpus counts."""

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        """Build the automaton. `unigram_probs` holds the unconditional token probabilities."""
        self._size = len(unigram_probs)
        self._memory = len(levels) - 1
        # States are numbered root first, then unigrams, bigrams, etc., excluding the highest order.
        first_state = 1 + offsets([len(level.token) for level in levels[:-1]])
        self._start = first_state[0] + END if self._memory else ROOT

        def get_target_states(n: int) -> np.ndarray:
            level = levels[n]
            if n < self._memory:
                state = first_state[n] + np.arange(len(level.token))
            else:
                state = level.suffix + (first_state[n - 1] if n else ROOT)
            return np.where(level.token == END, self._start, state).astype(np.int32)

        arcs = [
            (
                levels[0].token.astype(np.int64),
                np.log10(unigram_probs),
                get_target_states(0),
            )
        ]
        failure_arcs = [([ROOT], [0.0])]
        probs = unigram_probs
        for n, level in enumerate(levels[1:], 1):
            backoff_mass = smoothing.reserve(counts[n - 1])
            total_mass = counts[n - 1] + backoff_mass
            backoff_states = levels[n - 1].suffix + (
                first_state[n - 2] if n > 1 else ROOT
            )
            failure_arcs.append((backoff_states, np.log10(backoff_mass / total_mass)))
            probs = counts[n] + backoff_mass[level.context] * probs[level.suffix]
            probs /= total_mass[level.context]
            seen = counts[n] > 0
            label = (
                first_state[n - 1] + level.context[seen]
            ) * self._size + level.token[seen]
            arcs.append((label, np.log10(probs[seen]), get_target_states(n)[seen]))
        self._label, self._weight, self._target = map(np.concatenate, zip(*arcs))
        self._fallback, self._penalty = map(np.concatenate, zip(*failure_arcs))

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and token log10 probabilities."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        # Look up arcs in sorted order to avoid most cache misses.
        pending = np.argsort(states * self._size + tokens)
        while len(pending):
            label = states[pending] * self._size + tokens[pending]
            arc = np.searchsorted(self._label, label, side="right") - 1
            found = self._label[arc] == label
            matched = pending[found]
            arc = arc[found]
            pending = pending[~found]
            weights[matched] += self._weight[arc]
            states[matched] = self._target[arc]
            weights[pending] += self._penalty[states[pending]]
            states[pending] = self._fallback[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in concatenated texts, scored left to right.

        The sequence is split into lanes for vectorized scoring. A state depends only on the last
        few tokens, so warming up each lane on those gives the same state as a sequential pass.
        """
        padding = (self._memory, -len(tokens) % LANE_TOKENS)
        lanes = np.lib.stride_tricks.sliding_window_view(
            np.pad(tokens, padding, constant_values=END), self._memory + LANE_TOKENS
        )[::LANE_TOKENS]
        states = np.full(len(lanes), self._start)
        weights = np.empty(lanes.shape[::-1])
        for pos, column in enumerate(lanes.T):
            states, weights[pos] = self.step(states, column)
        return weights[self._memory :].T.ravel()[: len(tokens)]
