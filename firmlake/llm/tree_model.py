"""A conditional random field (CRF) over a page's DOM tree, with exact sum-product inference.

Each node has one of three states: frame (page layout), content or clutter (boilerplate). A
potential on every parent-child edge scores the state pair from the child's features, so an advert's
state propagates to its paragraphs, and weak evidence from many links accumulates against their
list. Labels only indicate which text blocks are content; all other states are marginalized out.
Inference is vectorized across pages, one tree level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from firmlake.llm.page_features import FEATURES
from firmlake.llm.words import offsets

FRAME, CONTENT, CLUTTER = range(3)

# These priors initialize training and are retained where the labelled pages give no evidence.
# Probability of the child's state (columns) given the parent's state (rows):
PRIOR_TRANSITIONS = [[0.48, 0.02, 0.5], [1e-5, 0.98, 0.02], [1e-5, 1e-5, 1.0]]
# Feature weights for frame, content and clutter, plus an extra term for clutter under content:
PRIOR_WEIGHTS = {
    "clutter_mark": (-12, -16, 0, 4),
    "article_mark": (0, 2, 0, 0),
    "other_article": (-8, -12, 0, 4),
    "core": (0, 40, 0, 0),
    "above_core": (0, -8, -8, 0),
    "like_core": (0, 5, 0, 0),
    "opening": (0, 7, 0, 0),
    "core_prose": (0, 1, 0, 0),
    "prose_share": (0, 3, 0, 0),
    "mostly_links": (0, -1.5, 0, 0),
    "stray_link": (0, -3, 0, 0),
    "row_of_links": (0, -6, 0, 2),
    "box_of_links": (0, -6, 0, 2),
    "notice": (0, -9, 0, 2),
}


class Forest:
    """A batch of page trees in flat arrays. Each root has a virtual parent in the frame state."""

    def __init__(
        self, parents: Sequence, depths: Sequence, features: Sequence[np.ndarray]
    ):
        self.bounds = offsets([len(page) for page in parents])
        self.parent = np.concatenate(parents) + np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )
        self.features = np.concatenate(features).reshape(-1, len(FEATURES))
        depth = np.concatenate(depths)
        self.parent[depth == 0] = len(depth)
        self.levels = np.split(
            np.argsort(depth, kind="stable"), offsets(np.bincount(depth))[1:-1]
        )


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Tree CRF: `weights[0]` holds transition logits, `weights[1 + f]` feature f's 3 x 3 table."""

    weights: np.ndarray

    @classmethod
    def prior(cls) -> "TreeModel":
        feature_weights = np.array([PRIOR_WEIGHTS[name] for name in FEATURES], float)
        tables = np.repeat(feature_weights[:, None, :3], 3, axis=1)
        tables[:, CONTENT, CLUTTER] += feature_weights[:, 3]
        return cls(np.concatenate([[np.log(PRIOR_TRANSITIONS)], tables]))

    @property
    def transitions(self) -> np.ndarray:
        """Transition log probabilities, row-normalized so featureless subtrees have no effect."""
        return self.weights[0] - _logsumexp(self.weights[0])[:, None]

    def potentials(self, forest: Forest) -> np.ndarray:
        """Return each node's log potential for every (parent state, node state) pair."""
        return self.transitions + np.tensordot(forest.features, self.weights[1:], 1)

    def content_marginals(self, forest: Forest) -> np.ndarray:
        return edge_marginals(forest, self.potentials(forest))[:, :, CONTENT].sum(
            axis=1
        )

    def fit(
        self, forest: Forest, labels: np.ndarray, l2_penalty: float, steps: int
    ) -> "TreeModel":
        """Fit MAP weights under a Gaussian prior with mean `weights` and precision `l2_penalty`.

        `labels` is 1 for content, 0 for other text and -1 for unlabelled nodes. The gradient is the
        difference between the expected features with and without the labels clamped. Updates use
        resilient backpropagation (Rprop): a weight's step grows while its gradient keeps its sign.
        """
        label_mask = np.zeros((len(labels), 1, 3))
        label_mask[labels == 1], label_mask[labels == 0] = [-1e3, 0, -1e3], [0, -1e3, 0]
        model, step_size, prev_grad = self, 0.1, 0.0
        for _ in range(steps):
            potentials = model.potentials(forest)
            marginal_diff = edge_marginals(forest, potentials + label_mask)
            marginal_diff -= edge_marginals(forest, potentials)
            transition_grad = marginal_diff.sum(axis=0)
            transition_grad -= np.exp(model.transitions) * transition_grad.sum(
                axis=1, keepdims=True
            )
            grad = np.concatenate(
                [[transition_grad], np.tensordot(forest.features.T, marginal_diff, 1)]
            )
            grad -= l2_penalty * (model.weights - self.weights)
            step_size = np.minimum(
                step_size * np.where(grad * prev_grad < 0, 0.5, 1.2), 1
            )
            model = TreeModel(model.weights + step_size * np.sign(grad))
            prev_grad = grad
        return model


def edge_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Return each node's joint distribution over (parent state, node state)."""
    subtree_scores = np.zeros((len(potentials) + 1, 3))
    conditional = np.empty(potentials.shape)
    for nodes in reversed(forest.levels):
        scores = potentials[nodes] + subtree_scores[nodes, None, :]
        message = _logsumexp(scores)
        conditional[nodes] = np.exp(scores - message[:, :, None])
        np.add.at(subtree_scores, forest.parent[nodes], message)
    marginal = np.zeros(subtree_scores.shape)
    joint = conditional
    marginal[-1, FRAME] = 1
    for nodes in forest.levels:
        joint[nodes] *= marginal[forest.parent[nodes], :, None]
        marginal[nodes] = joint[nodes].sum(axis=1)
    return joint


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    max_score = scores.max(axis=-1)
    return max_score + np.log(np.exp(scores - max_score[..., None]).sum(axis=-1))
