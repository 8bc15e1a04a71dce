"""A generative label model that estimates the probability of a latent label from noisy votes.

Given the label, each vote depends on at most one other vote. This dependency forest is learnt from the data
(Chow and Liu, 1968), so correlated voters are not double-counted. Expectation maximisation fits the forest and
the vote probabilities jointly. Ground-truth labels are optional and are used where available.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5
_STEPS = 200
# Admit the strongest dependencies first. Early on, weaker ones would absorb correlation explained by the label.
_EDGE_ADMISSION_RATE = 0.93


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``joint[label, i, j, a, b]`` is P(label, voter i votes a, voter j votes b).

    ``parents`` holds each voter's parent index in the dependency forest. A root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        voters = np.arange(len(self.parents))
        marginals = self._alone()
        prior = marginals[:, 0].sum(axis=1)
        root_probs = marginals[:, voters, votes] / prior[:, None, None]
        parent_votes = votes[:, self.parents]
        child_probs = (
            self.joint[:, voters, self.parents, votes, parent_votes]
            / marginals[:, self.parents, parent_votes]
        )
        log_joint = np.log(prior)[:, None] + np.log(
            np.where(self.parents == voters, root_probs, child_probs)
        ).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def accuracies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each voter's estimated precision and recall."""
        marginals = self._alone()
        return marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0), marginals[
            1, :, 1
        ] / marginals[1].sum(axis=1)

    def _alone(self) -> np.ndarray:
        return self.joint[:, :, 0].sum(axis=3)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    prior_reliability: np.ndarray,
) -> LabelModel:
    """Fit the model to rows of 0/1 ``votes``, weighted by their ``counts``. Missing ``labels`` are NaN.

    EM is initialised from each voter's ``prior_reliability``. If any rows are labelled, the total weight of the
    unlabelled rows is capped at theirs, so that a large corpus cannot make the latent label drift to some other
    property that the voters agree on.
    """
    is_labelled = ~np.isnan(labels)
    if is_labelled.any() and counts[~is_labelled].sum() > counts[is_labelled].sum():
        counts = np.where(
            is_labelled,
            counts,
            counts * counts[is_labelled].sum() / counts[~is_labelled].sum(),
        )
    posteriors = np.where(
        is_labelled, labels, 1 - np.prod(1 - prior_reliability * votes, axis=1)
    )
    one_hot = np.eye(2)[votes]
    # Without labels, the model is identifiable only if three voter groups stay independent (Allman et al., 2009).
    max_edges = (
        len(prior_reliability)
        if is_labelled.any()
        else max(0, votes.any(axis=0).sum() - 3)
    )
    for step in range(_STEPS):
        weights_by_label = counts * np.stack([1 - posteriors, posteriors])
        pair_counts = np.stack(
            [
                np.tensordot(
                    one_hot * weights[:, None, None], one_hot, (0, 0)
                ).swapaxes(1, 2)
                for weights in weights_by_label
            ]
        )
        pair_counts += _SMOOTHING * _prior_joint(prior_reliability)
        parents = _fit_dependency_forest(
            pair_counts, max_edges, _EDGE_ADMISSION_RATE ** (step + 1)
        )
        model = LabelModel(pair_counts / pair_counts[:, 0, 0].sum(), parents)
        posteriors = np.where(is_labelled, labels, model.posterior(votes))
    return model


def _prior_joint(prior_reliability: np.ndarray) -> np.ndarray:
    """Return vote-pair pseudocounts for one row per label, assuming independent voters with the given reliability."""
    positive_rates = np.stack([1 - prior_reliability, prior_reliability]) / 2
    vote_probs = np.stack([1 - positive_rates, positive_rates], axis=2)
    return np.einsum("yia,yjb->yijab", vote_probs, vote_probs)


def _fit_dependency_forest(
    pair_counts: np.ndarray, max_edges: int, min_gain_ratio: float
) -> np.ndarray:
    """Return the parent indices of the forest that maximises the likelihood, with a BIC penalty per edge.

    An edge's gain must be at least ``min_gain_ratio`` times the largest gain.
    """
    expected = (
        pair_counts.sum(axis=4, keepdims=True)
        * pair_counts.sum(axis=3, keepdims=True)
        / pair_counts.sum(axis=(3, 4), keepdims=True)
    )
    gains = (pair_counts * np.log(pair_counts / expected)).sum(
        axis=(0, 3, 4)
    ) - np.log1p(pair_counts[:, 0, 0].sum())
    np.fill_diagonal(gains, 0)
    gains[gains < min_gain_ratio * gains.max()] = 0
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    pruned = np.argsort(-best_gains, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents
