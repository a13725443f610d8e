"""A generative model of noisy, correlated labelling functions (LFs) that can be fitted without ground truth.

Given an item's latent class, each LF fires with a probability that may depend on one other LF. These
dependencies form the forest that maximises conditional mutual information (Chow and Liu, 1968), so redundant
LFs are not double-counted. Expectation-maximisation fits the forest and the probabilities jointly. It needs
only the count of each vote pattern, which Spark aggregates over the whole corpus.

Without labelled data, accuracy can only be inferred from agreement. An LF that never fires together with more
than one other is indistinguishable from a noisy copy of it, and may be scored as inaccurate even if it is correct.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 500
TOLERANCE = 1e-6
# Prior pseudo-counts for an LF firing on its target class, firing on the other class, and abstaining.
PRIOR_RIGHT = 1.0
PRIOR_WRONG = 0.05
PRIOR_SILENT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted model of labelling functions (LFs) that each either fire or abstain.

    Attributes:
        prevalence: Prior probability of class 1.
        parents: Index of each LF's parent in the dependency forest, or -1 if it has none.
        fire_rates: Probability of firing, indexed by class, LF and whether the LF's parent fired.
        accuracies: Probability that each LF's target class is correct when it fires.
        correlations: Pairwise correlations between LFs, conditional on the class.
    """

    prevalence: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        target_classes: np.ndarray,
    ) -> LabelModel:
        """Fit the model using expectation-maximisation.

        Args:
            votes: Binary matrix with one row per vote pattern and one column per LF.
            counts: Number of items with each pattern.
            labels: Known class of those items, or NaN if unlabelled. Labelled items anchor the meaning of the
                classes, so the total weight of unlabelled items is capped at that of the labelled ones.
            target_classes: The class that each LF votes for.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labelled.any() and not is_labelled.all():
            weights[~is_labelled] *= min(
                1, counts[is_labelled].sum() / counts[~is_labelled].sum()
            )
        posteriors = np.where(
            is_labelled,
            labels,
            np.where(votes @ (2 * target_classes - 1) > 0, 0.8, 0.02),
        )
        for _ in range(MAX_ITERATIONS):
            model = cls._maximise(
                votes, np.array([1 - posteriors, posteriors]) * weights, target_classes
            )
            previous = posteriors
            posteriors = np.where(is_labelled, labels, model.posterior(votes))
            if np.abs(posteriors - previous).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        rates = self.fire_rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_odds = (
            np.log(self.prevalence / (1 - self.prevalence))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )
        return 1 / (1 + np.exp(-log_odds))

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, counts: np.ndarray, target_classes: np.ndarray
    ) -> LabelModel:
        """Run the M-step, where ``counts[c, p]`` is the expected number of items of class c with pattern p."""
        states = np.array([1 - votes, votes], float)
        # Axes: class, state of LF i, state of LF j, LF i, LF j.
        joint = np.einsum("cp,api,bpj->cabij", counts, states, states, optimize=True)
        marginals = np.einsum("cp,api->cai", counts, states)
        class_totals = counts.sum(axis=1)
        independent = np.einsum(
            "cai,cbj,c->cabij",
            marginals,
            marginals,
            1 / np.maximum(class_totals, 1e-12),
        )
        covariances = (joint - independent)[:, 1, 1].sum(axis=0)
        mutual_info = (joint * np.log((joint + 1e-12) / (independent + 1e-12))).sum(
            axis=(0, 1, 2)
        )
        # A dependency requires positive covariance and a gain above the BIC penalty for its two parameters.
        parents = _maximum_spanning_forest(
            np.where(covariances > 0, mutual_info, 0) - np.log1p(class_totals.sum())
        )

        prior = np.where(
            np.arange(2)[:, None] == target_classes, PRIOR_RIGHT, PRIOR_WRONG
        )
        marginal_rates = (marginals[:, 1] + prior) / (
            class_totals[:, None] + prior + PRIOR_SILENT
        )
        parent_fired = _parent_votes(votes, parents)
        parent_states = np.array([1 - parent_fired, parent_fired], float)
        fire_counts = np.einsum("cp,api,pi->cia", counts, parent_states, votes)
        totals = np.einsum("cp,api->cia", counts, parent_states)
        smoothed_counts = marginals[:, 1] + prior
        std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
        return cls(
            prevalence=(class_totals[1] + 0.1) / (class_totals.sum() + 1),
            parents=parents,
            fire_rates=(fire_counts + marginal_rates[:, :, None]) / (totals + 1),
            accuracies=smoothed_counts[target_classes, np.arange(len(parents))]
            / smoothed_counts.sum(axis=0),
            correlations=covariances / np.outer(std_devs, std_devs),
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest (-1 for roots), using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        parent, child = np.unravel_index(
            np.where(np.outer(visited, ~visited), gains, -np.inf).argmax(), gains.shape
        )
        parents[child], visited[child] = (
            parent if gains[parent, child] > 0 else -1
        ), True
    return parents
