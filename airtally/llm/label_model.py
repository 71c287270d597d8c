"""A generative label model that infers a latent class from noisy, correlated voters.

Given the class, each vote depends on at most one other. The dependencies form the tree that
maximises conditional mutual information (Chow and Liu, 1968), so highly correlated voters count as
little more than one. Expectation maximisation (EM) fits the tree and the rates to counts of vote
patterns.
"""

from dataclasses import dataclass

import numpy as np

from airtally.llm.logistic import sigmoid

_EM_ITERATIONS = 100
# Initial penalty per dependency edge, in nats per row, and its decay per iteration. This stops
# weak dependencies from absorbing the class signal in early iterations.
_FIRST_PRICE, _PRICE_DECAY = 0.05, 0.9
# Prior firing rates of a voter on negative and positive rows. The prior has the weight of
# _PRIOR_PSEUDOCOUNT rows.
_PRIOR_RATES = np.array([0.01, 0.3])
_CLASS_PRIOR = 0.05
_PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `rates[y, v, p]` is the probability that voter `v` fires given class `y` and vote `p` from
    `parents[v]`. `accuracies` holds each voter's precision, and `correlations` holds the pairwise
    voter correlations conditional on the class.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        parent_votes = _get_parent_votes(votes, self.parents).astype(int)
        rates = self.rates[:, np.arange(len(self.parents)), parent_votes]
        log_prob_neg, log_prob_pos = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            log_prob_pos
            - log_prob_neg
            + np.log(self.positive_share / (1 - self.positive_share))
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    trusted_voters: np.ndarray,
) -> LabelModel:
    """Fit the model by EM to vote patterns with the given `counts`.

    `labels` holds each pattern's known class, or NaN if unlabelled. Labelled rows get at least the
    same total weight as unlabelled rows, so they still anchor the classes in a large corpus. With
    no labels, the initialisation defines the classes: a row starts as positive if any of
    `trusted_voters` fires.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    weights = counts * np.where(is_labelled, labelled_weight, 1)
    posterior = np.where(votes[:, trusted_voters].any(axis=1), 0.9, 0.001)
    for iteration in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        edge_penalty = (
            np.log1p(weights.sum())
            + weights.sum() * _FIRST_PRICE * _PRICE_DECAY**iteration
        )
        model = _maximize_likelihood(
            votes, np.stack([1 - posterior, posterior]) * weights, edge_penalty
        )
        posterior = model.posterior(votes)
    return model


def _maximize_likelihood(
    votes: np.ndarray, soft_counts: np.ndarray, edge_penalty: float
) -> LabelModel:
    """Run the M-step. `soft_counts[y, i]` is the expected count of pattern `i` in class `y`."""
    vote_matrix = votes.astype(float)
    class_totals = soft_counts.sum(axis=1)
    mutual_info = covariance = 0
    for pattern_counts, total in zip(soft_counts, class_totals):
        p_both = (vote_matrix.T * pattern_counts) @ vote_matrix / max(total, 1e-9)
        a, b = np.meshgrid(np.diag(p_both), np.diag(p_both))
        joint = np.array([p_both, a - p_both, b - p_both, 1 - a - b + p_both]).clip(
            1e-12
        )
        marginal_product = np.array(
            [a * b, a * (1 - b), (1 - a) * b, (1 - a) * (1 - b)]
        ).clip(1e-12)
        mutual_info += total * (joint * np.log(joint / marginal_product)).sum(axis=0)
        covariance += total * (p_both - a * b)

    parents = _build_max_spanning_forest(mutual_info, edge_penalty)
    parent_votes = _get_parent_votes(votes, parents)
    rates = [
        (soft_counts @ (votes & mask) + _PRIOR_PSEUDOCOUNT * _PRIOR_RATES[:, None])
        / (soft_counts @ mask + _PRIOR_PSEUDOCOUNT)
        for mask in (~parent_votes, parent_votes)
    ]
    vote_counts = soft_counts @ vote_matrix
    stddev = np.sqrt(np.diag(covariance).clip(1e-12))
    return LabelModel(
        positive_share=(class_totals[1] + _PRIOR_PSEUDOCOUNT * _CLASS_PRIOR)
        / (class_totals.sum() + _PRIOR_PSEUDOCOUNT),
        parents=parents,
        rates=np.stack(rates, axis=2),
        accuracies=(vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _build_max_spanning_forest(
    mutual_info: np.ndarray, edge_penalty: float
) -> np.ndarray:
    """Return each voter's parent using Prim's algorithm, or -1 if no edge exceeds the penalty."""
    num_voters = len(mutual_info)
    parents = np.full(num_voters, -1)
    best_weights = np.full(num_voters, edge_penalty)
    unvisited = np.ones(num_voters, bool)
    for _ in range(num_voters):
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > best_weights)
        parents[improved], best_weights[improved] = node, mutual_info[node, improved]
    return parents


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)
