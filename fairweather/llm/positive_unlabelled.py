"""Positive-unlabelled (PU) learning: fit a linear classifier without labelled negative examples.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator".
"""

from typing import NamedTuple

import numpy as np

# Cap the bias so that an example with no features is classified as negative, regardless of the prior.
_MAX_BIAS = -1.0

_ERROR_PROBABILITY = 0.1


class Examples(NamedTuple):
    """Training examples as a sparse matrix in coordinate (COO) format, with label masks.

    Example ``rows[i]`` has value ``amounts[i]`` for feature ``columns[i]``. It may be both positive and unlabelled.
    """

    rows: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray
    is_positive: np.ndarray
    is_unlabelled: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def estimate_prior(examples: Examples, num_features: int) -> float:
    """Estimate the fraction of unlabelled examples that are positive from PU data alone, or 0 with no features.

    For any feature set, its coverage of the unlabelled examples divided by its coverage of the positives is an upper
    bound on the prior, with equality if only positives have those features. Features are added in decreasing order of
    purity, up to the cutoff that minimises the ratio's upper confidence bound. See Garg et al., "Mixture Proportion
    Estimation and PU Learning: A Modern Approach".
    """
    if not num_features:
        return 0.0
    masks = examples.is_positive, examples.is_unlabelled
    positive_counts, unlabelled_counts = (
        np.bincount(examples.columns, mask[examples.rows], num_features)
        for mask in masks
    )
    feature_ranks = np.argsort(
        np.argsort((unlabelled_counts + 1) / (positive_counts + 1), kind="stable")
    )
    min_ranks = np.full(len(examples.is_positive), num_features)
    np.minimum.at(min_ranks, examples.rows, feature_ranks[examples.columns])
    cumulative_counts = (
        np.bincount(min_ranks[mask], minlength=num_features + 1).cumsum()
        for mask in masks
    )
    positive_coverage, unlabelled_coverage = (
        counts[:-1] / counts[-1] for counts in cumulative_counts
    )
    error_margin = sum(
        np.sqrt(np.log(4 / _ERROR_PROBABILITY) / (2 * mask.sum())) for mask in masks
    )
    cutoff = np.argmax(positive_coverage / (unlabelled_coverage + error_margin))
    return float(unlabelled_coverage[cutoff] / positive_coverage[cutoff])


def risk(
    margins: np.ndarray, positive_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> float:
    """Return the non-negative risk under the sigmoid loss. See ``risk_gradient`` for the sample weights."""
    scores = sigmoid(margins)
    return positive_weights @ (1 - scores) + max(
        0.0, (unlabelled_weights - positive_weights) @ scores
    )


def risk_gradient(
    margins: np.ndarray, positive_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Return the per-example gradient of the non-negative risk under the sigmoid loss.

    ``unlabelled_weights`` sum to 1 and ``positive_weights`` sum to the class prior. The negative-class risk is the risk
    over all unlabelled examples minus the positives' contribution. An estimate below zero indicates overfitting, so
    the step performs gradient ascent on that term instead.
    """
    scores = sigmoid(margins)
    negative_weights = unlabelled_weights - positive_weights
    return (
        scores
        * (1 - scores)
        * (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
    )


def fit_weights(
    examples: Examples,
    num_features: int,
    prior: float,
    l1_penalty: float = 0.02,
    num_steps: int = 400,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and a negative bias by projected gradient descent with Adam.

    Features that always co-occur are updated together and may overshoot, so the lowest-loss iterate is returned.

    Args:
        prior: Fraction of unlabelled examples that are positive.
        l1_penalty: Cost per unit of weight, measured in missed positives. Favours features that explain many examples.
    """
    positive_weights = prior * examples.is_positive / examples.is_positive.sum()
    unlabelled_weights = examples.is_unlabelled / examples.is_unlabelled.sum()
    params = np.append(
        np.zeros(num_features), min(np.log(prior / (1 - prior)), _MAX_BIAS)
    )
    first_moment, second_moment = np.zeros((2, num_features + 1))
    best_params, best_loss = params, np.inf
    for step in range(1, num_steps + 1):
        margins = params[-1] + np.bincount(
            examples.rows,
            params[examples.columns] * examples.amounts,
            len(positive_weights),
        )
        if (
            loss := risk(margins, positive_weights, unlabelled_weights)
            + l1_penalty * positive_weights.max() * params[:-1].sum()
        ) < best_loss:
            best_params, best_loss = params.copy(), loss
        margin_gradient = risk_gradient(margins, positive_weights, unlabelled_weights)
        weight_gradient = np.bincount(
            examples.columns,
            margin_gradient[examples.rows] * examples.amounts,
            num_features,
        )
        gradient = np.append(
            weight_gradient + l1_penalty * positive_weights.max(), margin_gradient.sum()
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1], params[-1] = np.maximum(params[:-1], 0), min(params[-1], _MAX_BIAS)
    return best_params[:-1], float(best_params[-1])
