"""Brute-force reference implementations of the statistics, suitable only for small inputs."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, fitted with damped Newton steps.

    Minimizes the summed log loss plus half the sum of squared weights, excluding the intercept.
    """

    def __init__(self, features: pd.DataFrame, labels: pd.Series) -> None:
        x = self._design(features)
        y = labels.to_numpy(float)
        self.fitted = 0 < y.sum() < len(y)
        self.coefficients = self.std_errors = [None] * x.shape[1]
        if not self.fitted:
            return
        penalty = np.diag([0.0] + [1.0] * features.shape[1])
        beta = np.zeros(x.shape[1])
        for _ in range(200):
            p = sigmoid(x @ beta)
            hessian = x.T * (p * (1 - p)) @ x + penalty
            beta -= 0.3 * np.linalg.solve(hessian, x.T @ (p - y) + penalty @ beta)
        self.coefficients = beta.tolist()
        self.std_errors = np.sqrt(np.diag(np.linalg.inv(hessian))).tolist()

    def predict(self, features: pd.DataFrame) -> list[float | None]:
        """Return each row's predicted probability, or None for every row if the training data lacked a class."""
        if not self.fitted:
            return [None] * len(features)
        return sigmoid(
            (self._design(features) * self.coefficients).sum(axis=1)
        ).tolist()

    @staticmethod
    def _design(features: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), features.to_numpy(float)])


def auc_and_ks(scores: list, labels: pd.Series) -> tuple[float | None, float | None]:
    """Compute the ROC AUC and KS statistic. Both are None if any score is None or either class is absent."""
    is_default = np.asarray(labels) == 1
    if None in list(scores) or is_default.all() or not is_default.any():
        return None, None
    scores = np.asarray(scores, float)
    positives = np.sort(scores[is_default])
    negatives = np.sort(scores[~is_default])
    concordant_counts = (
        negatives.searchsorted(positives, "left")
        + negatives.searchsorted(positives, "right")
    ) / 2
    cdf_diffs = positives.searchsorted(scores) / len(
        positives
    ) - negatives.searchsorted(scores) / len(negatives)
    return float(concordant_counts.mean() / len(negatives)), float(
        np.abs(cdf_diffs).max()
    )


def class_positions(pdf: pd.DataFrame) -> pd.Series:
    """Return each account's zero-based rank within its class, ordered by MD5 digest."""
    digests = pdf["account_id"].map(
        lambda account_id: hashlib.md5(f"split:42:{account_id}".encode()).hexdigest()
    )
    return (
        pdf.assign(digest=digests)
        .sort_values("digest")
        .groupby("label")
        .cumcount()
        .reindex(pdf.index)
    )


def is_in_test_split(pdf: pd.DataFrame) -> pd.Series:
    """Return whether each account is in the test set of the stratified 70/30 split."""
    test_size = math.ceil(Fraction(3 * len(pdf), 10))
    n_test_defaults = math.floor(
        Fraction(test_size * int(pdf["label"].sum()), max(len(pdf), 1)) + Fraction(1, 2)
    )
    return class_positions(pdf) < np.where(
        pdf["label"] == 1, n_test_defaults, test_size - n_test_defaults
    )


def isotonic_steps(scores: pd.Series, labels: pd.Series) -> list[tuple]:
    """Compute isotonic regression steps by repeatedly pooling the longest prefix with the lowest default rate."""
    score_counts = labels.groupby(scores).agg(["size", "sum"])
    steps = []
    while len(score_counts):
        cumulative_counts = score_counts.cumsum()
        rates = [
            Fraction(int(n_defaults), int(n_rows))
            for n_rows, n_defaults in cumulative_counts.to_numpy()
        ]
        end = len(rates) - 1 - rates[::-1].index(min(rates))
        n_rows, n_defaults = cumulative_counts.iloc[end].tolist()
        steps.append(
            (
                len(steps) + 1,
                score_counts.index[0],
                score_counts.index[end],
                n_rows,
                n_defaults,
                n_defaults / n_rows,
            )
        )
        score_counts = score_counts.iloc[end + 1 :]
    return steps
