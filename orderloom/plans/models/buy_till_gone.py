"""Beta-geometric/beta-Bernoulli (BG/BB) model of repeat purchases and churn.

Based on Fader, Hardie and Shang, "Customer-base analysis in a discrete-time noncontractual setting" (2010). Each
customer has a probability of churning permanently before each month, and a probability of purchasing in each month
while active. Both probabilities are beta-distributed across customers.

A customer's purchase *pattern* is a sufficient statistic: months since the first purchase (`observed`), how many
of those had a purchase (`repeats`), and the last one that did (`latest`). The model is therefore fitted on
customer counts per pattern.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np

from orderloom.errors import NotConvergedError

# Log-likelihood, gradient for the four parameters, and flattened 4x4 outer product of the scores.
EVIDENCE_SIZE = 1 + 4 + 16

_TOLERANCE = 1e-3
_FINITE_DIFFERENCE_STEP = 1e-6
# A weak normal prior on the log-parameters keeps them finite when there are few customers.
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class PurchasePatterns:
    repeats: np.ndarray
    latest: np.ndarray
    observed: np.ndarray


@dataclass(frozen=True)
class BetaGeoBetaBinomModel:
    """BG/BB model with purchase probability ~ Beta(`alpha`, `beta`) and churn probability ~ Beta(`gamma`, `delta`)."""

    alpha: float
    beta: float
    gamma: float
    delta: float

    def evidence(self, patterns: PurchasePatterns, customers: np.ndarray) -> np.ndarray:
        """Return the log-likelihood, gradient and score outer product as a vector of length `EVIDENCE_SIZE`.

        Patterns are weighted by the counts in `customers`. Derivatives are with respect to the log-parameters.
        """

        def compute_log_likelihoods(scale_factors: np.ndarray) -> np.ndarray:
            return np.logaddexp.reduce(
                type(self)(*scale_factors * astuple(self))._log_chances(patterns),
                axis=1,
            )

        baseline = compute_log_likelihoods(np.ones(4))
        scores = np.array(
            [
                (
                    compute_log_likelihoods(np.exp(_FINITE_DIFFERENCE_STEP * axis))
                    - baseline
                )
                / _FINITE_DIFFERENCE_STEP
                for axis in np.eye(4)
            ]
        )
        return np.concatenate(
            [
                [customers @ baseline],
                scores @ customers,
                ((scores * customers) @ scores.T).ravel(),
            ]
        )

    def chance_active(self, patterns: PurchasePatterns) -> np.ndarray:
        """Return the probability that a customer is still active in the month after the observation period."""
        log_probs = self._log_chances(patterns)
        log_survival = log_probs[
            np.arange(len(log_probs)), patterns.observed
        ] - np.logaddexp.reduce(log_probs, axis=1)
        return np.exp(log_survival) * self._chance_to_stay(patterns.observed)

    def expected_purchase_months(
        self, patterns: PurchasePatterns, months: int, discount: float
    ) -> np.ndarray:
        """Return expected purchase months over the next `months`, discounted to the end of the observation period."""
        unique_observed, inverse_indices = np.unique(
            patterns.observed, return_inverse=True
        )
        tenures = unique_observed[:, None] + np.arange(1, months)
        residual_lifetime = discount * (
            1 + np.cumprod(discount * self._chance_to_stay(tenures), axis=1).sum(axis=1)
        )
        purchase_prob = (self.alpha + patterns.repeats) / (
            self.alpha + self.beta + patterns.observed
        )
        return (
            self.chance_active(patterns)
            * purchase_prob
            * residual_lifetime[inverse_indices]
        )

    def _chance_to_stay(self, tenures: np.ndarray) -> np.ndarray:
        return (self.delta + tenures) / (self.gamma + self.delta + tenures)

    def _log_chances(self, patterns: PurchasePatterns) -> np.ndarray:
        """Return the joint log-probability of each pattern (rows) and tenure in months (columns)."""
        tenures = np.arange(patterns.observed.max(initial=0) + 1)
        repeats = patterns.repeats[:, None]
        latest = patterns.latest[:, None]
        observed = patterns.observed[:, None]

        def log_rising_factorial(base: float) -> np.ndarray:
            return np.concatenate([[0.0], np.cumsum(np.log(base + tenures[:-1]))])

        idle_months = np.maximum(tenures - repeats, 0)
        log_purchase = (
            log_rising_factorial(self.alpha)[repeats]
            + log_rising_factorial(self.beta)[idle_months]
            - log_rising_factorial(self.alpha + self.beta)
        )
        log_survival = log_rising_factorial(self.delta) - log_rising_factorial(
            self.gamma + self.delta
        )
        log_churn = np.where(
            tenures < observed, np.log1p(-self._chance_to_stay(tenures)), 0.0
        )
        return np.where(
            (latest <= tenures) & (tenures <= observed),
            log_purchase + log_survival + log_churn,
            -np.inf,
        )


def fit(
    evaluate_likelihood: Callable[[BetaGeoBetaBinomModel], np.ndarray],
    max_passes: int = 200,
) -> BetaGeoBetaBinomModel:
    """Maximize the likelihood with BFGS, initializing the Hessian from the outer product of the scores.

    `evaluate_likelihood` sums a model's `evidence` over all patterns, whether local or distributed. Raises
    `NotConvergedError` if the parameters have not converged after `max_passes` evaluations.
    """
    log_params = np.zeros(4)
    step = np.zeros(4)
    best_objective = -np.inf
    prev_gradient = None
    hessian = None
    for _ in range(max_passes):
        candidate = log_params + step
        [log_likelihood], gradient, outer_product = np.split(
            evaluate_likelihood(BetaGeoBetaBinomModel(*np.exp(candidate).tolist())),
            [1, 5],
        )
        objective = log_likelihood - _PRIOR_PRECISION * (candidate @ candidate) / 2
        gradient = gradient - _PRIOR_PRECISION * candidate
        if objective > best_objective:
            if (
                hessian is None
                or (gradient_diff := prev_gradient - gradient) @ step <= 0
            ):
                hessian = outer_product.reshape(4, 4) + _PRIOR_PRECISION * np.eye(4)
            else:
                predicted_diff = hessian @ step
                hessian += np.outer(gradient_diff, gradient_diff) / (
                    gradient_diff @ step
                ) - np.outer(predicted_diff, predicted_diff) / (predicted_diff @ step)
            log_params = candidate
            best_objective = objective
            prev_gradient = gradient
            step = np.linalg.solve(hessian, prev_gradient)
            step /= max(1.0, np.abs(step).max())
        else:
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            return BetaGeoBetaBinomModel(*np.exp(log_params).tolist())
    raise NotConvergedError(
        f"The purchase model had not settled after {max_passes} passes"
    )
