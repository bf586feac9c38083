"""A linear-chain conditional random field with two tags: inside and outside a span.

A tag sequence's score is the sum of its inside tokens' feature weights, plus `cohesion` for each adjacent pair of
inside tokens. With two tags, any transition matrix can be reduced to this form.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_MAX_SCORE = 30
_LBFGS_HISTORY_SIZE = 10


class TokenSequences(NamedTuple):
    """Concatenated tokens of multiple texts. Features are defined per word type, so each is looked up once per type."""

    types: np.ndarray
    follows: np.ndarray
    feature_types: np.ndarray
    feature_numbers: np.ndarray


class Posterior(NamedTuple):
    """Per-token marginals P(inside) and P(token and previous token inside), plus the log partition function."""

    inside: np.ndarray
    both_inside: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class Crf:
    """A CRF with per-feature `weights`, a `bias` shared by all tokens, and the inside-to-inside score `cohesion`."""

    weights: np.ndarray
    bias: float
    cohesion: float

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        n_features: int,
        l2_penalty: float = 0.1,
        iterations: int = 30,
    ) -> Self:
        """Fit the model by maximising the log-likelihood of `tags` minus `l2_penalty` times half the squared weights."""
        n_inside_pairs = (tags & np.roll(tags, 1) & sequences.follows).sum()

        def sum_by_feature(token_values: np.ndarray) -> np.ndarray:
            type_sums = np.bincount(sequences.types, token_values)
            return np.bincount(
                sequences.feature_numbers,
                type_sums[sequences.feature_types],
                n_features,
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[2:], *params[:2])
            scores = model.token_scores(sequences)
            posterior = forward_backward(scores, model.cohesion, sequences.follows)
            errors = posterior.inside - tags
            penalised_params = np.append(0, params[1:])
            gradient = np.concatenate(
                [
                    [errors.sum(), posterior.both_inside.sum() - n_inside_pairs],
                    sum_by_feature(errors),
                ]
            )
            nll = (
                posterior.log_partition
                - scores[tags].sum()
                - model.cohesion * n_inside_pairs
            )
            return (
                nll + l2_penalty / 2 * (penalised_params @ penalised_params),
                gradient + l2_penalty * penalised_params,
            )

        positive_rate = (tags.sum() + 0.5) / (len(tags) + 1)
        initial_params = np.append(np.log(positive_rate), np.zeros(n_features + 1))
        hessian_diag = (
            np.concatenate(
                [[tags.sum(), n_inside_pairs], sum_by_feature(positive_rate + tags)]
            )
            / 10
            + l2_penalty
        )
        params = minimise_lbfgs(
            loss_and_gradient, initial_params, hessian_diag, iterations
        )
        return cls(params[2:], *params[:2])

    def token_scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's emission score for the inside tag."""
        n_types = sequences.types.max(initial=0) + 1
        type_scores = np.bincount(
            sequences.feature_types, self.weights[sequences.feature_numbers], n_types
        )
        return self.bias + type_scores[sequences.types]

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its full sequence."""
        return forward_backward(
            self.token_scores(sequences), self.cohesion, sequences.follows
        ).inside


def forward_backward(
    scores: np.ndarray, transition_score: float, has_previous: np.ndarray
) -> Posterior:
    """Run exact inference on all sequences at once. `has_previous` is false for the first token of each sequence.

    Messages are the odds that a token is inside: `forward` given the tokens up to it, `backward` given those from it on.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(
        has_previous, np.exp(np.clip(transition_score, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * transitions, odds, ones)
    backward = _solve_recurrence(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones
    )[::-1]
    inside_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_weights = has_previous * transitions * prev_forward * backward
    return Posterior(
        inside_odds / (1 + inside_odds),
        pair_weights / (1 + prev_forward + backward + pair_weights),
        np.log1p(forward).sum(),
    )


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    hessian_diag: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise with L-BFGS. `loss_fn` returns the loss and its gradient; `hessian_diag` estimates the Hessian diagonal."""
    x, (loss, gradient), history = x0, loss_fn(x0), []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append((step @ direction) / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction / hessian_diag
        if history:
            step, grad_diff = history[-1]
            direction *= (step @ grad_diff) / (grad_diff @ (grad_diff / hessian_diag))
        else:
            direction /= max(1, np.abs(direction).max())
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)) * step
            )
        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ) + 1e-9 * abs(loss):
            direction = direction / 2
        grad_diff = trial[1] - gradient
        if direction @ grad_diff < 1e-9:
            break
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (direction, grad_diff)]
        x, (loss, gradient) = x + direction, trial
    return x


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) for all t, starting from x[-1] = 0.

    Two consecutive steps compose into one of the same form, so the odd indices form a subproblem of half the size.
    The number of array operations is therefore logarithmic in the sequence length.
    """
    x = np.zeros(len(a) + 1)
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            [coeffs[half] for coeffs in (a, b, c)]
            for half in (np.s_[:-1:2], np.s_[1::2])
        )
        scale = 1 / (c2 * b1 + 1)
        x[2::2] = _solve_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
    prev_x = x[:-1:2]
    x[1::2] = (a[::2] * prev_x + b[::2]) / (c[::2] * prev_x + 1)
    return x[1:]
