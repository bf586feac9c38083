"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "lower base32": "234567" + ascii_lowercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Candidate p-value thresholds for separating non-random from random strings.
P_VALUE_THRESHOLDS = (0.001, 0.003, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters, or None."""
    chars = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if chars.issubset(alphabet)), None
    )


def run_randomness_tests(token: str, alphabet: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is a random string over the alphabet.

    The tests cover symbol frequencies, frequencies and runs of character classes (digits and punctuation, uppercase,
    lowercase), and the order of symbols within their classes, so they are nearly independent.
    """
    ascii_to_symbol = np.zeros(128, np.int64)
    ascii_to_symbol[list(alphabet.encode())] = range(len(alphabet))
    symbols = ascii_to_symbol[np.frombuffer(token.encode(), np.uint8)]
    symbol_to_class = np.unique(
        [char.isupper() + 2 * char.islower() for char in alphabet], return_inverse=True
    )[1]
    class_sizes = np.bincount(symbol_to_class)
    classes = symbol_to_class[symbols]
    position_in_class = (
        symbols - symbol_to_class.searchsorted(classes) + 0.5
    ) / class_sizes[classes]
    return {
        "symbol uniformity": _uniformity_p_value(symbols, np.ones(len(alphabet))),
        "class uniformity": _uniformity_p_value(classes, class_sizes),
        "runs": _runs_p_value(classes),
        "serial correlation": _serial_correlation_p_value(position_in_class),
    }


def combined_p_value(token: str, alphabet: str) -> float:
    """Combine the p-values of `run_randomness_tests` using Fisher's method. Roughly uniform for random strings."""
    p_values = run_randomness_tests(token, alphabet).values()
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def select_fdr_threshold(
    counts_above: Sequence[int], false_discovery_rate: float
) -> float:
    """Return the lowest of `P_VALUE_THRESHOLDS` above which at most the given fraction of strings is non-random.

    `counts_above` holds the number of strings above each threshold for one encoding and length class. P-values cluster
    near 0 for non-random strings and are uniform for random ones. The count above the last threshold therefore gives
    an estimate of the number of random strings (Storey, 2002), and any excess above a lower threshold is non-random.
    Only an excess beyond two standard errors counts.
    """
    n_random = (counts_above[-1] + 1 + 2 * math.sqrt(counts_above[-1])) / (
        1 - P_VALUE_THRESHOLDS[-1]
    )
    threshold_counts = zip(P_VALUE_THRESHOLDS, counts_above, strict=True)
    return next(
        threshold
        for threshold, count in threshold_counts
        if n_random * (1 - threshold) >= (1 - false_discovery_rate) * count
    )


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared survival function, P(X >= `statistic`)."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    exponents = np.arange(degrees_of_freedom % 2 / 2, degrees_of_freedom / 2).tolist()
    series = sum(
        math.exp(exponent * math.log(half) - half - math.lgamma(exponent + 1))
        for exponent in exponents
    )
    return min(1.0, series + degrees_of_freedom % 2 * math.erfc(math.sqrt(half)))


def _uniformity_p_value(categories: np.ndarray, category_sizes: np.ndarray) -> float:
    expected = len(categories) * category_sizes / category_sizes.sum()
    observed = np.bincount(categories, minlength=len(category_sizes))
    return chi_squared_tail(
        ((observed - expected) ** 2 / expected).sum(), len(category_sizes) - 1
    )


def _runs_p_value(classes: np.ndarray) -> float:
    """Return the p-value of the multi-class Wald-Wolfowitz runs test."""
    n = float(len(classes))
    counts = np.bincount(classes).astype(float)
    sum_squares = (counts**2).sum()
    sum_cubes = (counts**3).sum()
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1))
    n_runs = 1 + np.count_nonzero(np.diff(classes))
    return (
        _two_sided_p_value((n_runs - (n + 1 - sum_squares / n)) / math.sqrt(variance))
        if variance > 0
        else 1.0
    )


def _serial_correlation_p_value(values: np.ndarray) -> float:
    n, centred = len(values), values - values.mean()
    if not np.ptp(values):
        return 0.0
    correlation = (centred[1:] @ centred[:-1]) / (centred @ centred)
    return _two_sided_p_value((correlation + 1 / n) * n * math.sqrt(n - 1) / (n - 2))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
