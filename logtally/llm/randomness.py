"""Statistical tests of whether a string was drawn uniformly at random from an encoding's alphabet.

Each test returns a p-value: the probability that a random string of the same length shows at least as much structure.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from math import comb, erfc, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common encodings, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers the token, if any. Numbers and single-case words return None."""
    chars = set(token)
    if any(
        chars.issubset(char_class)
        for char_class in (digits, ascii_lowercase, ascii_uppercase)
    ):
        return None
    return next(
        (
            name
            for name, classes in ENCODINGS.items()
            if chars.issubset("".join(classes))
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine all randomness tests into a single p-value.

    The two composition tests are dependent, as are the two order tests, so each pair is combined with Simes's method.
    Order is tested conditional on composition, so the pairs are independent and can be combined with Fisher's method.
    """
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    symbols = [alphabet.index(character) for character in token]
    composition_p = _simes_p_value(
        symbol_uniformity_p_value(symbols, len(alphabet)),
        class_uniformity_p_value(token, classes),
    )
    product = composition_p * _simes_p_value(
        runs_p_value(symbols, len(alphabet)), serial_correlation_p_value(symbols)
    )
    return product * (1 - log(product)) if product else 0.0


def symbol_uniformity_p_value(symbols: Sequence[int], alphabet_size: int) -> float:
    """Run Pearson's chi-squared test that all ``alphabet_size`` symbols are equally likely.

    A token may be shorter than its alphabet, so the statistic is compared with a chi-squared distribution matched
    to its exact mean, variance and skewness at this length, rather than with the asymptotic distribution.
    """
    n = len(symbols)
    statistic = (
        alphabet_size / n * sum(count * count for count in Counter(symbols).values())
        - n
    )
    prob = 1 / alphabet_size
    pair_variance = comb(n, 2) * prob * (1 - prob)
    skewness = (
        pair_variance * (1 - 2 * prob) + 6 * comb(n, 3) * prob**2 * (1 - prob)
    ) / pair_variance**1.5
    z_score = (statistic - (alphabet_size - 1)) / sqrt(
        2 * (alphabet_size - 1) * (1 - 1 / n)
    )
    dof = 8 / skewness**2
    return _chi_squared_tail(dof + z_score * sqrt(2 * dof), dof)


def class_uniformity_p_value(token: str, classes: Sequence[str]) -> float:
    """Run a chi-squared test on digit, uppercase and lowercase counts, which has power even on short tokens."""
    expected_per_symbol = len(token) / sum(map(len, classes))
    cells = (
        (sum(map(token.count, chars)), len(chars) * expected_per_symbol)
        for chars in classes
    )
    return _chi_squared_tail(
        sum((observed - expected) ** 2 / expected for observed, expected in cells),
        len(classes) - 1,
    )


def runs_p_value(symbols: Sequence[int], alphabet_size: int) -> float:
    """Apply the Wald-Wolfowitz runs test to symbols from the lower and upper halves of the alphabet."""
    in_upper_half = [2 * symbol >= alphabet_size for symbol in symbols]
    n = len(in_upper_half)
    n_upper = sum(in_upper_half)
    expected_transitions = 2 * n_upper * (n - n_upper) / n
    variance = expected_transitions * (expected_transitions - 1) / (n - 1)
    if variance <= 0:
        return 1.0
    transitions = sum(prev != curr for prev, curr in pairwise(in_upper_half))
    return _two_sided_p_value(
        max(abs(transitions - expected_transitions) - 0.5, 0) / sqrt(variance)
    )


def serial_correlation_p_value(symbols: Sequence[int]) -> float:
    """Test the symbol values for circular lag-1 autocorrelation."""
    n = len(symbols)
    mean = sum(symbols) / len(symbols)
    centred = [symbol - mean for symbol in symbols]
    sum_of_squares = sum(value * value for value in centred)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum(prev * curr for prev, curr in pairwise([*centred, centred[0]]))
        / sum_of_squares
    )
    return _two_sided_p_value(
        abs(correlation + 1 / (n - 1)) * (n - 1) / sqrt(n * (n - 3) / (n + 1))
    )


def _two_sided_p_value(z_score: float) -> float:
    return erfc(z_score / sqrt(2))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        erfc(((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / sqrt(2 * variance))
        / 2
    )


def _simes_p_value(p1: float, p2: float) -> float:
    return min(2 * min(p1, p2), max(p1, p2))
