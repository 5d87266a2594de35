"""Statistical tests of whether a token is uniformly random over its encoding's alphabet (Knuth, vol. 2)."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

CHARACTER_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/-_",
)
# Alphabets of common binary-to-text encodings, smallest first, each in digit order.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None if there is none."""
    token_chars = set(token)
    return next(
        (
            name
            for name, alphabet in ENCODINGS.items()
            if token_chars.issubset(alphabet)
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value of all tests, under the null hypothesis that the token is uniformly random.

    The p-values are combined with Simes' method, which remains valid even though the tests are not independent.
    """
    alphabet = ENCODINGS[encoding]
    digits = [alphabet.index(character) for character in token]
    p_values = sorted(
        [
            symbol_uniformity_test(digits, len(alphabet)),
            character_class_test(token, alphabet),
            runs_test(digits, len(alphabet)),
            serial_correlation_test(digits, len(alphabet)),
        ]
    )
    return min(
        p_value * len(p_values) / rank for rank, p_value in enumerate(p_values, 1)
    )


def symbol_uniformity_test(digits: Sequence[int], base: int) -> float:
    """Chi-squared test that all symbols of the alphabet are equally frequent."""
    statistic = base * sum(count * count for count in Counter(digits).values()) / len(
        digits
    ) - len(digits)
    return chi_squared_tail(statistic, base - 1)


def character_class_test(token: str, alphabet: str) -> float:
    """Chi-squared test on digit, uppercase, lowercase and punctuation frequencies; more powerful on short tokens."""
    counts = Counter(token)
    statistic = 0.0
    n_classes = 0
    for char_class in CHARACTER_CLASSES:
        if class_chars := set(char_class).intersection(alphabet):
            expected = len(token) * len(class_chars) / len(alphabet)
            observed = sum(
                count for character, count in counts.items() if character in class_chars
            )
            statistic = statistic + (observed - expected) ** 2 / expected
            n_classes = n_classes + 1
    return chi_squared_tail(statistic, n_classes - 1)


def runs_test(digits: Sequence[int], base: int) -> float:
    """Two-sided test on the number of runs in the lower and upper halves of the alphabet."""
    n_transitions = sum(
        left != right for left, right in pairwise(2 * digit >= base for digit in digits)
    )
    n_pairs = len(digits) - 1
    return _two_sided_p_value(
        max(abs(n_transitions - n_pairs / 2) - 0.5, 0) / math.sqrt(n_pairs / 4)
    )


def serial_correlation_test(digits: Sequence[int], base: int) -> float:
    """Two-sided test on the lag-1 autocorrelation of the symbols."""
    mean = (base - 1) / 2
    variance = (base * base - 1) / 12
    cross_product_sum = sum(
        (left - mean) * (right - mean) for left, right in pairwise(digits)
    )
    return _two_sided_p_value(cross_product_sum / variance / math.sqrt(len(digits) - 1))


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared upper-tail probability, using a recurrence in steps of two degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    tail = (
        math.erfc(math.sqrt(half_statistic))
        if degrees_of_freedom % 2
        else math.exp(-half_statistic)
    )
    for dof in range(2 - degrees_of_freedom % 2, degrees_of_freedom, 2):
        tail += math.exp(
            dof / 2 * math.log(half_statistic)
            - half_statistic
            - math.lgamma(dof / 2 + 1)
        )
    return min(tail, 1.0)


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
