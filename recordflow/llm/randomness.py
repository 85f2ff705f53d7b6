"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet.

Implements the frequency, runs and serial-correlation tests from Knuth, "The Art of Computer
Programming", volume 2, section 3.3.2. Each returns a p-value, which is small for ordinary text.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes.

    If `needs_digit` is set, the encoding is only inferred for strings that contain a digit.
    """

    name: str
    classes: tuple[str, ...]
    needs_digit: bool = False

    @cached_property
    def values(self) -> dict[str, int]:
        return {symbol: value for value, symbol in enumerate("".join(self.classes))}

    @property
    def bits(self) -> float:
        return math.log2(len(self.values))


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("decimal", (digits,)),
    Encoding("hex", (digits, "abcdef"), needs_digit=True),
    Encoding("upper hex", (digits, "ABCDEF"), needs_digit=True),
    Encoding("base32", ("234567", ascii_uppercase), needs_digit=True),
    Encoding("base36", (digits, ascii_lowercase), needs_digit=True),
    Encoding("upper base36", (digits, ascii_uppercase), needs_digit=True),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", ("+/", digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64url", ("-_", digits, ascii_uppercase, ascii_lowercase)),
    Encoding("mixed", ("+/-_", digits, ascii_uppercase, ascii_lowercase)),
)


def infer_encoding(string: str) -> Encoding:
    """Return the smallest encoding compatible with a string of letters, digits and `+/-_`."""
    symbols = set(string)
    has_digit = not symbols.isdisjoint(digits)
    candidates = (
        encoding for encoding in ENCODINGS if has_digit or not encoding.needs_digit
    )
    return next(
        encoding for encoding in candidates if symbols <= encoding.values.keys()
    )


def randomness_p_value(string: str, encoding: Encoding) -> float:
    """Combine the p-values of all tests using the Simes method, which allows for correlated tests."""
    counts = Counter(string)
    alphabet_size = len(encoding.values)
    values = [encoding.values[symbol] for symbol in string]
    p_values = [
        symbol_uniformity_test(counts, alphabet_size),
        class_uniformity_test(counts, encoding),
        runs_test(values, alphabet_size),
        serial_correlation_test(values, alphabet_size),
    ]
    return min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1))


def symbol_uniformity_test(counts: Counter, alphabet_size: int) -> float:
    """Run a chi-squared test on symbol frequencies, which are skewed in natural language."""
    length = counts.total()
    statistic = (
        sum(count * count for count in counts.values()) * alphabet_size / length
        - length
    )
    return _chi_squared_tail(statistic, alphabet_size - 1)


def class_uniformity_test(counts: Counter, encoding: Encoding) -> float:
    """Run a chi-squared test on character class frequencies. It has power even for short strings."""
    expected_per_symbol = counts.total() / len(encoding.values)
    statistic = 0.0
    for char_class in encoding.classes:
        observed = sum(
            count for symbol, count in counts.items() if symbol in char_class
        )
        expected = expected_per_symbol * len(char_class)
        statistic += (observed - expected) ** 2 / expected
    return _chi_squared_tail(statistic, len(encoding.classes) - 1)


def runs_test(values: list[int], alphabet_size: int) -> float:
    """Test the number of runs in the lower and upper halves of the alphabet.

    In a random string, half of all adjacent pairs are expected to end a run.
    """
    n_pairs = len(values) - 1
    transitions = sum(
        left != right
        for left, right in pairwise(2 * value < alphabet_size for value in values)
    )
    return _two_sided_p_value(
        max(abs(2 * transitions - n_pairs) - 1, 0) / math.sqrt(max(n_pairs, 1))
    )


def serial_correlation_test(values: list[int], alphabet_size: int) -> float:
    """Test for correlation between adjacent symbols, as in counters and alphabetical sequences."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = sum(
        (left - mean) * (right - mean) for left, right in pairwise(values)
    )
    return _two_sided_p_value(
        product_sum / variance / math.sqrt(max(len(values) - 1, 1))
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared upper tail probability, using the Wilson-Hilferty approximation."""
    if degrees_of_freedom == 0:
        return 1.0
    variance = 2 / (9 * degrees_of_freedom)
    z_score = (math.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(
        variance
    )
    return math.erfc(z_score / math.sqrt(2)) / 2
