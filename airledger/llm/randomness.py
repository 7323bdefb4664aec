"""Distinguish random tokens, such as keys, from words and identifiers using statistical tests.

Each token is assigned the smallest known encoding that covers its characters. The tests check
whether the characters are independent, uniform draws from that alphabet, and their p-values are
combined with Fisher's method. They have little power on short tokens, so the null hypothesis is
then reversed: the statistic for ordinary text grows linearly with length, which gives a p-value for
ordinary text of this length looking as random. False discovery rate control is applied to these.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# The most frequent letters in European languages, and the vowels.
_COMMON_LETTERS = "etaoinshr"
_VOWELS = "aeiouAEIOU"

_DEGREES_OF_FREEDOM = 8
# Critical value of Fisher's statistic, exceeded by one in 100,000 random tokens.
_MAX_EVIDENCE = 37.3


@dataclass(frozen=True, eq=False)
class Encoding:
    """A token alphabet. `drift` is the minimum Fisher statistic per character of ordinary text."""

    name: str
    drift: float
    ranks: dict[str, int]
    groups: tuple[frozenset[str], ...]
    run_side: frozenset[str]

    @classmethod
    def of(cls, name: str, alphabet: str, drift: float) -> "Encoding":
        groups = defaultdict(set)
        for char in alphabet:
            char_class = (
                char.isdigit(),
                char.islower(),
                char.isupper(),
                char.lower() in _COMMON_LETTERS,
            )
            groups[char_class].add(char)
        subsets = (
            frozenset(alphabet) & set(chars)
            for chars in (ascii_lowercase, digits, _VOWELS)
        )
        run_side = next(subset for subset in subsets if 0 < len(subset) < len(alphabet))
        ranks = {char: rank for rank, char in enumerate(alphabet)}
        return cls(name, drift, ranks, tuple(map(frozenset, groups.values())), run_side)


# Ordered by increasing alphabet size. Words look most random in the single-case letter alphabets.
ENCODINGS = (
    Encoding.of("hex", digits + "abcdef", 1.6),
    Encoding.of("hex", digits + "ABCDEF", 1.6),
    Encoding.of("letters", ascii_lowercase, 0.5),
    Encoding.of("letters", ascii_uppercase, 0.5),
    Encoding.of("base32", ascii_uppercase + "234567", 1.3),
    Encoding.of("base32", ascii_lowercase + "234567", 1.3),
    Encoding.of("base36", digits + ascii_lowercase, 1.3),
    Encoding.of("base36", digits + ascii_uppercase, 1.3),
    Encoding.of("base52", ascii_letters, 1.4),
    Encoding.of("base62", digits + ascii_letters, 1.8),
    Encoding.of("base64", digits + ascii_letters + "+/", 1.5),
    Encoding.of("base64url", digits + ascii_letters + "-_", 1.5),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding that covers the token, or None if there is none.

    All-digit tokens also return None, because even meaningful numbers look random.
    """
    chars = set(token)
    candidates = (encoding for encoding in ENCODINGS if encoding.ranks.keys() >= chars)
    return None if token.isdigit() else next(candidates, None)


def run_randomness_tests(
    token: str, encoding: Encoding
) -> tuple[float, float, float, float]:
    """Return p-values for symbol uniformity, group uniformity, runs and serial correlation."""
    length = len(token)
    alphabet_size = len(encoding.ranks)
    counts = Counter(token)
    symbol_chi2 = (
        alphabet_size / length * sum(count**2 for count in counts.values()) - length
    )
    group_counts = (
        (sum(map(group.__contains__, token)), len(group)) for group in encoding.groups
    )
    group_chi2 = (
        alphabet_size
        / length
        * sum(count**2 / group_size for count, group_size in group_counts)
        - length
    )
    return (
        chi_squared_tail(symbol_chi2, alphabet_size - 1),
        chi_squared_tail(group_chi2, len(encoding.groups) - 1),
        _runs_test([char in encoding.run_side for char in token]),
        _serial_correlation_test([encoding.ranks[char] for char in token]),
    )


def ordinary_text_p_value(token: str, encoding: Encoding) -> float:
    """Return the probability that ordinary text of this length looks at least as random.

    Fisher's statistic for such text is noncentral chi-squared, so its square root is approximately
    normal with variance 1.
    """
    statistic = sum(
        -2 * math.log(max(p_value, 1e-300))
        for p_value in run_randomness_tests(token, encoding)
    )
    if statistic > _MAX_EVIDENCE:
        return 1.0
    expected = encoding.drift * len(token) + _DEGREES_OF_FREEDOM - 1
    return _normal_tail(math.sqrt(expected) - math.sqrt(abs(statistic)))


def benjamini_hochberg(
    p_values: dict[str, float], false_discovery_rate: float
) -> list[str]:
    """Return the keys whose p-values are significant under the Benjamini-Hochberg procedure."""
    ranked = sorted(p_values, key=p_values.get)
    step = false_discovery_rate / max(len(ranked), 1)
    significant_ranks = (
        rank for rank, key in enumerate(ranked, 1) if p_values[key] <= rank * step
    )
    return ranked[: max(significant_ranks, default=0)]


def find_random_tokens(
    tokens: Iterable[str], false_discovery_rate: float
) -> dict[str, str]:
    """Map each token classified as random to the name of its encoding.

    The false discovery rate is controlled per encoding, so many long words cannot mask one key.
    """
    p_values_by_encoding = defaultdict(dict)
    for token in set(tokens):
        if encoding := infer_encoding(token):
            p_values_by_encoding[encoding.name][token] = ordinary_text_p_value(
                token, encoding
            )
    return {
        token: name
        for name, p_values in p_values_by_encoding.items()
        for token in benjamini_hochberg(p_values, false_discovery_rate)
    }


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail(
        (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def _normal_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2


def _runs_test(flags: list[bool]) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test."""
    length, true_count = len(flags), sum(flags)
    expected = 2 * true_count * (length - true_count) / length
    if expected <= 1:
        return 1.0
    transitions = sum(previous != current for previous, current in pairwise(flags))
    std_dev = math.sqrt(expected * (expected - 1) / (length - 1))
    return 2 * _normal_tail(abs(transitions - expected) / std_dev)


def _serial_correlation_test(ranks: list[int]) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation of the symbols' alphabet ranks."""
    mean = sum(ranks) / len(ranks)
    centred = [rank - mean for rank in ranks]
    if not (sum_of_squares := math.sumprod(centred, centred)):
        return 0.0
    correlation = math.sumprod(centred[:-1], centred[1:]) / sum_of_squares
    return 2 * _normal_tail(abs(correlation + 1 / len(ranks)) * math.sqrt(len(ranks)))
