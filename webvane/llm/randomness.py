"""Randomness tests, as column expressions, that distinguish generated keys from ordinary tokens.

A token is mapped to symbols of the smallest matching encoding and tested against i.i.d. uniform
draws from that alphabet. Fisher's method combines the tests into a single measure of evidence for
structure. The evidence stays low for random keys of any length, but grows with length for words,
names and paths. A token is therefore flagged when its evidence is unusually low for its length.
Passing the tests is not enough on its own, since they have little power on short tokens.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from webvane.llm.columns import indices, let, make_struct, total

# Minimum evidence for structure expected from a non-random token, in nats per character.
EVIDENCE_PER_CHARACTER = 0.35
_CHAR_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/")


@dataclass(frozen=True)
class Encoding:
    """An alphabet and the regex used to detect tokens encoded with it."""

    pattern: str
    alphabet: str


# Ordered by alphabet size. Single-case tokens without digits are treated as words and tested
# against a wider alphabet.
ENCODINGS = (
    Encoding("[0-9a-f]+", string.digits + "abcdef"),
    Encoding("[0-9A-F]+", string.digits + "ABCDEF"),
    Encoding("(?=.*[2-7])[A-Z2-7]+", string.ascii_uppercase + "234567"),
    Encoding("(?=.*[0-9])[0-9A-Z]+", string.digits + string.ascii_uppercase),
    Encoding("(?=.*[0-9])[0-9a-z]+", string.digits + string.ascii_lowercase),
    Encoding(
        "[0-9A-Za-z]+", string.digits + string.ascii_uppercase + string.ascii_lowercase
    ),
    Encoding(
        ".+", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    ),
)


def non_random_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that a token of base64 characters is non-random."""

    def compute_p_value(half_statistic: Column) -> Column:
        # Chi-squared survival function with eight degrees of freedom, two per test.
        series = sum(
            half_statistic**power / math.factorial(power) for power in range(4)
        )
        evidence = F.greatest(half_statistic - F.log(series), F.lit(0.0))
        # The square root of a chi-squared variable is approximately normal, with variance <= 1.
        expected = EVIDENCE_PER_CHARACTER * F.length(token)
        return _normal_tail(F.sqrt(2 * expected) - F.sqrt(2 * evidence))

    neg_log_p_values = F.transform(
        run_randomness_tests(token), lambda p: -F.log(F.greatest(p, F.lit(1e-300)))
    )
    return let(total(neg_log_p_values), compute_p_value)


def run_randomness_tests(token: Column) -> Column:
    """Return p-values for the null hypothesis that the token is random.

    The tests cover symbol frequency, character class frequency, runs and serial correlation.
    """

    def run_tests(normalized: Column) -> Column:
        return let(_encode_symbols(normalized, _detect_encoding(normalized)), _p_values)

    return let(F.translate(token, "-_", "+/"), run_tests)


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value that is significant under Benjamini-Hochberg, or null if none is."""
    n_tests = F.size(p_values)
    return F.array_max(
        F.filter(F.sort_array(p_values), lambda p, i: p <= fdr * (i + 1) / n_tests)
    )


def _detect_encoding(token: Column) -> Column:
    """Return the first matching alphabet and the proportion of it in each of _CHAR_CLASSES."""

    def describe_alphabet(alphabet: str) -> Column:
        class_probs = [
            len(set(alphabet) & set(chars)) / len(alphabet) for chars in _CHAR_CLASSES
        ]
        return make_struct(alphabet=F.lit(alphabet), shares=F.lit(class_probs))

    matches = (
        F.when(token.rlike(f"^{enc.pattern}$"), describe_alphabet(enc.alphabet))
        for enc in ENCODINGS
    )
    return F.coalesce(*matches)


def _encode_symbols(token: Column, encoding: Column) -> Column:
    class_digits = "".join(
        str(class_id) * len(chars) for class_id, chars in enumerate(_CHAR_CLASSES)
    )
    return let(
        encoding,
        lambda enc: make_struct(
            values=F.transform(
                F.split(token, ""), lambda c: F.instr(enc["alphabet"], c) - 1
            ),
            kinds=F.split(
                F.translate(token, "".join(_CHAR_CLASSES), class_digits), ""
            ).cast("array<int>"),
            size=F.length(enc["alphabet"]),
            shares=enc["shares"],
        ),
    )


def _p_values(symbols: Column) -> Column:
    values = symbols["values"]
    class_ids = symbols["kinds"]
    class_probs = symbols["shares"]
    uniform_probs = F.array_repeat(1 / symbols["size"], symbols["size"])
    return F.array(
        _chi_squared_test(values, uniform_probs),
        # Short tokens leave most symbols unused, so also test counts pooled by character class.
        _chi_squared_test(class_ids, class_probs),
        _runs_test(class_ids, class_probs),
        _serial_correlation_test(values, symbols["size"]),
    )


def _chi_squared_test(values: Column, probs: Column) -> Column:
    def compute_term(prob: Column, value: Column) -> Column:
        expected = prob * F.size(values)
        observed = F.size(F.filter(values, lambda v: v == value))
        return F.when(prob > 0, (observed - expected) ** 2 / expected).otherwise(0.0)

    dof = F.size(F.array_remove(probs, 0.0)) - 1
    # Wilson-Hilferty transformation: the cube root of (statistic / dof) is approximately normal.
    variance = 2 / (9 * dof)
    cube_root = F.cbrt(total(F.transform(probs, compute_term)) / dof)
    return _normal_tail((cube_root - 1 + variance) / F.sqrt(variance))


def _runs_test(class_ids: Column, class_probs: Column) -> Column:
    """Return the two-sided p-value for the number of transitions between character classes."""
    n_pairs = F.size(class_ids) - 1
    n_transitions = F.size(
        F.filter(indices(n_pairs), lambda i: class_ids[i] != class_ids[i + 1])
    )
    p_same_pair = total(F.transform(class_probs, lambda prob: prob**2))
    p_same_triple = total(F.transform(class_probs, lambda prob: prob**3))
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return 2 * _normal_tail(
        F.abs(n_transitions - n_pairs * (1 - p_same_pair)) / F.sqrt(variance)
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    n_pairs = F.size(values) - 1
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    products = F.transform(
        indices(n_pairs), lambda i: (values[i] - mean) * (values[i + 1] - mean)
    )
    return 2 * _normal_tail(F.abs(total(products)) / variance / F.sqrt(n_pairs))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal survival function (Abramowitz and Stegun, formula 26.2.16)."""

    def compute_tail(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        return F.abs((z < 0).cast("double") - tail_prob)

    return let(z_score, compute_tail)
