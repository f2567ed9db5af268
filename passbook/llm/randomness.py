"""Statistical tests, as column expressions, of whether a token was drawn uniformly from its encoding's alphabet.

Words, identifiers and paths have biased character frequencies and ordering; generated keys do not. Each test returns
the probability that a random token would be at least as extreme, and these p-values are combined into one.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    cbrt,
    coalesce,
    concat,
    create_map,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    position,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from passbook.llm.columns import let

# Encoding alphabets (RFC 4648 and base 62), smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper-hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Polynomial approximation of the normal tail, accurate to 8e-8 (Abramowitz and Stegun, formula 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding that matches the token, or null if it is all digits or none matches."""
    name = when(token.rlike("^[0-9]*$"), None)
    for encoding, classes in ENCODINGS.items():
        name = name.when(token.rlike(rf"^[\Q{''.join(classes)}\E]+\z"), encoding)
    return name


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the ``symbols``, ``classes``, ``runs`` and ``serial`` p-values for a token of two or more characters."""
    alphabets = create_map(
        *(
            lit(item)
            for name, classes in ENCODINGS.items()
            for item in (name, list(classes))
        )
    )

    def run_tests(classes: Column, alphabet: Column) -> Column:
        def compute_p_values(values: Column) -> Column:
            return struct(
                _symbol_frequency_test(values, F.length(alphabet)).alias("symbols"),
                _class_frequency_test(token, classes, F.length(alphabet)).alias(
                    "classes"
                ),
                _runs_test(values).alias("runs"),
                _serial_correlation_test(values, F.length(alphabet)).alias("serial"),
            )

        midpoint = (F.length(alphabet) + 1) / 2
        return let(
            transform(
                split(token, ""), lambda char: position(char, alphabet) - midpoint
            ),
            compute_p_values,
        )

    return let(
        alphabets[encoding],
        lambda classes: let(
            array_join(classes, ""), lambda alphabet: run_tests(classes, alphabet)
        ),
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine the four p-values into one.

    The two frequency tests are dependent, as are the two ordering tests. Each pair is therefore reduced to its
    minimum p-value with the Sidak correction, then Fisher's method combines the two independent results.
    """

    def apply_sidak(p1: Column, p2: Column) -> Column:
        return least(p1, p2) * (2 - least(p1, p2))

    def multiply_corrected(p: Column) -> Column:
        return greatest(
            apply_sidak(p["symbols"], p["classes"])
            * apply_sidak(p["runs"], p["serial"]),
            lit(1e-300),
        )

    return let(
        let(p_values, multiply_corrected), lambda product: product * (1 - log(product))
    )


def _symbol_frequency_test(values: Column, alphabet_size: Column) -> Column:
    """Chi-squared test that symbol frequencies are uniform."""

    def sum_squared_counts(sorted_values: Column) -> Column:
        run_ends = transform(
            sorted_values,
            lambda x, i: when(~x.eqNullSafe(get(sorted_values, i + 1)), i + 1),
        )

        def square_run_lengths(ends: Column) -> Column:
            return transform(
                ends, lambda end, i: F.pow(end - coalesce(get(ends, i - 1), lit(0)), 2)
            )

        return _array_sum(let(array_compact(run_ends), square_run_lengths))

    length = size(values)
    return _chi_squared_tail(
        let(sort_array(values), sum_squared_counts) * alphabet_size / length - length,
        alphabet_size - 1,
    )


def _class_frequency_test(
    token: Column, classes: Column, alphabet_size: Column
) -> Column:
    """Chi-squared test of digit, uppercase, lowercase and punctuation frequencies, suitable for short tokens."""

    def compute_term(class_chars: Column) -> Column:
        other_chars = regexp_replace(
            token, concat(lit(r"[\Q"), class_chars, lit(r"\E]+")), lit("")
        )
        expected = F.length(token) * (F.length(class_chars) / alphabet_size)
        return F.pow(F.length(token) - F.length(other_chars) - expected, 2) / expected

    return _chi_squared_tail(
        _array_sum(transform(classes, compute_term)), size(classes) - 1
    )


def _runs_test(values: Column) -> Column:
    """Test that adjacent symbols switch between the two halves of the alphabet with probability 0.5."""
    num_transitions = size(F.filter(values, lambda x, i: x * get(values, i + 1) < 0))
    num_pairs = size(values) - 1
    return 2 * _normal_tail(F.abs(2.0 * num_transitions - num_pairs) / sqrt(num_pairs))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Test that adjacent symbols are uncorrelated."""
    product_sum = _array_sum(
        transform(values, lambda x, i: x * coalesce(get(values, i + 1), lit(0.0)))
    )
    variance = (alphabet_size * alphabet_size - 1) / 12
    return 2 * _normal_tail(F.abs(product_sum) / variance / sqrt(size(values) - 1))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    def compute_tail(z: Column) -> Column:
        def eval_polynomial(t: Column) -> Column:
            value = lit(0.0)
            for coefficient in reversed(_TAIL_COEFFICIENTS):
                value = (value + coefficient) * t
            return value

        upper_tail = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            * let(1 / (1 + _TAIL_SCALE * F.abs(z)), eval_polynomial)
        )
        return let(upper_tail, lambda p: when(z < 0, 1 - p).otherwise(p))

    return let(z_score, compute_tail)
