"""Column expressions for monetary amounts, which the ledger stores as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Amounts are split at these powers of two and summed as decimals. Each sum fits ten trillion parts without overflow.
_SPLIT_UNITS = [2.0**exponent for exponent in range(40, 1024, 82)]
_TOTAL_DECIMALS = 6


def is_finite(amount: Column | str) -> Column:
    """Return whether the amount is neither NaN nor infinite, or null for null input."""
    return F.abs(amount) < float("inf")


def finite_or_null(amount_col: str) -> Column:
    """Return the amount if it is finite, otherwise null."""
    return when(is_finite(amount_col), col(amount_col))


def finite_or_zero(amount_col: str) -> Column:
    """Return the amount if it is finite, otherwise 0.0."""
    return coalesce(finite_or_null(amount_col), lit(0.0))


def subtotal(amount_expr: str) -> Column:
    """Aggregate a SQL expression into an unrounded partial sum that :func:`sum_subtotals` can merge."""
    return expr(
        f"struct({', '.join(f'sum({part})' for part in _split_amount(amount_expr))})"
    )


def total(amount_expr: str) -> Column:
    """Sum a SQL expression and round to 6 decimal places, returning 0.0 if there are no non-null values.

    Floating-point sums depend on row order after a shuffle. Summing as decimals makes the result deterministic for
    amounts of any magnitude.
    """
    return _combine_parts(_split_amount(amount_expr))


def sum_subtotals(subtotal_col: str) -> Column:
    """Aggregate a column of subtotals into the :func:`total` of the underlying amounts."""
    return _combine_parts(
        [f"{subtotal_col}.col{i + 1}" for i in range(len(_SPLIT_UNITS) + 2)]
    )


def _split_amount(amount_expr: str) -> list[str]:
    """Return SQL for the remainder below the first unit, the whole multiples of each unit, and any non-finite value."""
    x = f"({amount_expr})"
    first_unit = f"{_SPLIT_UNITS[0]!r}D"
    parts = [
        f"try_cast(if(abs{x} < {first_unit}, {x}, {x} % {first_unit}) AS decimal(38, 13))"
    ]
    for unit, next_unit in zip(_SPLIT_UNITS, [*_SPLIT_UNITS[1:], None]):
        remainder = f"{x} % {next_unit!r}D" if next_unit else x
        multiples = f"({remainder} - {x} % {unit!r}D) / {unit!r}D"
        parts.append(
            f"if(abs{x} >= {unit!r}D, try_cast({multiples} AS decimal(28, 0)), NULL)"
        )
    return [*parts, f"if(abs{x} < double('inf'), NULL, {x})"]


def _combine_parts(parts: list[str]) -> Column:
    remainder, *multiples, non_finite = parts
    terms = [
        f"double(sum({part})) * {unit!r}D"
        for part, unit in zip(multiples, _SPLIT_UNITS)
    ]
    terms = [
        f"sum({non_finite})",
        *reversed(terms),
        f"double(round(sum({remainder}), {_TOTAL_DECIMALS}))",
    ]
    return expr(" + ".join(f"coalesce({term}, 0D)" for term in terms))
