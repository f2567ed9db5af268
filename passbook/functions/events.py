"""Expressions over the ``kind`` and ``amount`` of account events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from passbook.functions.money import is_finite


def is_transaction() -> Column:
    """Return true for credits, debits and declines, the events included in transaction counts and history."""
    return expr("kind IN ('credited', 'debited', 'declined')")


def count_events_of_kind(kind: str) -> Column:
    """Return an aggregate that counts events of the given kind."""
    return count_if(col("kind") == kind)


def amount_if(kind: str) -> str:
    """Return a SQL expression that yields ``amount`` for events of the given kind and null otherwise."""
    return f"if(kind = '{kind}', amount, NULL)"


def balance_change(kind: Column, amount: Column) -> Column:
    """Return the signed balance change for a stored event. Null and non-finite amounts yield 0.0."""
    signed_amount = when(kind == "credited", amount).when(kind == "debited", -amount)
    return coalesce(when(is_finite(amount), signed_amount), lit(0.0))
