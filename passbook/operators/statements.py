"""Balances and transaction totals per account and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
)

from passbook.functions import money
from passbook.functions.clock import utc_day
from passbook.functions.events import amount_if, count_events_of_kind
from passbook.operators.groups import deduplicate_rows, running_max
from passbook.operators.ledger import apply_commands, group_commands_by_account


def compute_account_totals(events: DataFrame) -> DataFrame:
    """Compute each account's closing balance, event counts by kind, and total amounts credited and debited."""
    return events.groupBy("account_no").agg(
        max_by("balance", "journal_seq").alias("balance"),
        count_events_of_kind("credited").alias("credits"),
        count_events_of_kind("debited").alias("debits"),
        count_events_of_kind("declined").alias("declines"),
        count_events_of_kind("balance").alias("inquiries"),
        money.total(amount_if("credited")).alias("credited_total"),
        money.total(amount_if("debited")).alias("debited_total"),
    )


def book_commands(commands: DataFrame) -> DataFrame:
    """Apply commands and return events with ``booking_day``, the UTC date of the account's running maximum ``ts``.

    Sender timestamps can be out of order. Using the running maximum keeps a late command from reopening a closed day.
    """
    account_groups = group_commands_by_account(commands)
    with_booked_at = account_groups.scan(commands, booked_at=running_max(col("ts")))
    return apply_commands(
        with_booked_at.withColumn("booking_day", utc_day("booked_at")).drop(
            "booked_at"
        ),
        accounts=account_groups,
    )


def build_daily_statements(booked_events: DataFrame) -> DataFrame:
    """Build one statement for each account and booking day that has at least one command."""
    return booked_events.groupBy("account_no", "booking_day").agg(
        min_by("balance_before", "journal_seq").alias("opening"),
        max_by("balance", "journal_seq").alias("closing"),
        money.total(amount_if("credited")).alias("credited_total"),
        money.total(amount_if("debited")).alias("debited_total"),
        count_events_of_kind("declined").alias("declines"),
        count("*").alias("command_count"),
    )


def compute_daily_funds(commands: DataFrame) -> DataFrame:
    """Compute the total funds ``held`` and ``owed`` at the end of each calendar day, including inactive accounts.

    Closing balances are forward-filled until the account's next booking day. Balances with the same date range
    are summed before the range is exploded, so the row count scales with the number of days rather than accounts.
    """
    closing_balances = book_commands(commands).groupBy("account_no", "booking_day")
    closing_balances = closing_balances.agg(
        max_by("balance", "journal_seq").alias("closing")
    )
    next_booking_day = lead("booking_day").over(
        Window.partitionBy("account_no").orderBy("booking_day")
    )
    date_ranges = (
        closing_balances.withColumn("until", date_sub(next_booking_day, 1))
        .groupBy("booking_day", "until")
        .agg(
            count("*").alias("accounts"),
            expr("count_if(closing < 0) AS overdrawn"),
            money.subtotal("if(closing > 0, closing, NULL)").alias("held"),
            money.subtotal("if(closing < 0, closing, NULL)").alias("owed"),
        )
    )
    last_day = commands.select(utc_day(F.max("ts"))).scalar()
    date_ranges = date_ranges.withColumn("until", coalesce(col("until"), last_day))
    return (
        date_ranges.withColumn("booking_day", explode(sequence("booking_day", "until")))
        .groupBy("booking_day")
        .agg(
            F.sum("accounts").alias("accounts"),
            F.sum("overdrawn").alias("overdrawn"),
            money.sum_subtotals("held").alias("held"),
            money.sum_subtotals("owed").alias("owed"),
        )
    )


def get_top_accounts_by_turnover(journal: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by turnover for each UTC day. Ties go to the lower account number."""
    transactions = journal.filter(
        col("kind").isin("credited", "debited") & money.is_finite("amount")
    )
    transactions = deduplicate_rows(
        transactions.select(
            "account_no", "journal_seq", utc_day("ts").alias("event_day"), "amount"
        )
    )
    daily_turnover = transactions.groupBy("event_day", "account_no").agg(
        money.total("abs(amount)").alias("turnover"), count("*").alias("movements")
    )
    # Spark also applies the window limit map-side, which avoids shuffling all of a day's accounts to one task.
    rank_window = Window.partitionBy("event_day").orderBy(
        desc("turnover"), "account_no"
    )
    ranked = daily_turnover.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select("event_day", "place", "account_no", "turnover", "movements")
