"""Queries for account balances and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import statements
from passbook.operators.ledger import apply_commands
from passbook.plans import reports
from passbook.queries import inputs
from passbook.queries.shared_sql import LEDGER_CTE, STORED_EVENTS_CTE, total, utc_day
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import read_table, table_path


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's closing balance, credit and debit totals, and declined withdrawal count."""
    return statements.compute_account_totals(
        apply_commands(inputs.commands(spark, data_dir))
    )


CLOSING_BALANCES_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT account_no, arg_max(balance, seq) AS balance,
       count(*) FILTER (kind = 'credited') AS credits, count(*) FILTER (kind = 'debited') AS debits,
       count(*) FILTER (kind = 'declined') AS declines, count(*) FILTER (kind = 'balance') AS inquiries,
       {total("amount", "kind = 'credited'")} AS credited_total, {total("amount", "kind = 'debited'")} AS debited_total
FROM ledger GROUP BY account_no"""


def daily_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily statements table and read back one statement per account and booking day."""
    store = reports.run_statements(
        spark, table_path(data_dir, "commands"), scratch_folder(spark, "statements")
    )
    return store.read(reports.STATEMENTS)


DAILY_STATEMENTS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
booked AS (SELECT *, {utc_day("max(ts) OVER (PARTITION BY account_no ORDER BY seq)")} AS booking_day FROM ledger)
SELECT account_no, booking_day, arg_min(balance_before, seq) AS opening, arg_max(balance, seq) AS closing,
       {total("amount", "kind = 'credited'")} AS credited_total, {total("amount", "kind = 'debited'")} AS debited_total,
       count(*) FILTER (kind = 'declined') AS declines, count(*) AS command_count
FROM booked GROUP BY account_no, booking_day"""


def daily_funds_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day totals of the funds held and owed across all accounts."""
    return statements.compute_daily_funds(inputs.commands(spark, data_dir))


DAILY_FUNDS_HELD_SQL = f"""
WITH spans AS (
    SELECT closing, booking_day,
           coalesce(lead(booking_day) OVER (PARTITION BY account_no ORDER BY booking_day),
                    max(booking_day) OVER () + 1) - booking_day AS days
    FROM ({DAILY_STATEMENTS_SQL})),
standing AS (SELECT closing, booking_day + unnest(range(days))::INTEGER AS booking_day FROM spans)
SELECT booking_day, count(*) AS accounts, count(*) FILTER (closing < 0) AS overdrawn,
       {total("closing", "closing > 0")} AS held, {total("closing", "closing < 0")} AS owed
FROM standing GROUP BY booking_day"""


def top_accounts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover for each day in the journal."""
    return statements.get_top_accounts_by_turnover(
        read_table(spark, data_dir, "journal")
    )


TOP_ACCOUNTS_BY_DAY_SQL = f"""
WITH {STORED_EVENTS_CTE},
days AS (
    SELECT {utc_day("ts")} AS event_day, account_no, {total("abs(amount)")} AS turnover, count(*) AS movements
    FROM stored WHERE kind IN ('credited', 'debited') AND isfinite(amount) GROUP BY 1, 2)
SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY turnover DESC, account_no))::INTEGER AS place,
       account_no, turnover, movements
FROM days QUALIFY place <= 10"""
