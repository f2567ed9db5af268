"""Queries for declined withdrawals, overdrafts and what-if analysis of ledger rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import declines, what_if
from passbook.operators.commands import find_duplicate_submissions
from passbook.queries import inputs
from passbook.queries.shared_sql import (
    LEDGER_CTE,
    STORED_EVENTS_CTE,
    VALID_COMMANDS_CTE,
    build_ledger_cte,
)
from passbook.sources.tables import read_table


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive declined withdrawals in the journal."""
    return declines.find_decline_streaks(read_table(spark, data_dir, "journal"))


DECLINE_STREAKS_SQL = f"""
WITH {STORED_EVENTS_CTE},
marked AS (
    SELECT *, count(*) FILTER (kind = 'debited') OVER (PARTITION BY account_no ORDER BY journal_seq) AS debits_so_far,
           count(*) FILTER (kind = 'debited') OVER (PARTITION BY account_no) AS debits
    FROM stored)
SELECT account_no, min(journal_seq) AS first_seq, max(journal_seq) AS last_seq, count(*) AS declines,
       max(amount) FILTER (isfinite(amount)) AS largest_amount, debits_so_far = debits AS ongoing
FROM marked WHERE kind = 'declined' GROUP BY account_no, debits_so_far, debits HAVING count(*) >= 3"""


def decline_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declined withdrawal, find the first later command that leaves sufficient funds to cover it."""
    return declines.find_first_covering_commands(inputs.commands(spark, data_dir))


DECLINE_COVER_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT d.seq, d.account_no, d.amount, min(c.seq) AS covered_seq, arg_min(c.ts, c.seq) AS covered_ts,
       min(c.journal_seq - d.journal_seq) AS commands_waited
FROM ledger d LEFT JOIN ledger c ON c.account_no = d.account_no AND c.seq > d.seq AND c.balance >= d.amount
WHERE d.kind = 'declined' GROUP BY ALL"""


def overdrawn_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which negative deposits left an account overdrawn."""
    return declines.find_overdraft_periods(inputs.commands(spark, data_dir))


OVERDRAWN_SPELLS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
spells AS (
    SELECT s.account_no, s.seq AS start_seq, s.ts AS start_ts, e.seq AS end_seq, e.ts AS end_ts
    FROM (FROM ledger WHERE balance_before >= 0 AND balance < 0) s
    ASOF LEFT JOIN (FROM ledger WHERE balance >= 0) e ON s.account_no = e.account_no AND s.seq < e.seq)
SELECT s.*, min(balance) AS lowest_balance, count(*) FILTER (kind = 'declined') AS declines
FROM spells s JOIN ledger USING (account_no) WHERE seq >= start_seq AND coalesce(seq < end_seq, true) GROUP BY ALL"""


def required_opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum opening balance each account would have needed to avoid all declines."""
    return declines.required_opening_balances(inputs.commands(spark, data_dir))


REQUIRED_OPENING_BALANCE_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
unchecked AS (
    SELECT * REPLACE ('deposit' AS command, if(command = 'deposit', amount, -amount) AS amount)
    FROM usable WHERE amount IS NOT NULL),
{build_ledger_cte("net", "unchecked")}
SELECT l.account_no, count(*) AS withdrawals, count(*) FILTER (l.kind = 'declined') AS declines,
       greatest(max(l.amount - net.balance_before), 0) AS required
FROM ledger l JOIN net USING (seq) WHERE l.kind IN ('debited', 'declined') GROUP BY ALL"""


def time_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose outcome would change if commands were applied in event-time order."""
    return what_if.find_time_order_differences(inputs.commands(spark, data_dir))


TIME_ORDER_DIFFERENCES_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}, {build_ledger_cte("timed", order="ts, seq")}
SELECT seq, a.account_no, a.amount, a.kind AS kind_by_arrival, t.kind AS kind_by_time,
       a.balance_before AS before_by_arrival, t.balance_before AS before_by_time
FROM ledger a JOIN timed t USING (seq) WHERE a.kind != t.kind"""


def rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose outcome would change if the ledger used integer cents instead of doubles."""
    return what_if.find_rounding_differences(inputs.commands(spark, data_dir))


# Doubles represent integer cents exactly up to 2^53.
ROUNDING_DIFFERENCES_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}, {build_ledger_cte("cents", "(SELECT * REPLACE (round(amount * 100) AS amount) FROM usable)")}
SELECT seq, d.account_no, d.amount, d.kind AS kind_in_doubles, c.kind AS kind_in_cents, d.balance_before
FROM ledger d JOIN cents c USING (seq) WHERE d.kind != c.kind"""


def duplicate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate submissions: the same deposit or withdrawal resent within five seconds."""
    return find_duplicate_submissions(inputs.commands(spark, data_dir))


DUPLICATE_COMMANDS_SQL = f"""
WITH {VALID_COMMANDS_CTE},
linked AS (
    SELECT *, lag(seq) OVER w AS previous_seq, coalesce(ts <= lag(ts) OVER w + INTERVAL 5 SECONDS, false) AS repeats
    FROM usable WHERE command != 'get_balance' WINDOW w AS (PARTITION BY account_no, command, amount ORDER BY ts, seq))
SELECT seq, account_no, command, amount, previous_seq,
       last_value(if(repeats, NULL, seq) IGNORE NULLS)
           OVER (PARTITION BY account_no, command, amount ORDER BY ts, seq) AS first_seq
FROM linked QUALIFY repeats"""
