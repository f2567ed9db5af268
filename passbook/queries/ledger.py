"""Queries that apply the stored commands and report the resulting events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from passbook.operators import deposit_only, history
from passbook.operators.ledger import apply_commands
from passbook.plans import deposit_only as deposit_only_job
from passbook.plans import inquiries, snapshots
from passbook.queries import inputs
from passbook.queries.shared_sql import LEDGER_CTE, VALID_COMMANDS_CTE, build_ledger_cte
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import read_table, table_path


def ledger_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the commands and return one event per command, with the resulting account state."""
    return apply_commands(inputs.commands(spark, data_dir)).select(
        *snapshots.EVENTS.columns
    )


LEDGER_APPLY_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT seq, account_no, ts, kind, amount, balance, seq_no, journal_seq FROM ledger"""


def ledger_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit with the balance before and after it."""
    credits = _read_transactions(spark, data_dir).filter("kind = 'credited'")
    return credits.select(
        "seq", "account_no", "ts", "amount", "balance_before", "balance"
    )


LEDGER_DEPOSITS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT seq, account_no, ts, amount, balance_before, balance FROM ledger WHERE kind = 'credited'"""


def ledger_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal with its outcome and, if declined, the shortfall."""
    withdrawals = _read_transactions(spark, data_dir).filter("command = 'withdraw'")
    shortfall_expr = "if(kind = 'declined', amount - balance, NULL) AS shortfall"
    return withdrawals.selectExpr(
        "seq", "account_no", "ts", "amount", "kind", "balance", shortfall_expr
    )


LEDGER_WITHDRAWALS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT seq, account_no, ts, amount, kind, balance, if(kind = 'declined', amount - balance, NULL) AS shortfall
FROM ledger WHERE kind IN ('debited', 'declined')"""


def ledger_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer to each balance inquiry. Use ``build_inquiry_histories`` for the full histories."""
    events = inquiries.run_inquiries(
        spark, table_path(data_dir, "commands"), scratch_folder(spark, "inquiries")
    )
    return inquiries.answers(events)


LEDGER_INQUIRIES_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
counted AS (
    SELECT *, count(*) FILTER (kind = 'declined') OVER (PARTITION BY account_no ORDER BY seq) AS history_declined
    FROM ledger)
SELECT i.seq, i.account_no, i.ts, i.balance, i.seq_no AS history_len, history_declined,
       t.seq AS newest_seq, t.kind AS newest_kind, t.amount AS newest_amount
FROM counted i LEFT JOIN (FROM ledger WHERE kind != 'balance') t USING (account_no, seq_no)
WHERE i.kind = 'balance'"""


def latest_inquiry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's full transaction history as of its latest balance inquiry."""
    return history.latest_inquiry_histories(inputs.commands(spark, data_dir))


LATEST_INQUIRY_HISTORY_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
asked AS (
    SELECT account_no, max(seq) AS inquiry_seq, arg_max(balance, seq) AS inquiry_balance
    FROM ledger WHERE kind = 'balance' GROUP BY ALL)
SELECT account_no, row_number() OVER (PARTITION BY account_no ORDER BY seq DESC) - 1 AS history_pos,
       inquiry_seq, inquiry_balance, seq, ts, kind, amount
FROM ledger JOIN asked USING (account_no) WHERE kind != 'balance' AND seq < inquiry_seq"""


def periodic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots taken every ten transactions. Use ``build_periodic_histories`` for their histories."""
    store = snapshots.run_snapshotting(
        spark, table_path(data_dir, "commands"), scratch_folder(spark, "snapshots")
    )
    return store.read(snapshots.PERIODIC)


PERIODIC_SNAPSHOTS_SQL = f"""
WITH RECURSIVE {LEDGER_CTE}
SELECT account_no, journal_seq, seq_no, balance, ts, kind FROM ledger WHERE seq_no % 10 = 0"""


def ledger_deposit_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deposit-only ledger's replies in a single pass, ignoring withdrawals."""
    return deposit_only.apply_supported_commands(
        read_table(spark, data_dir, "commands")
    )


LEDGER_DEPOSIT_ONLY_SQL = f"""
WITH RECURSIVE {VALID_COMMANDS_CTE}, {build_ledger_cte("replies", "(FROM usable WHERE command != 'withdraw')")}
SELECT seq, account_no, ts, kind, amount, balance, if(kind = 'credited', seq_no, NULL) AS journal_seq FROM replies"""


def deposit_only_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit-only job's replies after stopping it at the median command and recovering from its journal."""
    commands_path = table_path(data_dir, "commands")
    output_dir = scratch_folder(spark, "deposit-only")
    median_seq = (
        read_table(spark, data_dir, "commands")
        .select(percentile_approx("seq", 0.5, 100))
        .first()[0]
    )
    deposit_only_job.run_deposit_only(
        spark, commands_path, output_dir, stop_after=median_seq
    )
    return deposit_only_job.run_deposit_only(spark, commands_path, output_dir).read(
        deposit_only_job.REPLIES
    )


DEPOSIT_ONLY_LEDGER_JOB_SQL = f"""
SELECT seq, 'typed-account-' || account_no AS persistence_id, ts, kind, amount, balance, journal_seq
FROM ({LEDGER_DEPOSIT_ONLY_SQL})"""


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only deposits and withdrawals and return their events.

    Inquiries do not affect balances, so reports that do not need event positions can avoid shuffling them.
    """
    return apply_commands(
        inputs.commands(spark, data_dir).filter("command != 'get_balance'")
    )
