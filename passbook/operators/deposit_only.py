"""Deposit-only ledger. Only credits are journaled, so balances are simple running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from passbook.operators.commands import is_valid_command
from passbook.operators.folds import running_totals
from passbook.operators.ledger import group_commands_by_account, with_opening_state
from passbook.operators.replay import group_journal_by_account


def is_supported() -> Column:
    """Return true for valid deposits and inquiries, and false for every other row."""
    return coalesce(is_valid_command() & (col("command") != "withdraw"), lit(False))


def apply_supported_commands(
    commands: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Apply the supported commands, returning the ``kind``, resulting ``balance`` and, for credits, ``journal_seq``.

    Accounts start from their ``balance`` and ``journal_seq`` in ``states``, defaulting to zero.
    """
    commands = commands.filter(is_supported()).withColumn(
        "amount", expr("if(command = 'deposit', amount, NULL)")
    )
    accounts = group_commands_by_account(commands)
    opening = {"balance": expr("0D"), "journal_seq": expr("0L")}
    if states is not None:
        commands = with_opening_state(accounts, commands, states)
        opening = {
            name: coalesce(col(f"opening.{name}"), default)
            for name, default in opening.items()
        }
    deltas = {
        "balance": expr("coalesce(amount, 0D)"),
        "journal_seq": expr("tinyint(command = 'deposit')"),
    }
    return running_totals(accounts, commands, deltas, opening).selectExpr(
        "seq",
        "account_no",
        "ts",
        "if(command = 'deposit', 'credited', 'balance') AS kind",
        "amount",
        "balance",
        "if(command = 'deposit', journal_seq, NULL) AS journal_seq",
    )


def replay_credits(credits: DataFrame) -> DataFrame:
    """Rebuild each account's ``balance`` and ``journal_seq`` by summing all its journaled credits in order."""
    running_balances = running_totals(
        group_journal_by_account(credits),
        credits,
        {"balance": col("amount")},
        {"balance": expr("0D")},
    )
    return running_balances.groupBy("account_no").agg(
        max_by("balance", "journal_seq").alias("balance"),
        F.max("journal_seq").alias("journal_seq"),
    )
