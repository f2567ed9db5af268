"""Validate commands before they are applied to the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from passbook.functions.clock import add_seconds
from passbook.functions.money import finite_or_null, is_finite
from passbook.functions.wire import command_name
from passbook.operators.groups import OrderedGroups, running_max

# A menu option: 1 deposit, 2 withdraw, 3 balance, 4 exit.
_OPTION_PATTERN = r"\A\+?0*+([1-4])\z"

# A decimal number as the JVM parses it: padding, an exponent and a type suffix are allowed.
_NUMBER_PATTERN = r"\A[\x00-\x20]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)[dDfF]?[\x00-\x20]*+\z"


def is_valid_command() -> Column:
    """Check that a command has an account and is an inquiry, or a deposit or withdrawal of a finite amount."""
    is_valid_transaction = expr("command IN ('deposit', 'withdraw')") & is_finite(
        "amount"
    )
    return isnotnull("account_no") & (
        expr("command = 'get_balance'") | is_valid_transaction
    )


def filter_valid_commands(commands: DataFrame) -> DataFrame:
    """Return the commands that the ledger can apply, with the amount set to null for inquiries.

    Duplicate rows are kept: ordered operators deduplicate during their sort, which saves a shuffle.
    """
    return commands.filter(is_valid_command()).withColumn(
        "amount", expr("if(command = 'get_balance', NULL, amount)")
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Parse raw user entries into commands, reporting the first validation error for each rejected row.

    ``error`` is ``bad_option``, ``exit``, ``bad_account``, ``bad_amount`` or null. Rejected rows have a null
    ``account_no``, ``command`` and ``amount``. All rows keep their raw input in the ``typed_*`` columns.
    """
    parsed = entries.select(
        "seq",
        "ts",
        col("menu_option").alias("typed_option"),
        col("account_no").alias("typed_account"),
        col("amount").alias("typed_amount"),
        regexp_extract("menu_option", _OPTION_PATTERN, 1)
        .try_cast("int")
        .alias("option"),
        regexp_extract("amount", _NUMBER_PATTERN, 1).try_cast("double").alias("number"),
    ).withColumn("number", finite_or_null("number"))
    error = expr("""CASE WHEN option IS NULL THEN 'bad_option'
                WHEN option = 4 THEN 'exit'
                WHEN typed_account IS NULL OR typed_account = '' THEN 'bad_account'
                WHEN option < 3 AND number IS NULL THEN 'bad_amount' END""")
    command_columns = {
        "account_no": expr("if(error IS NULL, typed_account, NULL)"),
        "command": when(isnull("error"), command_name(col("option"))),
        "amount": expr("if(error IS NULL AND option < 3, number, NULL)"),
    }
    return (
        parsed.withColumn("error", error)
        .withColumns(command_columns)
        .drop("option", "number")
    )


def find_duplicate_submissions(
    commands: DataFrame, within_seconds: float = 5
) -> DataFrame:
    """Find deposits and withdrawals submitted shortly after an identical one. The ledger applies both.

    ``previous_seq`` is the preceding identical command; ``first_seq`` starts the unbroken chain of duplicates.
    """
    # Adding 0.0 turns -0.0 into 0.0, so that equal amounts share a grouping key.
    transactions = commands.filter("command != 'get_balance'").withColumn(
        "number", expr("amount + 0D")
    )
    groups = OrderedGroups.profile(
        transactions, ["account_no", "command", "number"], ["ts", "seq"]
    )
    sort_key = struct("ts", "seq")
    is_duplicate = coalesce(
        col("ts") <= add_seconds("previous.ts", within_seconds), lit(False)
    )
    with_previous = groups.scan(
        groups.distinct(transactions), previous=running_max(sort_key).before()
    )
    with_chain_start = groups.scan(
        with_previous, head=running_max(when(~is_duplicate, sort_key))
    )
    return with_chain_start.filter(is_duplicate).selectExpr(
        "seq",
        "account_no",
        "command",
        "amount",
        "previous.seq AS previous_seq",
        "head.seq AS first_seq",
    )
