"""Balance inquiry processing. Transactions are stored once, and each response references a range of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook import schemas
from passbook.operators import history
from passbook.operators.commands import filter_valid_commands
from passbook.sources.tables import read_parquet, write_new_table

_SUMMARY_COLUMNS = ["history_declined", "newest_seq", "newest_kind", "newest_amount"]


def run_inquiries(spark: SparkSession, commands: str, out: str) -> DataFrame:
    """Apply commands from an empty state and write the events, including inquiry responses, to a new location."""
    events = history.apply_and_summarise(
        filter_valid_commands(read_parquet(spark, commands, schemas.COMMANDS))
    )
    response_exprs = [
        f"if(kind = 'balance', {name}, NULL) AS {name}"
        for name in ("balance", *_SUMMARY_COLUMNS)
    ]
    return write_new_table(
        events.selectExpr(
            "seq", "account_no", "ts", "kind", "amount", "seq_no", *response_exprs
        ),
        out,
    )


def answers(events: DataFrame) -> DataFrame:
    """Return the balance and history summary for each inquiry in the events written by ``run_inquiries``."""
    inquiries = events.filter("kind = 'balance'")
    return inquiries.selectExpr(
        "seq", "account_no", "ts", "balance", "seq_no AS history_len", *_SUMMARY_COLUMNS
    )


def build_inquiry_histories(events: DataFrame) -> DataFrame:
    """Return each inquiry's full history, newest first. Output size is quadratic, so filter by account or ``seq``."""
    return history.history_at(
        answers(events).select("seq", "account_no", "history_len"),
        events,
        "history_len",
    )
