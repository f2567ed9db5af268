"""Account state table, updated incrementally by merging batches of commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from passbook import schemas
from passbook.operators.commands import filter_valid_commands
from passbook.operators.ledger import apply_new_commands, get_closing_states
from passbook.operators.replay import recover_states
from passbook.sources.store import Store, Table, read_input
from passbook.sources.tables import read_parquet

# ``change_kind`` is relative to the initial table: inserted, updated or unchanged.
STATES = Table(
    "states",
    f"{schemas.STATES}, last_seq bigint, change_kind string",
    key=("account_no",),
)


def run_state_merge(
    spark: SparkSession, commands: str, journal: str, snapshots: str, out: str
) -> Store:
    """Merge a batch of commands into ``states``. The first run initializes the table from the journal and snapshots."""
    store = initialize_states(spark, journal, snapshots, out)
    merge_commands(store, read_parquet(spark, commands, schemas.COMMANDS))
    return store


def initialize_states(
    spark: SparkSession, journal: str, snapshots: str, out: str
) -> Store:
    """Initialize the ``states`` table with the recovered states, unless it is already initialized."""
    store = Store(spark, out)
    if not store.has("start"):
        states = recover_states(
            read_input(spark, journal, schemas.JOURNAL),
            read_input(spark, snapshots, schemas.SNAPSHOTS),
        )
        with store.commit("start") as commit:
            commit.write(
                STATES,
                states.selectExpr(
                    "*", "bigint(NULL) AS last_seq", "'unchanged' AS change_kind"
                ),
            )
    return store


def merge_commands(store: Store, commands: DataFrame) -> None:
    """Upsert the accounts changed by a batch of commands. Previously merged commands are skipped."""
    valid_commands = filter_valid_commands(commands)
    events = apply_new_commands(
        valid_commands, store.read_for(STATES, valid_commands, "account_no")
    )
    changed_states = get_closing_states(
        events,
        F.max("seq").alias("last_seq"),
        expr(
            "if(any(opening.change_kind != 'inserted'), 'updated', 'inserted') AS change_kind"
        ),
    )
    with store.commit("merge") as commit:
        commit.write(STATES, changed_states)
