"""Rebuild the ledger by replaying the full log, independently of the running consumer."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import isnotnull, isnull

from passbook import defaults, schemas
from passbook.functions.events import count_events_of_kind
from passbook.operators import ledger
from passbook.operators.groups import deduplicate_rows
from passbook.operators.records import nullify_valid_record_bytes, translate_records
from passbook.sources.log import LogSource
from passbook.sources.scratch import materialize
from passbook.sources.store import Store, Table

JOURNAL = Table("journal", schemas.LOG_EVENTS)
QUARANTINE = Table("quarantine", f"{schemas.COMMAND_LOG}, error string")
STATES = Table("states", f"{schemas.STATES}, declined bigint")


def run_replay(
    spark: SparkSession,
    log: str,
    out: str,
    topic: str = defaults.TOPIC,
    fail_fast: bool = False,
) -> Store:
    """Replay a topic from its earliest offsets into new ``journal`` and ``states`` tables.

    Invalid records go to ``quarantine``. No events are published and no consumer offsets are read or committed.
    """
    store = Store(spark, out)
    if store.has("replay"):
        raise FileExistsError(f"{out} already holds a finished replay.")
    records = materialize(
        nullify_valid_record_bytes(
            translate_records(LogSource(log, topic).read(spark), fail_fast)
        ),
        "translated",
    )
    commands = records.filter(isnull("error"))
    events = ledger.apply_commands(
        commands, accounts=ledger.group_commands_by_account(commands, ledger.LOG_ORDER)
    )
    with store.commit("replay") as commit:
        events, _ = commit.write_all(
            {
                JOURNAL: events,
                QUARANTINE: deduplicate_rows(records.filter(isnotnull("error"))),
            }
        )
        commit.write(
            STATES,
            ledger.get_closing_states(
                events, count_events_of_kind("declined").alias("declined")
            ),
        )
    return store
