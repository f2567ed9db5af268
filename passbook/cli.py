"""Command-line interface: ``python -m passbook JOB --option value ...``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from passbook import queries
from passbook.models import decline_risk, forecast, segments
from passbook.plans import (
    deposit_only,
    id_assignment,
    id_reservation,
    inquiries,
    journal,
    log_replay,
    producer,
    repartition,
    reports,
    round_trip,
    snapshots,
    state_table,
)
from passbook.session import build_session
from passbook.sources.id_service import IdService
from passbook.sources.scratch import temporary_scratch
from passbook.streaming import (
    alerts,
    balance_view,
    consumer,
    delivery,
    id_requests,
    ledger,
    ledger_storage,
    monitors,
)
from passbook.streaming.ordered import Pace


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries by name: public ``passbook.queries`` functions taking ``spark`` and ``data_dir``."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> None:
    """Run a built-in query. Write the result to a new Parquet directory if ``out`` is set, else show the first rows."""
    result = find_queries()[name](spark, data_dir)
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=40)


JOBS: dict[str, Callable] = {
    "query": run_query,
    "validate": producer.run_validation,
    "produce": producer.run_producer,
    "consume": consumer.run_consumer,
    "retain-consumer": ledger_storage.run_consumer_retention,
    "round-trip": round_trip.run_round_trip,
    "subscribe": delivery.run_subscription,
    "catch-up": delivery.run_catch_up,
    "repartition": repartition.run_repartition,
    "replay": log_replay.run_replay,
    "stream-ledger": ledger.run_ledger_stream,
    "deposit-only": deposit_only.run_deposit_only,
    "answer-inquiries": inquiries.run_inquiries,
    "append-journal": journal.run_journal_append,
    "compact-journal": journal.run_compaction,
    "bucket-journal": journal.run_bucketing,
    "take-snapshots": snapshots.run_snapshotting,
    "prune-snapshots": snapshots.run_snapshot_pruning,
    "retain": snapshots.run_retention,
    "retain-again": snapshots.continue_retention,
    "merge-states": state_table.run_state_merge,
    "statements": reports.run_statements,
    "progress": reports.run_progress,
    "summarise-days": reports.run_day_summaries,
    "publish": delivery.run_publisher,
    "balance-view": balance_view.run_balance_view,
    "hourly-totals": monitors.run_hourly_totals,
    "decline-bursts": monitors.run_decline_bursts,
    "watch-publishing": monitors.run_publish_watch,
    "broadcast-alerts": alerts.run_alert_broadcast,
    "deliver-alerts": alerts.run_alert_delivery,
    "reserve-ids": id_reservation.run_reservation,
    "fetch-ids": id_reservation.run_service_reservation,
    "track-requests": id_requests.run_request_tracker,
    "assign-ids": id_assignment.run_assignment,
    "assign-ids-by-type": id_assignment.run_assignment_by_type,
    "assign-ids-strictly": id_assignment.run_strict_assignment,
    "merge-registry": id_assignment.run_registry_merge,
    "repair-ids": id_reservation.run_collision_repair,
    "learn-segments": segments.run_segmentation,
    "learn-decline-risk": decline_risk.run_decline_risk,
    "forecast": forecast.run_forecast,
}

# Maps a parameter's type annotation to its argparse settings.
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+", "metavar": "ISO_DATE"},
    "IdGenerator": {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    "IdService": {"type": IdService, "metavar": "URL"},
    "Pace": {
        "type": lambda max_rows: Pace(int(max_rows)),
        "metavar": "MAX_ROWS_PER_BATCH",
    },
    "Sequence[Subscription]": {
        "type": delivery.Subscription.parse,
        "nargs": "+",
        "metavar": "GROUP:TOPIC:PARTITIONS",
    },
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "passbook"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; leave it out under spark-submit",
    )
    subcommands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subcommand = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = dict(_OPTION_TYPES[parameter.annotation.removesuffix(" | None")])
            if job is run_query and parameter.name == "name":
                option |= {
                    "choices": sorted(find_queries()),
                    "metavar": "NAME",
                    "help": "one of: %(choices)s",
                }
            if parameter.default is parameter.empty:
                option |= {"required": True}
            else:
                option |= {"default": parameter.default, "help": "default: %(default)s"}
            subcommand.add_argument(f"--{parameter.name.replace('_', '-')}", **option)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "passbook",
) -> None:
    """Parse the arguments, run the selected job and clean up its intermediate results."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    spark = build_session(master)
    with temporary_scratch(spark):
        job(spark, **options)
