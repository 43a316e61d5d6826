"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from leadledger.ads.queries import account_audit
from leadledger.catalog import discover_queries
from leadledger.errors import JobError
from leadledger.marts.dashboard import VIEW_NAME, register_report_view
from leadledger.plans import ad_load, crm_sync, rebuild
from leadledger.plans.cycle import run_cycle
from leadledger.plans.export import export_table
from leadledger.plans.health import check_health
from leadledger.plans.journal import read_journal
from leadledger.plans.publishing import DEFAULT_OBJECTS, publish_to_catalog
from leadledger.plans.upkeep import (
    MAX_FOLDERS,
    RETENTION,
    TARGET_FILE_BYTES,
    run_maintenance,
)
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.runs import HISTORY_START, LoadRun
from leadledger.schemas import CRITERION_MART, LOADED_TABLES
from leadledger.session import build_session
from leadledger.sources.database import Database
from leadledger.sources.inputs import Inputs
from leadledger.sources.parquet import validate_columns
from leadledger.sources.scratch import short_lived_scratch
from leadledger.sources.warehouse import Warehouse
from leadledger.streaming.batches import run_available_now
from leadledger.streaming.jobs import JOB_NAMES, StreamingJobs

_OPTIONS: dict[str, dict[str, Any]] = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--inputs": {"required": True, "help": "folder with the input tables as Parquet"},
    "--landing": {
        "help": "folder of TSV reports to read instead of ad_reports.parquet"
    },
    "--target-date": {
        "type": date.fromisoformat,
        "help": "last day to cover (default: the run's)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "local time of the run (default: now)",
    },
    "--full-load": {"action": "store_true", "help": "load from the history start"},
    "--history-start": {
        "type": date.fromisoformat,
        "help": f"(default: {HISTORY_START})",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on missing reports and rows without a key",
    },
    "--incremental": {
        "action": "store_true",
        "help": "refresh only the marts' affected days",
    },
    "--rules": {"type": Path, "help": "JSON file with business rules to override"},
    "--accounts": {
        "type": Path,
        "help": "JSON array of the ad accounts that should report",
    },
    "--table": {"default": VIEW_NAME, "help": "what to export (default: %(default)s)"},
    "--namespace": {
        "required": True,
        "help": "namespace of Spark's catalog to publish in",
    },
    "--objects": {
        "nargs": "+",
        "default": DEFAULT_OBJECTS,
        "help": "(default: %(default)s)",
    },
    "--max-folders": {
        "type": int,
        "default": MAX_FOLDERS,
        "help": "(default: %(default)s)",
    },
    "--file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of merged files",
    },
    "--retention-days": {
        "type": float,
        "default": RETENTION.days,
        "help": "age of what expires",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {
        "help": "new folder to write the whole result to, instead of showing its start"
    },
    "job": {"choices": JOB_NAMES},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the command queries",
    },
    "statement": {"help": "a Spark SQL query"},
}
_REBUILD_OPTIONS = ("--warehouse", "--inputs", "--target-date", "--run-time", "--rules")
_LOAD_OPTIONS = (*_REBUILD_OPTIONS, "--full-load", "--history-start", "--strict")


class Call:
    """Options and resources for one CLI invocation. The Spark session is started lazily."""

    def __init__(self, options: dict[str, Any]) -> None:
        self.option = options.get

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.option("warehouse"))

    @cached_property
    def inputs(self) -> Inputs:
        crm = Database.configured(self.spark, "crm")
        path = self.option("accounts")
        accounts = path.read_text(encoding="utf-8") if path else None
        return Inputs(
            self.spark, self.option("inputs"), self.option("landing"), crm, accounts
        )

    @cached_property
    def rules(self) -> Rules:
        path = self.option("rules")
        return (
            Rules.from_json(path.read_text(encoding="utf-8")) if path else DEFAULT_RULES
        )

    @cached_property
    def run(self) -> LoadRun:
        now = datetime.now(ZoneInfo(self.rules.crm_time_zone)).replace(
            tzinfo=None, microsecond=0
        )
        run_time = self.option("run_time") or now
        return LoadRun(
            target_date=self.option("target_date") or run_time.date(),
            run_time=run_time,
            full_load=self.option("full_load", False),
            history_start=self.option("history_start") or HISTORY_START,
        )


def nightly(call: Call) -> Any:
    """Run the five jobs in order. Rerun with the same run time to resume."""
    flags = {name: call.option(name) for name in ("strict", "incremental")}
    return run_cycle(call.warehouse, call.inputs, call.run, call.rules, **flags)


def load_ads(call: Call) -> Any:
    """Load landed reports into the spend facts and the campaign dictionary."""
    sources = call.inputs.reports(call.run), call.inputs.cabinets()
    strict = call.option("strict")
    accounts = call.inputs.accounts()
    return ad_load.load_ad_reports(call.warehouse, *sources, call.run, strict, accounts)


def audit_accounts(call: Call) -> Any:
    """Reconcile the account list with the input folder's reports, spend and reference tables."""
    return account_audit(
        call.spark, call.inputs.folder, call.run, call.inputs.accounts_json
    )


def sync_crm(call: Call) -> Any:
    """Upsert new and changed leads and touches."""
    feeds = crm_sync.build_crm_feeds(
        *call.inputs.crm_rows(call.run), call.run, call.rules
    )
    return crm_sync.sync_feeds(call.warehouse, feeds, call.run, call.option("strict"))


def attribute_leads(call: Call) -> Any:
    """Rebuild the audit table of attributed leads."""
    project_map = call.inputs.project_map()
    return rebuild.rebuild_attribution(
        call.warehouse, project_map, call.run, call.rules
    )


def campaign_mart(call: Call) -> Any:
    """Rebuild the campaign mart."""
    cabinets = call.inputs.cabinets()
    return rebuild.rebuild_campaign_mart(call.warehouse, cabinets, call.run, call.rules)


def criterion_mart(call: Call) -> Any:
    """Rebuild the criterion mart, if it reconciles with the campaign mart."""
    return rebuild.rebuild_criterion_mart(call.warehouse, call.rules)


def check(call: Call) -> Any:
    """Check freshness, alerts and reconciliation; fail on any finding."""
    health = check_health(call.warehouse.snapshot(), call.run.target_date)
    findings = dict(health.select("check_name", "findings").collect())
    if any(findings.values()):
        raise JobError(", ".join(f"{name}: {n}" for name, n in findings.items() if n))
    return findings


def stream(call: Call) -> Any:
    """Run a streaming job, by default until all available data is processed."""
    jobs = StreamingJobs(
        call.warehouse, call.inputs.folder, call.run.run_time, call.rules
    )
    writer = getattr(jobs, call.option("job"))()
    if call.option("every"):
        writer.trigger(processingTime=call.option("every")).start().awaitTermination()
    else:
        run_available_now(writer)
    return {call.option("job"): "stopped"}


def export(call: Call) -> Any:
    """Export the dashboard view or a table to the database at spark.leadledger.bi.url."""
    database = Database.configured(call.spark, "bi")
    if database is None:
        raise JobError("spark.leadledger.bi.url is not set")
    return export_table(call.warehouse, call.option("table"), database, call.rules).name


def publish(call: Call) -> Any:
    """Register the current marts and dashboard view in Spark's catalog for other jobs to query."""
    namespace = call.option("namespace")
    objects = call.option("objects")
    return publish_to_catalog(call.warehouse.snapshot(), namespace, objects, call.rules)


def compact(call: Call) -> Any:
    """Compact small files and folders, and list superseded folders past the retention period."""
    file_bytes = call.option("file_mb") << 20
    retention = timedelta(call.option("retention_days"))
    return run_maintenance(
        call.warehouse, file_bytes, retention, call.option("max_folders")
    )


def adopt(call: Call) -> Any:
    """Initialize a warehouse from already loaded tables in the input folder, without copying."""
    validate_columns(call.spark, call.inputs.folder, *LOADED_TABLES)
    call.warehouse.adopt(call.inputs.folder, *LOADED_TABLES)
    return sorted(call.warehouse.tables())


def repair_dictionary(call: Call) -> Any:
    """Repair the campaign dictionary from the stored spend facts."""
    return {
        "campaigns": ad_load.repair_dictionary(
            call.warehouse, call.run.run_time
        ).count()
    }


def upgrade_mart(call: Call) -> Any:
    """Migrate the campaign mart to the current schema."""
    return rebuild.upgrade_campaign_mart(call.warehouse, call.run.run_time)


def sql(call: Call) -> Any:
    """Query the published tables and the criterion_report view."""
    for name, table in call.warehouse.tables().items():
        call.warehouse.read(table).createOrReplaceTempView(name)
    register_report_view(call.warehouse.read(CRITERION_MART), call.rules)
    return call.spark.sql(call.option("statement"))


def journal(call: Call) -> Any:
    """Show job outcomes for all cycles, latest period first."""
    return read_journal(call.warehouse).orderBy(
        "run", "job", "attempt", ascending=False
    )


def unused_folders(call: Call) -> Any:
    """List warehouse folders that are no longer referenced by any table."""
    return call.warehouse.unused_folders()


def query(call: Call) -> Any:
    """Run a predefined query on a folder of input and loaded tables."""
    return discover_queries()[call.option("name")](call.spark, call.option("inputs"))


def queries(_: Call) -> Any:
    """List the predefined queries."""
    return {
        name: inspect.getdoc(func).splitlines()[0]
        for name, func in discover_queries().items()
    }


# Maps each command handler to the options it accepts.
_COMMANDS: dict[Callable[[Call], Any], Sequence[str]] = {
    nightly: (*_LOAD_OPTIONS, "--landing", "--accounts", "--incremental"),
    load_ads: (*_LOAD_OPTIONS, "--landing", "--accounts"),
    audit_accounts: (
        "--inputs",
        "--accounts",
        "--target-date",
        "--run-time",
        "--output",
    ),
    sync_crm: _LOAD_OPTIONS,
    attribute_leads: _REBUILD_OPTIONS,
    campaign_mart: _REBUILD_OPTIONS,
    criterion_mart: ("--warehouse", "--rules"),
    check: ("--warehouse", "--target-date", "--run-time", "--rules"),
    stream: ("job", "--warehouse", "--inputs", "--run-time", "--rules", "--every"),
    export: ("--warehouse", "--table", "--rules"),
    publish: ("--warehouse", "--namespace", "--objects", "--rules"),
    compact: ("--warehouse", "--max-folders", "--file-mb", "--retention-days"),
    adopt: ("--warehouse", "--inputs"),
    repair_dictionary: ("--warehouse", "--run-time"),
    upgrade_mart: ("--warehouse", "--run-time"),
    sql: ("statement", "--warehouse", "--rules", "--output"),
    journal: ("--warehouse", "--output"),
    unused_folders: ("--warehouse",),
    query: ("name", "--inputs", "--output"),
    queries: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code. Results go to stdout by default."""
    options = vars(_build_parser().parse_args(argv))
    try:
        with short_lived_scratch():
            _output_result(options["work"](Call(options)), options.get("output"))
    except JobError as error:
        print(f"{options['command']} failed: {error}", file=sys.stderr)
        return 1
    return 0


def console() -> None:
    """Configure logging, run the CLI and exit. This is the console script entry point."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadledger").setLevel(logging.INFO)
    sys.exit(main())


def _output_result(result: Any, output_path: str | None) -> None:
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2, default=str, ensure_ascii=False))
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(100, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(work=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
