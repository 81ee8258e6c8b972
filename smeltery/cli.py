"""Load, check and query a sales warehouse on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from smeltery.incremental.daily import merge_extracts
from smeltery.incremental.mart import build_mart
from smeltery.incremental.star import update_star
from smeltery.jobs import discover_jobs
from smeltery.layers.star import PublishedStar
from smeltery.operators.rows import union_by_name
from smeltery.plans.bronze_load import load_bronze
from smeltery.plans.gold_load import (
    SALES_EXPORT,
    export_sales,
    load_calendar,
    load_star,
)
from smeltery.plans.refresh import create_layers, refresh
from smeltery.plans.silver_load import load_silver
from smeltery.quality.suites import check_gold, check_silver
from smeltery.reports.published import REPORT_NAMES, run_report
from smeltery.schemas import BRONZE, SILVER
from smeltery.session import build_session
from smeltery.sources.extracts import read_csv_extracts
from smeltery.sources.snapshot import EXTRACT_CORRECTIONS, read_table
from smeltery.stewardship.erasure import erase_inactive_customers
from smeltery.stewardship.replay import get_quarantine_outcomes, replay_corrections
from smeltery.warehouse.inventory import find_obsolete_folders, count_table_rows
from smeltery.warehouse.journal import Load, read_journal
from smeltery.warehouse.store import Warehouse

Arguments = argparse.Namespace

OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "extracts": {"help": "folder with the CSV files, at any depth"},
    "snapshot": {"help": "folder with the typed source tables as <name>.parquet"},
    "report": {
        "choices": REPORT_NAMES,
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "job": {
        "choices": discover_jobs(),
        "metavar": "job",
        "help": "one of those that `jobs` lists",
    },
    "table": {"help": "a published table, such as silver.crm_sales_details"},
    "statement": {"help": "a Spark SQL query, such as 'SELECT * FROM gold.fact_sales'"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that counts as active",
    },
    "--prefix": {
        "default": "",
        "help": "put this before the names of the layers' databases",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the day that counts as today, as yyyy-mm-dd",
    },
    "--warehouse": {
        "help": "the warehouse to write to, instead of a new one in scratch space"
    },
    "--resume": {
        "action": "store_true",
        "help": "finish the last load instead of beginning one",
    },
    "--max-rejects": {"type": int, "help": "fail if a source has more malformed lines"},
    "--strict-dates": {
        "action": "store_true",
        "help": "fail on a date code such as 20230229",
    },
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: 50)",
    },
}
OUTPUT_OPTIONS = ("--output", "--rows")
# Snapshot job parameters that receive the value of --date.
DATE_PARAMETERS = ("load_date", "cutoff", "first_week")

COMMANDS: dict[str, tuple[Callable[[Arguments], int | None], Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable:
    """Register a function as a subcommand with the given `OPTIONS`, using its docstring as help."""

    def register(handler: Callable[[Arguments], int | None]) -> Callable:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("init", "warehouse")
def _init(args: Arguments) -> None:
    """Create any missing bronze, silver and gold tables as empty tables."""
    create_layers(_open_warehouse(args))


@command(
    "refresh",
    "warehouse",
    "extracts",
    "--date",
    "--resume",
    "--max-rejects",
    "--strict-dates",
)
def _refresh(args: Arguments) -> None:
    """Rebuild bronze, silver and gold from CSV extracts, and run the silver checks."""
    load = Load.resume(_open_warehouse(args)) if args.resume else _begin_load(args)
    extracts = read_csv_extracts(load.warehouse.spark, args.extracts, complete=True)
    refresh(load, extracts, args.max_rejects, args.strict_dates)


@command("bronze", "warehouse", "extracts", "--date", "--max-rejects", *OUTPUT_OPTIONS)
def _bronze(args: Arguments) -> None:
    """Replace the bronze tables with CSV extracts."""
    load = _begin_load(args)
    extracts = read_csv_extracts(load.warehouse.spark, args.extracts, complete=True)
    _write_or_show(load_bronze(load, extracts, args.max_rejects).report(), args)


@command("silver", "warehouse", "--date", "--strict-dates", *OUTPUT_OPTIONS)
def _silver(args: Arguments) -> None:
    """Replace the silver tables with the cleaned bronze tables."""
    load = _begin_load(args)
    bronze = load.warehouse.read_layer(BRONZE)
    _write_or_show(
        load_silver(load, bronze, strict_dates=args.strict_dates).report(), args
    )


@command("gold", "warehouse", "--date")
def _gold(args: Arguments) -> None:
    """Rebuild the star schema and the calendar from silver."""
    load = _begin_load(args)
    silver = load.warehouse.read_layer(SILVER)
    load_star(load, silver)
    load_calendar(load, silver)


@command("check", "warehouse", "--date", *OUTPUT_OPTIONS)
def _check(args: Arguments) -> int:
    """Run the silver and gold checks. The exit status is 1 if any of them fails."""
    warehouse = _open_warehouse(args)
    load = Load(warehouse, _resolve_date(args))
    results = union_by_name(
        [
            check_silver(
                load, warehouse.read_layer(BRONZE), warehouse.read_layer(SILVER)
            ),
            check_gold(load, PublishedStar(warehouse)),
        ]
    )
    _write_or_show(results, args)
    return 0 if results.filter(~results.passed).isEmpty() else 1


@command("merge", "warehouse", "extracts", "--date")
def _merge(args: Arguments) -> None:
    """Merge daily customer, product and sales extracts into silver, and update the star schema."""
    warehouse = _open_warehouse(args)
    merge_extracts(
        warehouse,
        read_csv_extracts(warehouse.spark, args.extracts),
        _resolve_date(args),
    )
    update_star(warehouse)
    load_calendar(Load(warehouse, _resolve_date(args)), warehouse.read_layer(SILVER))


@command("replay", "warehouse", "snapshot", *OUTPUT_OPTIONS)
def _replay(args: Arguments) -> None:
    """Load a snapshot's corrections of quarantined lines into bronze."""
    warehouse = _open_warehouse(args)
    replay_corrections(
        warehouse, read_table(warehouse.spark, args.snapshot, EXTRACT_CORRECTIONS)
    )
    _write_or_show(get_quarantine_outcomes(warehouse), args)


@command("erase", "warehouse", "cutoff", *OUTPUT_OPTIONS)
def _erase(args: Arguments) -> int:
    """Erase inactive customers. The exit status is 1 if old folders still need to be deleted."""
    erasure = erase_inactive_customers(_open_warehouse(args), args.cutoff)
    _write_or_show(erasure.report, args)
    for folder in erasure.folders_to_delete:
        print(f"still to be deleted: {folder}")
    return 1 if erasure.folders_to_delete else 0


@command("catalog", "warehouse", "--prefix")
def _catalog(args: Arguments) -> None:
    """Register the tables in the Spark catalog. Later loads and merges keep them in sync."""
    for name in _open_warehouse(args).follow_in_catalog(args.prefix):
        print(name)


@command("mart", "warehouse")
def _mart(args: Arguments) -> None:
    """Build the monthly product totals from silver. Later merges keep them up to date."""
    build_mart(_open_warehouse(args))


@command("export", "warehouse")
def _export(args: Arguments) -> None:
    """Export the star schema as one flat table partitioned by order year, and print its paths."""
    warehouse = _open_warehouse(args)
    export_sales(warehouse, PublishedStar(warehouse))
    for path in warehouse.paths_of(SALES_EXPORT):
        print(f"{warehouse.folder_of(SALES_EXPORT)}/{path}")


@command("report", "warehouse", "report", "--date", *OUTPUT_OPTIONS)
def _report(args: Arguments) -> None:
    """Run a report on the published tables."""
    _write_or_show(
        run_report(_open_warehouse(args), args.report, _resolve_date(args)), args
    )


@command("sql", "warehouse", "statement", *OUTPUT_OPTIONS)
def _sql(args: Arguments) -> None:
    """Query the published tables, which are named <layer>.<table>."""
    warehouse = _open_warehouse(args)
    warehouse.name_tables()
    _write_or_show(warehouse.spark.sql(args.statement), args)


@command("tables", "warehouse", *OUTPUT_OPTIONS)
def _tables(args: Arguments) -> None:
    """List the published tables with their row counts."""
    warehouse = _open_warehouse(args)
    _write_or_show(
        count_table_rows(warehouse, warehouse.tables()).orderBy("layer", "table_name"),
        args,
    )


@command("compact", "warehouse", "table")
def _compact(args: Arguments) -> None:
    """Compact the small files that merges or streaming writes have left in a table."""
    warehouse = _open_warehouse(args)
    tables_by_name = {table.full_name: table for table in warehouse.tables()}
    if args.table not in tables_by_name:
        raise SystemExit(f"{args.table} is none of {', '.join(tables_by_name)}")
    warehouse.compact(tables_by_name[args.table])


@command("obsolete", "warehouse")
def _obsolete(args: Arguments) -> None:
    """List the folders of old table versions. Delete them only while no load is running."""
    for folder in find_obsolete_folders(_open_warehouse(args)):
        print(folder)


@command("journal", "warehouse", *OUTPUT_OPTIONS)
def _journal(args: Arguments) -> None:
    """Show the steps of all loads and merges, newest first, with durations and errors."""
    _write_or_show(
        read_journal(_open_warehouse(args)).orderBy("started_at", ascending=False), args
    )


@command("jobs")
def _jobs(args: Arguments) -> None:
    """List the jobs that run on a snapshot."""
    for name, job in discover_jobs().items():
        print(f"{name:31} {job.__doc__}")


@command("job", "job", "snapshot", "--warehouse", "--date", *OUTPUT_OPTIONS)
def _job(args: Arguments) -> None:
    """Run one job on a snapshot of the typed source tables."""
    job, job_kwargs = discover_jobs()[args.job], {}
    job_params = inspect.signature(job).parameters.keys()
    for option, param_names in (("warehouse", ["root"]), ("date", DATE_PARAMETERS)):
        if value := getattr(args, option):
            if not job_params & param_names:
                raise SystemExit(f"{args.job} does not take --{option}")
            job_kwargs.update(dict.fromkeys(job_params & param_names, value))
    _write_or_show(job(build_session(args.master), args.snapshot, **job_kwargs), args)


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse)


def _resolve_date(args: Arguments) -> date:
    return args.date or date.today()


def _begin_load(args: Arguments) -> Load:
    return Load.begin(_open_warehouse(args), _resolve_date(args))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse `argv`, run the selected subcommand and return its exit status."""
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        help_text = handler.__doc__
        subparser = subcommands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    return args.run(args) or 0
