"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import all_queries
from tallyhouse.operators.compare import KeyRange
from tallyhouse.plans.payments import intake, ledger
from tallyhouse.plans.payments.deliveries import list_deliveries, scan_landing
from tallyhouse.plans.payments.schemas import DELIVERIES, LINES, PRODUCTION
from tallyhouse.plans.payments.tables import PaymentTables
from tallyhouse.plans.reconciliation import bags, exports, runs
from tallyhouse.plans.reconciliation.findings import VARIANTS
from tallyhouse.plans.reconciliation.schemas import (
    DESCRIPTIONS,
    GCP,
    KEY,
    LOCAL,
    TABLES,
)
from tallyhouse.plans.users import companies, indicators, load
from tallyhouse.plans.users.schemas import RESPONSES
from tallyhouse.session import build_session
from tallyhouse.sources.csv_records import CsvRecords
from tallyhouse.sources.datasets import scan_table, stream_parquet
from tallyhouse.sources.files import (
    scan_lines,
    scan_response_files,
    stream_response_files,
)
from tallyhouse.sources.tables import Store, Table
from tallyhouse.streaming import payments as payment_streams
from tallyhouse.streaming import users as user_streams
from tallyhouse.streaming.reconciliation import StreamingReconciliation

PREVIEW_ROWS = 50

# argparse settings for each option, keyed by command parameter name.
OPTIONS = {
    "store": {"help": "folder of the tables and checkpoints that the job writes"},
    "responses": {
        "help": "landed responses: a Parquet table, or with --json a folder of JSON files"
    },
    "json": {"action": "store_true", "help": "each file is the body of one response"},
    "landing": {"help": "folder of run_date=<date>/delivery_id=<number>/ CSV files"},
    "data": {"help": "folder of input tables, each named <table>.parquet"},
    "dates": {
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "help": "run dates; by default all that have a delivery",
    },
    "since": {
        "type": dt.date.fromisoformat,
        "help": "the first archived date to read; by default all",
    },
    "source": {"help": "the source table: a Parquet path or a name in the catalog"},
    "target": {"help": "its copy: a Parquet path or a name in the catalog"},
    "local": {"help": "the source's CSV export, separated by semicolons"},
    "gcp": {"help": "the cloud copy's CSV export, separated by commas"},
    "path": {"help": "a CSV file or a folder of them, each with a header"},
    "separator": {"help": "the character between fields"},
    "table": {"help": "the name of the table in the store"},
    "kind": {"choices": list(DESCRIPTIONS), "help": "only findings of this type"},
    "key": {"help": "the whole-number column that identifies a record"},
    "variant": {
        "choices": list(VARIANTS),
        "help": "compare every column, or the six chosen ones",
    },
    "first_id": {"type": int, "help": "least id to compare"},
    "last_id": {"type": int, "help": "greatest id to compare"},
    "every": {
        "help": "keep watching at this interval, such as '5 minutes'; by default stop when up to date"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "a name shown by list-queries",
    },
    "files_per_batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files; by default in one",
    },
}
OUTPUT_HELP = f"new folder for the whole result as Parquet; by default its first {PREVIEW_ROWS} rows are shown"

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Register a function as a subcommand. Its parameters become options, and any returned DataFrame is its output."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_responses(spark: SparkSession, path: str, json: bool) -> DataFrame:
    return (
        scan_response_files(spark, path)
        if json
        else spark.read.schema(RESPONSES.schema).parquet(path)
    )


def _read_response_stream(
    spark: SparkSession, path: str, json: bool, files_per_batch: int | None
) -> DataFrame:
    if json:
        return stream_response_files(spark, path, files_per_batch)
    return stream_parquet(spark, path, RESPONSES.schema, files_per_batch)


def _read_deliveries_and_lines(
    spark: SparkSession,
    landing: str | None,
    data: str | None,
    dates: Sequence[dt.date] | None = None,
) -> tuple[DataFrame, DataFrame]:
    if bool(landing) == bool(data):
        raise SystemExit("give either --landing or --data")
    if landing:
        return scan_landing(spark, landing, dates, current_only=True)
    return DELIVERIES.scan(spark, data), LINES.scan(spark, data)


@command
def load_users(store: Store, responses: str, json: bool = False) -> None:
    """Load new responses into the user and company tables."""
    load.load_users(
        _read_responses(store.spark, responses, json), load.UserTables(store)
    )


@command
def refresh_indicators(store: Store) -> DataFrame:
    """Rebuild the four indicators from the stored users and company rows."""
    tables = load.UserTables(store).ensure()
    return indicators.refresh_indicators(
        tables.users.read(), tables.companies.read(), tables.indicators
    )


@command
def run_users(store: Store, responses: str, json: bool = False) -> DataFrame:
    """Load new responses, then rebuild the indicators."""
    return indicators.load_and_refresh(
        _read_responses(store.spark, responses, json), load.UserTables(store)
    )


@command
def tidy_companies(store: Store) -> None:
    """Write the deduplicated company rows and build the company dimension table."""
    companies_df = load.UserTables(store).companies.read()
    companies.compact_companies(companies_df, store)
    companies.build_company_dimension(companies_df, store)


@command
def run_payments(
    store: Store,
    landing: str | None = None,
    data: str | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Load weekday deliveries into production and archive weekend ones."""
    return intake.run_daily(
        *_read_deliveries_and_lines(store.spark, landing, data, dates),
        PaymentTables(store),
        dates,
    )


@command
def replay_weekends(store: Store, since: dt.date = dt.date.min) -> DataFrame:
    """Replay archived weekend payments into production with the following Monday as the run date."""
    replayed_df = ledger.replay_weekends(PaymentTables(store), since=since)
    return replayed_df.groupBy("run_date").count().orderBy("run_date")


@command
def merge_ledger(
    store: Store, landing: str | None = None, data: str | None = None
) -> DataFrame:
    """Upsert weekday deliveries into the ledger, which has one row per payment."""
    history_df = PaymentTables(store).production.read()
    ledger_table = ledger.merge_into_ledger(
        *_read_deliveries_and_lines(store.spark, landing, data), history_df, store
    )
    return ledger_table.read().groupBy("merge_action").count()


@command
def load_exports(store: Store, local: str, gcp: str) -> None:
    """Overwrite both application tables with their CSV exports."""
    exports.load_exports(
        {LOCAL: scan_lines(store.spark, local), GCP: scan_lines(store.spark, gcp)},
        store,
    )


@command
def load_csv(store: Store, path: str, table: str, separator: str = ",") -> DataFrame:
    """Overwrite a table from arbitrary CSV files, inferring the schema and quarantining invalid records."""
    counts = CsvRecords(scan_lines(store.spark, path), separator).load(store, table)
    return store.spark.sql(
        "SELECT ? AS table_name, ? AS loaded, ? AS quarantined", args=[table, *counts]
    )


@command
def reconcile(
    store: Store,
    source: str,
    target: str,
    variant: str = "whole_row",
    key: str = KEY,
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Compare the source and target tables and replace the stored findings."""
    input_dfs = scan_table(store.spark, source), scan_table(store.spark, target)
    return runs.summarize_findings(
        runs.reconcile(*input_dfs, store, variant, KeyRange(first_id, last_id), key)
    )


@command
def reconcile_exports(
    store: Store,
    local: str,
    gcp: str,
    variant: str = "columns",
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Load both CSV exports, compare them and replace the stored findings."""
    lines = {LOCAL: scan_lines(store.spark, local), GCP: scan_lines(store.spark, gcp)}
    return runs.summarize_findings(
        exports.reconcile_exports(lines, store, KeyRange(first_id, last_id), variant)
    )


@command
def show_findings(
    store: Store, variant: str = "whole_row", kind: str | None = None
) -> DataFrame:
    """List stored findings sorted by type and id, optionally filtered by type, without rerunning the comparison."""
    findings = runs.get_findings_table(store, variant).read()
    return (runs.filter_finding_type(findings, kind) if kind else findings).orderBy(
        runs.LISTING_ORDER
    )


@command
def export_findings(
    store: Store, source: str, target: str, key: str = KEY
) -> DataFrame:
    """Export all whole-row findings, sorted, numbered and partitioned by type."""
    exported = runs.export_sorted_findings(
        scan_table(store.spark, source), scan_table(store.spark, target), store, key
    )
    return runs.summarize_findings(exported.read())


@command
def repair(
    store: Store, source: str | None = None, target: str | None = None, key: str = KEY
) -> DataFrame:
    """Repair the cloud copy from the source and write the result. Both inputs default to the store's tables."""
    local = Table(store, TABLES[LOCAL].name)
    gcp = Table(store, TABLES[GCP].name)
    source_df = scan_table(store.spark, source) if source else local.read()
    target_df = scan_table(store.spark, target) if target else gcp.read()
    return (
        bags.repair_target(source_df, target_df, gcp, key)
        .groupBy("repair_action")
        .count()
    )


@command
def watch_users(
    store: Store,
    responses: str,
    json: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Upsert into a user table as responses arrive."""
    stream = _read_response_stream(store.spark, responses, json, files_per_batch)
    user_streams.upsert_users(stream, store, every).awaitTermination()


@command
def watch_indicators(
    store: Store,
    responses: str,
    json: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the indicators as responses arrive, starting from the stored users and company rows."""
    tables = load.UserTables(store).ensure()
    job = user_streams.StreamingIndicators(store)
    stream = _read_response_stream(store.spark, responses, json, files_per_batch)
    job.start(
        stream, tables.users.read(), tables.companies.read(), every
    ).awaitTermination()
    return indicators.list_indicators(job.indicators)


@command
def watch_payments(
    store: Store,
    landing: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load or archive each payment file once, as it arrives."""
    router = payment_streams.ArrivalRouter(store)
    deliveries = list_deliveries(store.spark, landing)
    router.watch_landing(landing, every, files_per_batch).awaitTermination()
    router.note_empty_deliveries(deliveries)
    return router.report()


@command
def watch_unique_payments(
    store: Store,
    data: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Deduplicate the stream of payment lines, emitting each payment once."""
    payment_streams.pass_on_once(
        LINES.stream(store.spark, data, files_per_batch), store, every
    ).awaitTermination()


@command
def watch_hourly_totals(
    store: Store,
    data: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Aggregate totals by hour and channel as rows are appended to the payments table."""
    stream = PRODUCTION.stream(store.spark, data, files_per_batch)
    payment_streams.total_by_hour(stream, store, every).awaitTermination()


@command
def watch_reconciliation(
    store: Store,
    source: str,
    target: str,
    key: str = KEY,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the open findings as files arrive in the source and target Parquet directories."""
    schema = store.spark.read.parquet(source).schema.toDDL()
    job = StreamingReconciliation(store, key)
    streams = [
        stream_parquet(store.spark, path, schema, files_per_batch)
        for path in (source, target)
    ]
    job.start(*streams, every).awaitTermination()
    return runs.summarize_findings(job.open_findings.read(), weight="total")


@command
def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return all_queries()[name](spark, data)


@command
def list_folders(store: Store, table: str | None = None) -> DataFrame:
    """List the live and superseded folders of one or all tables. Superseded folders can be expired."""
    rows = [
        (stored_table.name, state, folder)
        for stored_table in store.tables()
        if table in (None, stored_table.name)
        for state, folders in {
            "live": stored_table.live_folders(),
            "superseded": stored_table.superseded(),
        }.items()
        for folder in folders
    ]
    return store.spark.createDataFrame(
        rows, "table_name string, state string, folder string"
    )


@command
def list_queries() -> None:
    """Print the name and description of every query."""
    for name, function in all_queries().items():
        print(f"{name:32}{function.__doc__}")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``command``. An option is required unless its parameter has a default."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, function in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        parameters = inspect.signature(function).parameters
        for option, parameter in parameters.items():
            if option in OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subcommand.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **OPTIONS[option],
                )
        if get_type_hints(function)["return"] is DataFrame:
            subcommand.add_argument("--output", help=OUTPUT_HELP)
        if "store" in parameters:
            subcommand.add_argument(
                "--namespace",
                help="also keep SQL views on the written tables in this schema",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand. Job reports are logged."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    function = COMMANDS[options.pop("command")]
    output = options.pop("output", None)
    if "store" in options:
        options["store"] = Store(
            build_session(), options["store"], options.pop("namespace")
        )
    elif "spark" in inspect.signature(function).parameters:
        options["spark"] = build_session()
    result = function(**options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)
