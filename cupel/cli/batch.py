"""CLI commands for batch jobs."""

import inspect
import json
import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cupel.catalog import MODELS, QUERIES
from cupel.cli.commands import Command, Option, command, option, required
from cupel.errors import UsageError
from cupel.plans.audits.reports import report_on_jobs
from cupel.plans.customers.merging import CustomerTable
from cupel.plans.layers import LAYERS, CsvJob, GatedJob, MedallionJob
from cupel.plans.orders.job import OrdersJob
from cupel.plans.retail.job import publish_top_customers
from cupel.plans.tracks.job import TracksJob
from cupel.plans.trips.backfill import load_trips
from cupel.plans.trips.changing_exports import load_exports
from cupel.plans.trips.job import TripsJob
from cupel.plans.trips.quarantine import QuarantinedTrips
from cupel.plans.weather.job import WeatherJob
from cupel.plans.weather.polling import poll_cities
from cupel.quality import AuditLog, history, trend
from cupel.quality.config import rule_from_config, run_configured_check
from cupel.quality.gate import enforce_quality_gate
from cupel.sources import folders, schemas, synthetic
from cupel.sources.csv_files import UNREADABLE_CELLS_COLUMN, report_unreadable_cells
from cupel.sources.json_lines import read_lines
from cupel.sources.tables import (
    computed_once,
    input_path,
    read_parquet,
    write_tables,
    write_table,
)

_ROOT = "folder under which tables are kept"
_RUN_ID = option(
    "--run-id", "the same for every try of a run, which is then audited only once"
)
_OUTPUT = option("--output", "new Parquet table in which to store the result")


def _flag_option(name: str, help_text: str) -> Option:
    return option(name, help_text, action="store_true")


def _layered_job_command(job_type: type[MedallionJob]) -> Command:
    job_options = {
        "keep_ingested_at": _flag_option(
            "--keep-ingested-at", "carry the load time to silver"
        )
    }
    if issubclass(job_type, GatedJob):
        job_options["threshold"] = option(
            "--threshold", "share of bad rows to tolerate", type=float
        )
    if issubclass(job_type, CsvJob):
        job_options["line_breaks"] = option(
            "--one-line-rows",
            "no cell holds a line break, so large files can be split",
            dest="line_breaks",
            action="store_false",
        )

    def run(spark: SparkSession, args: Namespace) -> None:
        job_kwargs = {name: getattr(args, name) for name in job_options}
        job = job_type(spark, args.root, args.source, **job_kwargs)
        job.run(args.layer, args.run_id)
        if args.show and args.layer in (None, "gold"):
            for table in job.gold_tables:
                print(job.path(table))
                job.read(table).show(args.show, truncate=False)

    options = [
        option("layer", f"{', '.join(LAYERS)}; all if left out", nargs="?"),
        required("--root", _ROOT),
        option("--source", "what the bronze layer reads"),
        _RUN_ID,
        *job_options.values(),
    ]
    return Command(
        job_type.name, f"Run the {job_type.name} job or one layer of it.", options, run
    )


@command(
    required("--source", "CSV files of invoice lines"),
    required("--root", _ROOT),
    option("--customers", "how many customers to keep", type=int, default=5),
)
def retail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the top customers' invoice lines, partitioned by country."""
    return publish_top_customers(spark, args.source, args.root, args.customers)


@command(
    required("--source", "CSV files of trips"),
    required("--folder", _ROOT),
    required("--load-no", "rises from load to load; the same for a retry", type=int),
)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill trip files into a silver table partitioned by pickup date."""
    layout = replace(TripsJob.csv_layout(), keep_undeclared=False)
    with computed_once(layout.read(spark, args.source)) as trips:
        report_unreadable_cells(trips, args.source)
        return load_trips(
            trips.drop(UNREADABLE_CELLS_COLUMN), args.folder, args.load_no
        )


@command(
    required("--source", "CSV files of trips, with any headers"),
    required("--folder", _ROOT),
)
def exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load trip files with schema drift into silver, skipping those that can't be validated."""
    return load_exports(spark, args.source, args.folder)


@command(
    required("--folder", "where silver, gold and the quarantine are kept"),
    option("--load", "Parquet trips to start from"),
    option("--release", "JSON list of the rules that have changed", type=Path),
)
def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine trips that violate a rule, or release those that pass updated rules."""
    tables = QuarantinedTrips(spark, args.folder)
    if args.load:
        tables.load(read_parquet(spark, args.load, schemas.TAXI_TRIPS), TripsJob.rules)
    if args.release:
        read_table = partial(read_parquet, spark)
        updated_rules = [
            rule_from_config(rule, read_table) for rule in _read_json(args.release)
        ]
        tables.release(TripsJob.rules.replacing(*updated_rules))
    return tables.hourly_account().orderBy("hour_of_day")


@command(required("--root", _ROOT), _flag_option("--trend", "list every run"), _OUTPUT)
def audits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the results of each quality check across the recorded runs of gated jobs."""
    report_fn = trend if args.trend else history
    return _write_result(
        spark, partial(report_on_jobs, spark, args.root, report_fn), args.output
    )


@command(
    option("config", "JSON file whose tables are Parquet paths", type=Path),
    required("--audit", "audit table to append to"),
    _RUN_ID,
)
def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a quality gate defined in a config file."""
    config = _read_json(args.config)
    audit_log = AuditLog(spark, args.audit)
    findings = run_configured_check(
        config, partial(read_parquet, spark), audit_log, args.run_id
    )
    enforce_quality_gate(findings, config["threshold"])
    return findings


@command(
    required("--folder", "where the table is kept"),
    option("--load", "Parquet customers to start from"),
    option("--restore", "earlier version to make current again", type=int),
    option("--delete-unless-in", "Parquet rows that name the customers to keep"),
    option("--merge", "Parquet updates to merge batch by batch"),
    _flag_option("--redo", "also merge the batches that a restore has undone"),
    option("--as-of", "version to show instead of the latest", type=int),
    option("--changes-since", "show what differs from this version", type=int),
    _flag_option("--history", "list the versions"),
)
def customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, restore, delete from, merge into or query the history of the customer table."""
    table = CustomerTable(spark, args.folder)
    if args.load:
        table.load(read_parquet(spark, args.load, schemas.CUSTOMERS))
    if args.restore is not None:
        table.restore(args.restore)
    if args.delete_unless_in:
        table.delete_unless_in(read_parquet(spark, args.delete_unless_in))
    if args.merge:
        table.merge(
            read_parquet(spark, args.merge, schemas.CUSTOMER_UPDATES), redo=args.redo
        )
    if args.history:
        return table.history(detailed=True).orderBy("version_no")
    if args.changes_since is not None:
        return table.changes(args.changes_since, args.as_of)
    return table.read(args.as_of)


@command(
    required("--cities", "text file with one city per line"),
    required(
        "--url",
        "the address, with {} for the city; $NAME is taken from the environment",
    ),
    required("--answers", "Parquet table to append to"),
    option(
        "--at",
        "when the poll starts; the same for a retry",
        type=datetime.fromisoformat,
    ),
    option("--tasks", "how many tasks ask at once", type=int),
)
def poll(spark: SparkSession, args: Namespace) -> DataFrame:
    """Poll the weather API for each city and store the responses."""
    cities = read_lines(spark, args.cities).selectExpr(
        "nullif(raw_line, '') AS requested_city"
    )
    url = os.path.expandvars(args.url)
    started_at = args.at or datetime.now(UTC)
    return poll_cities(cities, url, args.answers, started_at, args.tasks)


@command(
    option("name", "one of those below", choices=QUERIES, metavar="NAME"),
    required("--tables", "folder of raw input tables"),
    option("--root", _ROOT),
    _OUTPUT,
    epilog="\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    ),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    query_fn = QUERIES[args.name]
    if args.root and "root" not in inspect.signature(query_fn).parameters:
        raise UsageError(f"{args.name} keeps no tables; store its result with --output")
    kwargs = {"root": args.root} if args.root else {}
    return _write_result(
        spark, partial(query_fn, spark, args.tables, **kwargs), args.output
    )


@command(
    option("model", "the folder that training left under the root", choices=MODELS),
    required("--root", "the root with which the training query ran"),
    required("--source", "Parquet rows of the kind that the model learned from"),
    _OUTPUT,
)
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new rows with a saved model, without retraining."""
    df = read_parquet(spark, args.source)
    model_path = f"{args.root}/{args.model}"
    return _write_result(
        spark, partial(MODELS[args.model], df, model_path), args.output
    )


@command(
    option(
        "kind",
        "JSON-lines orders, or the shop's three tables",
        choices=["orders", "star"],
    ),
    required("--folder", "where to put them"),
    required("--rows", "how many orders", type=int),
    option("--seed", "another seed gives other orders", type=int, default=0),
)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic input data for testing."""
    if args.kind == "orders":
        orders = synthetic.generate_orders(spark, args.rows, seed=args.seed)
        orders.write.json(args.folder, "append")
    else:
        tables = synthetic.generate_star_schema(spark, args.rows)
        write_tables({input_path(args.folder, name): df for name, df in tables.items()})


def _read_json(path: Path) -> Any:
    try:
        return json.loads(path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise UsageError(f"can't read {path}: {error}") from error


def _write_result(
    spark: SparkSession, result_fn: Callable[[], DataFrame], path: str | None
) -> DataFrame:
    """Write the result if ``path`` is given. Reject existing paths so a typo can't destroy data."""
    if path is None:
        return result_fn()
    if folders.exists(spark, path):
        raise UsageError(f"{path} already exists")
    return write_table(result_fn(), path)


COMMANDS = (
    *map(_layered_job_command, (TripsJob, TracksJob, WeatherJob, OrdersJob)),
    retail,
    backfill,
    exports,
    quarantine,
    check,
    audits,
    customers,
    poll,
    query,
    score,
    generate,
)
