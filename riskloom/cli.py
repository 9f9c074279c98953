"""Command-line interface: one subcommand per job with its own inputs, and ``query`` for everything else."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.plans.features import labels, monthly, store, table, untyped
from riskloom.plans.ingest import ledger_files, publishing, validation
from riskloom.plans.models import accounts as account_model
from riskloom.plans.models import forecast
from riskloom.plans.models import records as record_models
from riskloom.plans.scoring import remote, reports, scorecard, verdicts
from riskloom.plans.sketches import activity
from riskloom.session import build_session
from riskloom.sources.bank import EXTRACTS, Bank
from riskloom.sources.csv import write_csv
from riskloom.sources.parquet import write_table
from riskloom.sources.upsert import UpsertTable
from riskloom.streaming import alarms, sessions
from riskloom.streaming import ledger as ledger_streams
from riskloom.streaming import requests as request_streams
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import Target

QUERY_MODULES = (
    "plans.features.queries",
    "plans.features.steps",
    "plans.ingest.queries",
    "plans.audits.queries",
    "plans.scoring.queries",
    "plans.behaviour.queries",
    "plans.insight.queries",
    "plans.network.queries",
    "plans.sketches.queries",
    "plans.models.queries",
    "streaming.queries",
)

_LEDGER_STREAMS = {
    "land": ledger_streams.land_ledger,
    "features": ledger_streams.keep_features,
    "channels": ledger_streams.monitor_channels,
    "velocity": ledger_streams.flag_velocity,
    "sessions": sessions.keep_sessions,
    "alarms": alarms.raise_alarms,
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(job: Callable[..., None]) -> Callable[..., None]:
    """Register ``job`` as a subcommand. Parameters after ``spark`` become options; the docstring is the help text."""
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each takes a SparkSession and the directory of bank tables."""
    modules = [importlib.import_module(f"riskloom.{name}") for name in QUERY_MODULES]
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parse_periods(periods: str | None) -> list[int] | None:
    return None if periods is None else [int(period) for period in periods.split(",")]


def _load_scorer(rules: str | None, model: str | None) -> scorecard.Scorer:
    if rules and model:
        raise SystemExit("give either --rules or --model, not both")
    if model:
        return record_models.load_scorer(model)
    return (
        scorecard.Scorecard.from_json(Path(rules).read_text("utf-8"))
        if rules
        else scorecard.STANDARD_SCORECARD
    )


def _write_or_show(df: DataFrame, output: str | None, csv: bool) -> None:
    if output is None:
        df.show()
    elif csv:
        write_csv(df, output, mode="error")
    else:
        write_table(df, output, mode="error")


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Run a query from `riskloom list` on a directory of bank tables, and write or preview the result."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name!r}; `riskloom list` names them all")
    _write_or_show(queries[name](spark, data), output, csv)


@command
def read_stored(
    spark: SparkSession, path: str, output: str | None = None, csv: bool = False
) -> None:
    """Export or preview the current snapshot of an upsert table maintained by batch merges or a stream."""
    _write_or_show(UpsertTable(spark, path).read(), output, csv)


@command
def features_from_catalog(
    spark: SparkSession,
    job_name: str,
    database: str,
    accounts: str,
    alerts: str,
    customers: str,
    ledger: str,
    output: str,
    many_files: bool = False,
) -> None:
    """Build the feature table from four catalog tables, fill nulls, and write it as one or more CSV files."""
    table.run_catalog_job(
        spark,
        job_name,
        database,
        accounts,
        alerts,
        customers,
        ledger,
        output,
        not many_files,
    )


@command
def features_from_csv(
    spark: SparkSession,
    accounts: str,
    alerts: str,
    customers: str,
    ledger: str,
    output: str,
) -> None:
    """Build the feature table from four CSV extracts, preserving nulls, and write it as CSV sorted by key."""
    table.run_file_job(spark, accounts, alerts, customers, ledger, output)


@command
def features_from_ledger_files(
    spark: SparkSession, folder: str, output: str, codes: str = "channel_code,trn_code"
) -> None:
    """Build ledger features from schemaless CSV files, and write them with the inferred types and invalid cells."""
    untyped.run_untyped_job(spark, [folder], codes.split(","), output)


@command
def merge_deliveries(
    spark: SparkSession, data: str, output: str, first_load_dt: int, last_load_dt: int
) -> None:
    """Merge the ledger batches in a range of load dates into the feature store."""
    store.merge_deliveries(
        Bank(spark, data).ledger, output, first_load_dt, last_load_dt
    )


@command
def backfill_months(
    spark: SparkSession,
    data: str,
    output: str,
    periods: str | None = None,
    rebuild: bool = False,
) -> None:
    """Backfill incomplete monthly features for all periods, or for a list such as 202410,202411."""
    bank = Bank(spark, data)
    monthly.backfill(bank.ledger, bank.alerts, output, _parse_periods(periods), rebuild)


@command
def merge_alerts(spark: SparkSession, data: str, batch: str, output: str) -> None:
    """Merge a Parquet batch of alerts into the label table, initializing it from the account master if needed."""
    labels.create_labels(Bank(spark, data).accounts, output)
    labels.merge_alerts(spark.read.parquet(batch), output)


@command
def merge_responses(spark: SparkSession, data: str, batch: str, output: str) -> None:
    """Merge a Parquet batch of model responses into the table of current verdicts."""
    verdicts.merge_responses(
        Bank(spark, data).requests, spark.read.parquet(batch), output
    )


@command
def merge_sketches(spark: SparkSession, batch: str, output: str) -> None:
    """Merge a Parquet batch of postings into the daily sketches of active accounts."""
    activity.store_daily_sketches(spark.read.parquet(batch), output)


@command
def load_ledger_files(
    spark: SparkSession, folder: str, into: str, quarantine: str
) -> None:
    """Load new CSV files under a directory into a catalog table, routing bad records to a quarantine table."""
    ledger_files.load_folder(spark, folder, into, quarantine)


@command
def infer_ledger_files(
    spark: SparkSession, folder: str, output: str | None = None, csv: bool = False
) -> None:
    """Infer the schema of each CSV file under a directory, and write or preview the result."""
    _write_or_show(
        ledger_files.infer_schemas(ledger_files.read_folder(spark, folder)), output, csv
    )


@command
def validate_ledger(spark: SparkSession, data: str, output: str) -> None:
    """Split the ledger into accepted and quarantined transactions, and count the validation errors."""
    validation.validate_ledger(Bank(spark, data).as_stored("savings_txns"), output)


@command
def validate_requests(spark: SparkSession, data: str, output: str) -> None:
    """Split the scoring requests into accepted and quarantined records."""
    validation.validate_requests(Bank(spark, data).requests, output)


@command
def publish_ledger(spark: SparkSession, data: str, output: str) -> None:
    """Write the ledger with nulls filled and the hour parsed."""
    publishing.publish_filled_ledger(
        Bank(spark, data).as_stored("savings_txns"), output
    )


@command
def score_ledger(
    spark: SparkSession,
    data: str,
    output: str,
    rules: str | None = None,
    model: str | None = None,
) -> None:
    """Score every transaction with a JSON scorecard, a saved model, or the standard scorecard by default."""
    bank = Bank(spark, data)
    scorecard.score_ledger(
        bank.ledger, bank.accounts, bank.customers, output, _load_scorer(rules, model)
    )


@command
def score_remotely(
    spark: SparkSession,
    data: str,
    url: str,
    output: str,
    tasks: int = 8,
    threads: int = 4,
    commits: int = 10,
    resend_failures: bool = False,
) -> None:
    """Send pending requests to the remote model, log every call, and write the reports."""
    service = remote.make_remote_service(
        remote.make_http_transport(url), remote.CallPolicy(tasks, threads)
    )
    remote.call_and_report(
        Bank(spark, data).requests, service, output, resend_failures, commits
    )


@command
def write_reports(spark: SparkSession, data: str, output: str) -> None:
    """Write the JSON payload and user-facing message for each request."""
    bank = Bank(spark, data)
    reports.write_reports(bank.requests, bank.responses, output)


@command
def route_failures(spark: SparkSession, data: str, output: str) -> None:
    """Write the requests to retry and the responses with no matching request."""
    bank = Bank(spark, data)
    reports.route_failures(bank.requests, bank.responses, output)


@command
def train_account_model(spark: SparkSession, data: str, output: str) -> None:
    """Cross-validate the account risk model, then train it on all accounts and save it."""
    account_model.cross_validate(
        account_model.training_table(*map(Bank(spark, data).read, EXTRACTS)), output
    )


@command
def forecast_alerts(
    spark: SparkSession, data: str, output: str, periods: str | None = None
) -> None:
    """Retrain on prior months and score unreported accounts for all periods, or for a list such as 202411,202412."""
    account_months = forecast.open_months(*map(Bank(spark, data).read, EXTRACTS))
    forecast.forecast_alerts(account_months, output, _parse_periods(periods))


@command
def train_transaction_model(spark: SparkSession, data: str, output: str) -> None:
    """Train and save the transaction risk model, and score the ledger with it."""
    record_models.train_and_score_ledger(*map(Bank(spark, data).read, EXTRACTS), output)


@command
def train_surrogate(
    spark: SparkSession, data: str, output: str, held_out_from: str
) -> None:
    """Train and save a surrogate of the remote model, using requests before the holdout date."""
    bank = Bank(spark, data)
    record_models.train_surrogate_model(
        bank.requests, bank.responses, output, held_out_from
    )


@command
def stream_ledger(
    spark: SparkSession,
    job: str,
    feed: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    max_delay: str | None = None,
) -> None:
    """Run a streaming job on a directory of ledger files: land, features, channels, velocity, sessions or alarms."""
    if job not in _LEDGER_STREAMS:
        raise SystemExit(f"--job is one of {', '.join(_LEDGER_STREAMS)}")
    source = Feed(spark, feed, schemas.LEDGER, max_delay=max_delay)
    _LEDGER_STREAMS[job](source, Target(output, checkpoint, every)).awaitTermination()


@command
def stream_watchlist(
    spark: SparkSession,
    data: str,
    feed: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream ledger files and append a watchlist hit for each transaction involving a reported account."""
    source = Feed(spark, feed, schemas.LEDGER)
    target = Target(output, checkpoint, every)
    ledger_streams.raise_watchlist_hits(
        source, Bank(spark, data).alerts, target
    ).awaitTermination()


@command
def stream_scoring(
    spark: SparkSession,
    data: str,
    feed: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    rules: str | None = None,
    model: str | None = None,
) -> None:
    """Stream request files and append a verdict for each request."""
    source = Feed(spark, feed, schemas.REQUESTS)
    target = Target(output, checkpoint, every)
    request_streams.score_requests(
        source, Bank(spark, data).accounts, target, _load_scorer(rules, model)
    ).awaitTermination()


@command
def stream_matching(
    spark: SparkSession,
    requests: str,
    responses: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    max_delay: str | None = None,
) -> None:
    """Join the request and response streams, and flag requests with no response within one minute."""
    request_source = Feed(spark, requests, schemas.REQUESTS, max_delay=max_delay)
    response_source = Feed(spark, responses, schemas.RESPONSES, max_delay=max_delay)
    request_streams.match_responses(
        request_source, response_source, Target(output, checkpoint, every)
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Account-risk features, scoring and monitoring on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe the queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.annotation == "bool":
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = int if parameter.annotation == "int" else str
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=parameter.default,
                    required=parameter.default is parameter.empty,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        for query_name, func in discover_queries().items():
            print(
                f"{query_name:32} {inspect.getdoc(func).splitlines()[0].replace('``', '')}"
            )
        return
    try:
        COMMANDS[name](
            build_session(options.get("job_name") or f"riskloom {name}"), **options
        )
    except (
        schemas.SchemaError,
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"riskloom {name}: {error}") from error
