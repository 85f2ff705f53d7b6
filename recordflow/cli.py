"""Run film record jobs. A failed job prints the error and exits with status 1.

All jobs in a deployment share a --root directory, where they read each other's outputs. Use
--table, --snapshot, --topics, --indexes or --metrics to point to another directory or a service.
"""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from recordflow.catalog import discover_queries
from recordflow.indexes.upkeep import (
    RETENTION,
    compact_indexes,
    expire_documents,
    get_index_sizes,
    open_removed_documents_table,
    revalidate_indexes,
)
from recordflow.messages.quarantine import replay_repairable, sample_rejected_records
from recordflow.operators.gate import QualityGateError
from recordflow.operators.rules import LAST_YEAR, batch_rules, stream_rules
from recordflow.plans.batch import (
    BatchOutputs,
    reset_failed_dates,
    run_batch,
    run_charts,
    run_dates,
)
from recordflow.plans.ingest import (
    IngestError,
    IngestOutputs,
    json_snapshot,
    run_ingest,
)
from recordflow.schemas import MESSAGE, PAGE, RECORD_FIELDS, SNAPSHOT
from recordflow.session import new_session
from recordflow.sources import locations
from recordflow.sources.document_index import BATCH_INDEX, STREAM_INDEX
from recordflow.sources.folder_table import superseded_paths
from recordflow.sources.folders import Folder
from recordflow.sources.tables import stream_files
from recordflow.sources.topics import DEFAULT_TOPIC
from recordflow.streaming.activity import PublishSessions, ValidityTrend
from recordflow.streaming.catch_up import (
    ingest_with_daily_batches,
    stream_with_daily_batches,
)
from recordflow.streaming.chart_refresh import ChartOutputs, start_chart_refresh
from recordflow.streaming.film_state import FilmState, TopRatedChart
from recordflow.streaming.stream_job import StreamOutputs, start_stream_job

Command = Callable[[SparkSession, Namespace], None]

# Configurable locations and their default subdirectories under the root.
_DEFAULT_LOCATIONS = {
    "table": "movies",
    "snapshot": "snapshot",
    "topics": "topics",
    "indexes": "indexes",
    "metrics": "metrics",
}

_LIVE_VIEWS = {
    "film-state": FilmState,
    "top-rated": TopRatedChart,
    "validity-trend": ValidityTrend,
    "publish-sessions": PublishSessions,
}

_OPTIONS = {
    "--root": {"required": True, "help": "the deployment's folder"},
    "--table": {"help": "the record table: a folder, or JDBC-URL[#TABLE[?SETTINGS]]"},
    "--snapshot": {"help": "the folder of the JSON snapshot"},
    "--topics": {"help": "a folder of topics, or kafka://HOST:PORT"},
    "--topic": {
        "default": DEFAULT_TOPIC,
        "help": "the topic's name (default: %(default)s)",
    },
    "--indexes": {"help": "a folder of indexes, or es://HOST:PORT"},
    "--metrics": {"help": "a folder, or the URL of a push gateway"},
    "--pages": {"required": True, "help": "Parquet files of fetched pages"},
    "--snapshots": {
        "required": True,
        "help": "Parquet files of records with a snapshot_date",
    },
    "--messages": {
        "help": "Parquet files of captured messages, to read in place of the topic"
    },
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--interval": {"help": "such as '30 seconds'; without it, catch up and stop"},
    "--run-id": {
        "default": "",
        "help": "give a retry the same id and it adds nothing twice",
    },
    "--strict": {"action": "store_true", "help": "deliver nothing if any page fails"},
    "--keep-on-outage": {
        "action": "store_true",
        "help": "deliver nothing if no page is good",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "the last day to close (default: yesterday)",
    },
    "--last-year": {
        "type": int,
        "default": LAST_YEAR,
        "help": "the latest possible release year",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "default: all unfinished",
    },
    "--retry-held-back": {
        "action": "store_true",
        "help": "judge held-back dates again",
    },
    "--keep-days": {
        "type": float,
        "default": RETENTION.days,
        "help": "default: %(default)s",
    },
    "view": {"choices": list(_LIVE_VIEWS)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see `queries`",
    },
    "--tables": {"required": True, "help": "the folder of input tables"},
    "--output": {
        "help": "a new folder for the whole result; without it, show the first rows"
    },
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest fetched pages into the JSON snapshot, record table and topic."""
    outputs = replace(
        IngestOutputs.in_folder(spark, args.root), **_open_ingest_outputs(spark, args)
    )
    pages = spark.read.schema(PAGE).parquet(args.pages)
    result = run_ingest(pages, outputs, args.run_id, args.strict, args.keep_on_outage)
    print(
        f"{result.records} records from {result.good_pages} pages; {result.failed_pages} failed."
    )


def ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest pages as they arrive, updating the record table, JSON snapshot and topic."""
    outputs = replace(
        ChartOutputs.in_folder(spark, args.root), **_open_ingest_outputs(spark, args)
    )
    pages = stream_files(spark, args.pages, PAGE)
    start_chart_refresh(
        pages, outputs, args.checkpoint, args.interval
    ).awaitTermination()


def catch_up_pages(spark: SparkSession, args: Namespace) -> None:
    """Ingest a backlog of pages and run the batch job for each chart and completed day."""
    outputs = replace(
        ChartOutputs.in_folder(spark, args.root), **_open_ingest_outputs(spark, args)
    )
    pages = stream_files(spark, args.pages, PAGE)
    batch_outputs = _open_batch_outputs(spark, args)
    end_date = args.through or datetime.now(UTC).date() - timedelta(days=1)
    rules = batch_rules(args.last_year)
    ingest_with_daily_batches(
        pages, outputs, batch_outputs, args.checkpoint, end_date, rules
    )
    chart_counts = (
        batch_outputs.verdicts.read().groupBy("snapshot_date", "passed").count()
    )
    _show(chart_counts.orderBy(desc("snapshot_date"), "passed"))


def batch(spark: SparkSession, args: Namespace) -> None:
    """Index the record table if it passes the quality gate, and fail if it doesn't."""
    records = locations.read_records(spark, args.table)
    rules = batch_rules(args.last_year)
    result = run_batch(records, _open_batch_outputs(spark, args), rules, args.run_id)
    print(f"{result.message} {result.docs_indexed} documents were indexed.")


def batch_charts(spark: SparkSession, args: Namespace) -> None:
    """Run the batch job per chart from ingest-stream, skipping charts that fail validation."""
    records = (
        ChartOutputs.in_folder(spark, args.root).records().select("url", *RECORD_FIELDS)
    )
    outputs = _open_batch_outputs(spark, args)
    gate_results = run_charts(
        records, outputs, batch_rules(args.last_year), args.run_id
    )
    _show(gate_results.groupBy("passed").count().toDF("passed", "charts"))


def batch_dates(spark: SparkSession, args: Namespace) -> None:
    """Run the batch job for each pending snapshot date, skipping dates that fail validation."""
    outputs = _open_batch_outputs(spark, args)
    if args.retry_held_back:
        reset_failed_dates(outputs, args.dates)
    snapshots = spark.read.schema(SNAPSHOT).parquet(args.snapshots)
    run_dates(snapshots, outputs, args.dates, batch_rules(args.last_year))
    _show_batch_results(outputs)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic: index valid records, quarantine invalid ones and count both."""
    outputs = _open_stream_outputs(spark, args)
    messages = _messages(spark, args)
    rules = stream_rules(args.last_year)
    start_stream_job(
        messages, outputs, args.checkpoint, args.interval, rules
    ).awaitTermination()


def catch_up_messages(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming job alongside daily batches and report each day's index sizes."""
    # Fail before any writes if the indexes don't support per-day counts.
    locations.open_catalog(spark, args.indexes)
    sources = _messages(spark, args), spark.read.schema(SNAPSHOT).parquet(
        args.snapshots
    )
    outputs = _open_stream_outputs(spark, args), _open_batch_outputs(spark, args)
    stream_with_daily_batches(
        *sources, *outputs, args.checkpoint, args.dates, args.last_year
    )
    _show_batch_results(outputs[1])


def live(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view of the topic under the root directory."""
    view = _LIVE_VIEWS[args.view](
        _messages(spark, args), f"{args.root}/live/{args.view}"
    )
    view.start(args.interval).awaitTermination()
    _show(view.read())


def rejected(spark: SparkSession, args: Namespace) -> None:
    """Show a sample of 20 messages quarantined by the streaming job, with the total count."""
    _show(
        sample_rejected_records(
            StreamOutputs.in_folder(spark, args.root).quarantine.read()
        )
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Index quarantined messages that pass validation after numeric type conversion."""
    outputs = _open_stream_outputs(spark, args)
    replay_repairable(outputs.quarantine, outputs.index, stream_rules(args.last_year))
    print(f"{outputs.quarantine.read().count()} messages stay in the quarantine.")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents in a directory of indexes."""
    catalog = locations.open_catalog(spark, args.indexes)
    compact_indexes(catalog)
    _show(get_index_sizes(catalog))


def revalidate(spark: SparkSession, args: Namespace) -> None:
    """Revalidate a directory of indexes against the current rules and correct decade values."""
    quarantine = open_removed_documents_table(
        spark, f"{args.root}/quarantine/documents"
    )
    catalog = locations.open_catalog(spark, args.indexes)
    findings = revalidate_indexes(catalog, quarantine, args.last_year)
    _show(findings.groupBy("index_name", "action").count())


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move expired documents from a directory of indexes to an archive."""
    catalog = locations.open_catalog(spark, args.indexes)
    archive = open_removed_documents_table(spark, f"{args.root}/archive")
    expire_documents(catalog, archive, timedelta(days=args.keep_days))
    _show(get_index_sizes(catalog))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List paths under the root that are no longer used by any table, without deleting them."""
    for path in superseded_paths(Folder(spark, args.root)):
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


_COMMANDS: dict[Command, str] = {
    ingest: "--root --pages --table --snapshot --topics --topic --metrics --run-id --strict "
    "--keep-on-outage",
    ingest_stream: "--root --pages --checkpoint --interval --table --snapshot --topics --topic "
    "--metrics",
    catch_up_pages: "--root --pages --checkpoint --through --table --snapshot --topics --topic "
    "--indexes --metrics --last-year",
    batch: "--root --table --indexes --metrics --run-id --last-year",
    batch_charts: "--root --indexes --metrics --run-id --last-year",
    batch_dates: "--root --snapshots --dates --retry-held-back --indexes --metrics --last-year",
    stream: "--root --checkpoint --interval --topics --topic --messages --indexes --metrics "
    "--last-year",
    catch_up_messages: "--root --checkpoint --topics --topic --messages --snapshots --dates "
    "--indexes --metrics --last-year",
    live: "view --root --interval --topics --topic --messages",
    rejected: "--root",
    replay: "--root --indexes --last-year",
    compact: "--root --indexes",
    revalidate: "--root --indexes --last-year",
    expire: "--root --indexes --keep-days",
    superseded: "--root",
    query: "name --tables --output",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    if args.command == "queries":
        for name, function in discover_queries().items():
            print(f"{name:32} {function.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or new_session(f"recordflow {args.command}")
    try:
        args.run(spark, args)
    except (IngestError, QualityGateError, locations.LocationError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser("recordflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")

    args = parser.parse_args(argv)
    if "root" in args:
        for arg_name, subdir in _DEFAULT_LOCATIONS.items():
            setattr(
                args, arg_name, getattr(args, arg_name, None) or f"{args.root}/{subdir}"
            )
    return args


def _open_ingest_outputs(spark: SparkSession, args: Namespace) -> dict:
    return {
        "table": locations.open_table(spark, args.table),
        "snapshot": json_snapshot(spark, args.snapshot),
        "topic": locations.open_topic(spark, args.topics, args.topic),
        "metrics": locations.open_metrics(spark, args.metrics),
    }


def _open_stream_outputs(spark: SparkSession, args: Namespace) -> StreamOutputs:
    return replace(
        StreamOutputs.in_folder(spark, args.root),
        index=locations.open_index(spark, args.indexes, STREAM_INDEX),
        metrics=locations.open_metrics(spark, args.metrics),
    )


def _open_batch_outputs(spark: SparkSession, args: Namespace) -> BatchOutputs:
    return replace(
        BatchOutputs.in_folder(spark, args.root),
        index=locations.open_index(spark, args.indexes, BATCH_INDEX),
        stream_index=locations.open_index(spark, args.indexes, STREAM_INDEX),
        metrics=locations.open_metrics(spark, args.metrics),
    )


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.messages:
        return stream_files(spark, args.messages, MESSAGE)
    return locations.open_topic(spark, args.topics, args.topic).stream()


def _show_batch_results(outputs: BatchOutputs) -> None:
    gate_results = (
        outputs.verdicts.read().select("snapshot_date", "rows_read", "message").dropna()
    )
    _show(gate_results.orderBy(desc("snapshot_date")))


def _show(df: DataFrame) -> None:
    df.show(truncate=False)
