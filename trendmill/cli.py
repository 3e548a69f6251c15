"""Land, rank and publish a feed of trending videos."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendmill.maintenance.monthly_feed import MonthlyFeed
from trendmill.maintenance.monthly_rankings import MonthlyRankings
from trendmill.maintenance.observations import StoredObservations
from trendmill.maintenance.snapshot import StoredChannelTotals, StoredSnapshot
from trendmill.operators.lookup import DuplicateCategoryError, prepare_lookup
from trendmill.operators.readings import parse_readings
from trendmill.plans.registry import all_jobs
from trendmill.reports.job import run_insights
from trendmill.reports.store import ReportStore
from trendmill.schemas import FEED_TOPIC, FEED_UPDATE_SCHEMA, LOOKUP_TOPIC
from trendmill.session import get_session, tuned_settings, with_defaults
from trendmill.sources.drop_folder import FILE_PATTERNS, DropFolder
from trendmill.sources.kafka import stream_topics
from trendmill.sources.tables import FORMATS, read_feed, read_lookup, stream_table
from trendmill.streaming import ingest, live
from trendmill.streaming.drain import DropFolderIngestor
from trendmill.streaming.flow import run_flow, run_topic_flow
from trendmill.streaming.job import StreamJob
from trendmill.streaming.topics import IngestMonitor, TopicLanding

_FILE_JOBS = {
    "feed": (ingest.FeedIngest, FILE_PATTERNS[FEED_TOPIC]),
    "lookup": (ingest.LookupIngest, FILE_PATTERNS[LOOKUP_TOPIC]),
    "topics": (ingest.TopicProducer, "*.csv"),
    "ledger": (ingest.FileLedger, "*"),
}
_LIVE_JOBS = {
    "snapshot": live.LiveSnapshot,
    "channel-totals": live.LiveChannelTotals,
    "category-windows": live.CategoryWindows,
    "alerts": live.EngagementAlerts,
}
_LIVE_JOBS_WITH_LOOKUP = {
    "clean-feed": live.CleanFeed,
    "category-leaders": live.CategoryLeaders,
}
_UPDATED_TABLES = {
    "snapshot": StoredSnapshot,
    "channel-totals": StoredChannelTotals,
    "observations": StoredObservations,
    "monthly-feed": MonthlyFeed,
    "monthly-rankings": MonthlyRankings,
}
_LAKE_FORMATS = ("parquet", "avro", "orc")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, args: argparse.Namespace
) -> None:
    job.start(stream_df, args.every).awaitTermination()


def _read_topic_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return stream_topics(spark, args.kafka)
    if args.producer:
        return ingest.TopicProducer(spark, args.producer).subscribe(
            args.files_per_batch
        )
    return stream_table(spark, args.data_dir, "topic_records", args.files_per_batch)


def _make_drop_folder(
    spark: SparkSession, args: argparse.Namespace, pattern: str
) -> DropFolder:
    return DropFolder(
        spark, args.drop_folder, f"{args.out}/_drops", pattern, args.files_per_batch
    )


def _poll_folder_until_done(
    query: StreamingQuery, folder: DropFolder, args: argparse.Namespace
) -> None:
    while query.awaitTermination(args.every) is False:
        folder.poll()


def _insights(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the eight JSON reports for a feed and a lookup."""
    return run_insights(spark, args.feed, args.lookup, args.out, args.format)


def _flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the new files of a drop folder all the way to the store <out>/store."""
    run_flow(_make_drop_folder(spark, args, "*.csv").stream(), args.out)


def _topic_flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the topics' new records all the way to the store <out>/store."""
    run_topic_flow(_read_topic_stream(spark, args), args.out, args.format)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a drop folder into the landed feed, the lookup, the topic log or the file ledger."""
    job_cls, pattern = _FILE_JOBS[args.table]
    folder = _make_drop_folder(spark, args, pattern)
    _poll_folder_until_done(
        job_cls(spark, args.out).start(folder.stream(), args.every), folder, args
    )


def _drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the files of a drop folder and move them to <out>/finished or <out>/error."""
    DropFolderIngestor(spark, args.drop_folder, args.out, args.files_per_batch).run()


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topics into a lake, each record once."""
    _run_streaming_job(
        TopicLanding(spark, args.out, args.format),
        _read_topic_stream(spark, args),
        args,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a lake's small files into full ones. Nothing may land meanwhile."""
    lake = TopicLanding(spark, args.lake, args.format)
    lake.compact()
    return lake.files()


def _monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the topics' deliveries, unreadable payloads and late readings per day."""
    job = IngestMonitor(spark, args.out)
    _run_streaming_job(job, _read_topic_stream(spark, args), args)
    return job.read()


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from the feed files of a drop folder."""
    if args.table in _LIVE_JOBS:
        job = _LIVE_JOBS[args.table](spark, args.out)
    elif args.lookup:
        lookup_df = prepare_lookup(read_lookup(spark, args.lookup))
        job = _LIVE_JOBS_WITH_LOOKUP[args.table](spark, args.out, lookup_df)
    else:
        raise SystemExit(f"{args.table} needs --lookup")
    folder = _make_drop_folder(spark, args, FILE_PATTERNS[FEED_TOPIC])
    _poll_folder_until_done(
        job.start(ingest.feed_rows(folder.stream()), args.every), folder, args
    )
    return job.read()


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a stored table from the feed, or apply a batch of late deliveries to it."""
    if bool(args.updates) != bool(args.label):
        raise SystemExit("--updates and --label go together")
    table = _UPDATED_TABLES[args.table](spark, args.out)
    if args.feed:
        table.load(parse_readings(read_feed(spark, args.feed)))
    else:
        table.update(
            spark.read.schema(FEED_UPDATE_SCHEMA).parquet(args.updates), args.label
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a folder of JSON reports into the store, replacing documents by id."""
    ReportStore(spark, args.store).publish(args.reports, args.edition)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the store's views report_entries and report_documents."""
    return ReportStore(spark, args.store).sql(args.statement)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one of the ready-made jobs on a data folder."""
    result_df = all_jobs()[args.job](spark, args.data_dir)
    return result_df.write.parquet(args.out) if args.out else result_df


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendmill", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    file_options, topic_options, polling_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    file_options.add_argument("--drop-folder", required=True)
    source_group = topic_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", help="bootstrap servers")
    source_group.add_argument("--producer", help="the --out folder of 'ingest topics'")
    source_group.add_argument(
        "--data-dir", help="a data folder with topic_records.parquet"
    )
    for parent in (file_options, topic_options):
        parent.add_argument(
            "--out", required=True, help="the folder for tables and checkpoints"
        )
        parent.add_argument(
            "--files-per-batch", type=int, help="default: 1 GB for each core"
        )
    polling_options.add_argument(
        "--every", type=int, metavar="SECONDS", help="default: catch up and stop"
    )

    def add_command(
        name: str, command: Command, *required_options: str, parents=()
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    add_command("flow", _flow, parents=[file_options])
    subparser = add_command("topic-flow", _topic_flow, parents=[topic_options])
    subparser.add_argument("--format", choices=_LAKE_FORMATS, default="parquet")
    add_command(
        "ingest", _ingest, parents=[file_options, polling_options]
    ).add_argument("table", choices=_FILE_JOBS)
    subparser = add_command("land", _land, parents=[topic_options, polling_options])
    subparser.add_argument("--format", choices=_LAKE_FORMATS, default="parquet")
    subparser = add_command("compact", _compact, "--lake")
    subparser.add_argument("--format", choices=_LAKE_FORMATS, default="parquet")
    add_command("drain", _drain, parents=[file_options])
    add_command("monitor", _monitor, parents=[topic_options, polling_options])

    subparser = add_command("insights", _insights, "--feed", "--lookup", "--out")
    subparser.add_argument("--format", choices=FORMATS, default="parquet")
    add_command("publish", _publish, "--reports", "--store", "--edition")
    add_command("sql", _sql, "--store").add_argument("statement")

    subparser = add_command("live", _live, parents=[file_options, polling_options])
    subparser.add_argument("table", choices=[*_LIVE_JOBS, *_LIVE_JOBS_WITH_LOOKUP])
    subparser.add_argument("--lookup", help="the category lookup as Parquet")
    subparser = add_command("update", _update, "--out")
    subparser.add_argument("table", choices=_UPDATED_TABLES)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feed", help="the landed feed as Parquet")
    source_group.add_argument("--updates", help="late deliveries as Parquet")
    subparser.add_argument(
        "--label", help="names the batch of updates, which is applied only once"
    )

    jobs = all_jobs()
    subparser = add_command("run", _run, "--data-dir")
    subparser.add_argument("job", choices=jobs, metavar="job")
    subparser.add_argument(
        "--out", help="write the result here as Parquet instead of showing it"
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job)}" for name, job in jobs.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in the current Spark session, creating one if needed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trendmill").setLevel(logging.INFO)
    spark = get_session()
    with with_defaults(spark, tuned_settings(spark)):
        try:
            result_df = args.command(spark, args)
        except (FileExistsError, DuplicateCategoryError) as exc:
            raise SystemExit(str(exc)) from exc
        if result_df is not None:
            result_df.show(args.rows, truncate=40)
