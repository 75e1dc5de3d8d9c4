"""The command line: one subcommand for each job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.forecast import next_hour
from tickloom.forecast.forest import DEFAULT_FOREST, ForestSettings
from tickloom.functions.times import MINUTE
from tickloom.operators.history import MONITOR_HISTORY_SIZE
from tickloom.plans import adhoc, compaction, incremental, messages, rebuild
from tickloom.plans.lake import Lake
from tickloom.plans.repair import repair_landing
from tickloom.plans.update import update_lake
from tickloom.queries.catalog import QUERIES
from tickloom.schemas import RESPONSE_SCHEMA, WATCH_LIST_SCHEMA
from tickloom.session import build_session
from tickloom.sources.raw import RawFolder
from tickloom.sources.topics import FileTopic, KafkaTopic, Topic
from tickloom.streaming import landing
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.daily import DailyChange, DailyClose
from tickloom.streaming.latest_price import LatestPrices
from tickloom.streaming.monitor import LiveMonitor
from tickloom.streaming.ranges import SlidingRanges
from tickloom.streaming.running import AVAILABLE_NOW, LIVE, StreamJob, Trigger
from tickloom.streaming.sessions import FeedSessions
from tickloom.streaming.silver import LiveForecasts, LiveHourlyMeans, LiveSilver

_STREAMS = {
    "daily-change": DailyChange,
    "latest-prices": LatestPrices,
    "silver": LiveSilver,
    "hourly-means": LiveHourlyMeans,
    "sliding-ranges": SlidingRanges,
    "feed-sessions": FeedSessions,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored market responses as snapshots."""
    messages.publish_responses(
        spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses), _get_topic(args)
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Publish bronze again as the snapshots it came from."""
    messages.republish_bronze(_read_bronze_since(spark, args), _get_topic(args))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Set the topic's faulty messages aside."""
    messages.quarantine(_get_topic(args).read(spark), _get_lake(spark, args).quarantine)


def land(spark: SparkSession, args: Namespace) -> None:
    """Land the topic's ticks in the raw folder."""
    lake = _get_lake(spark, args)
    checkpoint = args.checkpoint or lake.checkpoint("landing")
    landing.run_landing(
        _get_topic(args),
        _get_raw_folder(spark, args),
        checkpoint,
        _get_trigger(args),
        args.progress,
    )


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore to the raw folder the retained ticks that it has lost."""
    return repair_landing(_get_topic(args).read(spark), _get_raw_folder(spark, args))


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze from the raw folder, or add only its new files."""
    table = _get_lake(spark, args).bronze
    raw = _get_raw_folder(spark, args)
    if args.new_files:
        incremental.load_new_files(raw, table)
    else:
        rebuild.rebuild_bronze(raw.rows(), table)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from bronze or, with --since, merge into it."""
    job = incremental.merge_into_silver if args.since else rebuild.rebuild_silver
    job(_read_bronze_since(spark, args), _get_lake(spark, args).silver)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold from silver or, with --since, append the ticks that silver is about to gain."""
    lake = _get_lake(spark, args)
    if args.since:
        incremental.append_to_gold(
            _read_bronze_since(spark, args), lake.silver.read(), lake.gold
        )
    else:
        rebuild.rebuild_gold(lake.silver.read(), lake.gold)


def means(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly means from silver or, with --since, refresh them for the ticks it is about to gain."""
    lake = _get_lake(spark, args)
    if args.since:
        incremental.refresh_hourly_means(
            _read_bronze_since(spark, args), lake.silver.read(), lake.hourly_means
        )
    else:
        incremental.rebuild_hourly_means(lake.silver.read(), lake.hourly_means)


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast an asset's next hour from gold."""
    return next_hour.forecast(
        _get_lake(spark, args).gold.read(),
        args.asset,
        _get_forest_settings(args),
        args.exact_shift,
    )


def run_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild bronze, silver and gold, then forecast."""
    return rebuild.rebuild_and_forecast(
        _get_lake(spark, args),
        args.asset,
        _get_raw_folder(spark, args).rows(),
        _get_forest_settings(args),
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Bring bronze, silver, gold and the hourly means up to date with the new raw files."""
    update_lake(_get_lake(spark, args), _get_raw_folder(spark, args))


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild bronze, silver and gold, and account for every raw line."""
    return rebuild.rebuild_with_audit(
        _get_lake(spark, args), _get_raw_folder(spark, args).lines()
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the raw files into a few for each ingestion day."""
    return compaction.compact(
        _get_raw_folder(spark, args).lines(),
        _get_lake(spark, args).path("compacted"),
        args.rows_per_file,
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the views bronze, silver and gold."""
    lake = _get_lake(spark, args)
    layers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    return adhoc.run_sql(
        spark,
        args.text,
        **{name: table.read() for name, table in layers.items() if table.exists()},
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep the live monitor's cards and charts current."""
    watch_list = spark.read.schema(WATCH_LIST_SCHEMA).parquet(args.watch_list)
    _run_streaming_job(
        LiveMonitor(_get_lake(spark, args), watch_list, args.history), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the live tables current."""
    _run_streaming_job(_STREAMS[args.table](_get_lake(spark, args)), args)


def close_days(spark: SparkSession, args: Namespace) -> None:
    """Append each asset's day once it has closed, and set late ticks aside."""
    _run_streaming_job(
        DailyClose(_get_lake(spark, args), disorder=args.disorder_minutes * MINUTE),
        args,
    )


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert whenever a price has moved far enough since its last one."""
    _run_streaming_job(PriceAlerts(_get_lake(spark, args), args.threshold), args)


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit an asset's model on gold and store it in the lake."""
    lake = _get_lake(spark, args)
    if not next_hour.fit_and_save_model(
        lake.gold.read(), args.asset, lake.model_path, _get_forest_settings(args)
    ):
        raise SystemExit(f"{args.asset} has too little history for a model")


def stream_forecast(spark: SparkSession, args: Namespace) -> None:
    """Apply the stored model to every hour of the topic."""
    _run_streaming_job(LiveForecasts(_get_lake(spark, args), args.asset), args)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on an archive of tables."""
    return QUERIES[args.name](spark, args.archive)


def build_parser() -> ArgumentParser:
    lake, raw, since, topic, trigger, asset, forest, output = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    lake.add_argument(
        "--lake", required=True, help="root folder of all tables and checkpoints"
    )
    lake.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "delta"],
        help="format of the tables",
    )
    raw.add_argument("--raw", help="raw folder (default: the lake's own)")
    raw.add_argument(
        "--pattern",
        help="read the raw files that match, such as '*.json', and not the committed ones",
    )
    since.add_argument(
        "--since",
        type=_instant,
        help="use only the bronze rows loaded at or after this ISO time",
    )
    topic.add_argument(
        "--topic",
        required=True,
        help="a folder of messages or, with --kafka, a topic name",
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    topic.add_argument(
        "--topic-format", default="parquet", help="format of a folder of messages"
    )
    topic.add_argument(
        "--topic-option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    trigger.add_argument(
        "--every",
        default=LIVE.interval,
        help="time between micro-batches (default: %(default)s)",
    )
    trigger.add_argument(
        "--drain", action="store_true", help="work off what the topic holds, then stop"
    )
    asset.add_argument("--asset", required=True, help="the asset's display name")
    for setting in ("trees", "depth", "seed"):
        forest.add_argument(
            f"--{setting}", type=int, default=getattr(DEFAULT_FOREST, setting)
        )
    output.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        help="number of rows to show (default: %(default)s)",
    )

    parser = ArgumentParser(
        prog="tickloom",
        description="Land, refine, monitor and forecast market price ticks.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=options, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    command(publish, topic).add_argument(
        "responses", help="Parquet table of market responses"
    )
    command(republish, lake, since, topic)
    command(quarantine, lake, topic)
    landing_options = command(land, lake, raw, topic, trigger)
    landing_options.add_argument(
        "--checkpoint", help="checkpoint folder (default: in the lake)"
    )
    landing_options.add_argument(
        "--progress", help="folder in which to keep a record of every batch"
    )
    command(repair, lake, raw, topic, output)
    command(bronze, lake, raw).add_argument(
        "--new-files", action="store_true", help="append instead of rebuilding"
    )
    command(silver, lake, since)
    command(gold, lake, since)
    command(means, lake, since)
    command(forecast, lake, asset, forest, output).add_argument(
        "--exact-shift",
        action="store_true",
        help="use the true third lag instead of repeating the second",
    )
    command(run_batch, lake, raw, asset, forest, output)
    command(update, lake, raw)
    command(audit, lake, raw, output)
    command(compact, lake, raw, output).add_argument(
        "--rows-per-file", type=int, default=compaction.ROWS_PER_FILE
    )
    command(sql, lake, output).add_argument("text", help="a Spark SQL query")
    monitor_options = command(monitor, lake, topic, trigger)
    monitor_options.add_argument(
        "--watch-list", required=True, help="Parquet table of id, slot and color"
    )
    monitor_options.add_argument(
        "--history",
        type=int,
        default=MONITOR_HISTORY_SIZE,
        help="number of ticks to keep",
    )
    command(stream, lake, topic, trigger).add_argument("table", choices=_STREAMS)
    command(close_days, lake, topic, trigger).add_argument(
        "--disorder-minutes",
        type=int,
        required=True,
        help="how far a message's timestamp may lag those before it",
    )
    command(alerts, lake, topic, trigger).add_argument(
        "--threshold",
        type=float,
        default=PriceAlerts.threshold,
        help="share of the last alert's price (default: 0.02)",
    )
    command(fit, lake, asset, forest)
    command(stream_forecast, lake, asset, topic, trigger)
    query_options = command(query, output)
    query_options.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_options.add_argument("archive", help="folder of the archive's tables")
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Runs a parsed command, and shows or stores its result if it has one."""
    result = args.job(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.format)


def _get_raw_folder(spark: SparkSession, args: Namespace) -> RawFolder:
    return RawFolder(spark, args.raw or _get_lake(spark, args).raw.path, args.pattern)


def _read_bronze_since(spark: SparkSession, args: Namespace) -> DataFrame:
    rows = _get_lake(spark, args).bronze.read()
    return rows.filter(col("processed_to_bronze") >= args.since) if args.since else rows


def _get_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.topic_option))
    return FileTopic(args.topic, args.topic_format, dict(args.topic_option))


def _get_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.drain else Trigger(args.every)


def _get_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(trees=args.trees, depth=args.depth, seed=args.seed)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.run(_get_topic(args).stream(job.lake.spark), _get_trigger(args))


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
