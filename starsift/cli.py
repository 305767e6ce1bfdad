"""Command-line interface with one subcommand per job.

Tables are Parquet files or folders. A topic is a folder or kafka://SERVERS/NAME?partitions=N.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import training
from starsift.jobs.backlog import BACKLOG_BATCH_BYTES, BacklogProcessor
from starsift.jobs.harvest import HarvestJob
from starsift.jobs.ingest import STAGES, IngestPipeline
from starsift.jobs.pair_training import PairTrainer
from starsift.ml.encoders import TEXT_ENCODER, VECTOR_MAP
from starsift.ml.store import ModelStore
from starsift.operators import reviews, scraping
from starsift.operators.pairs import CHUNK_SIZE
from starsift.schemas import MESSAGE, PAIR_MESSAGE, TABLES
from starsift.session import get_session
from starsift.sources.folders import SnapshotTable
from starsift.sources.lake import Lake
from starsift.sources.search_index import http_index
from starsift.sources.text_files import read_lines
from starsift.sources.topics import BATCH_BYTES, KafkaTopic, Topic, open_topic
from starsift.streaming import views
from starsift.streaming.gateway import Gateway
from starsift.streaming.replays import drop_replays
from starsift.streaming.runner import await_all
from starsift.streaming.speed_layer import start_review_streams, show_rows

Command = Callable[[SparkSession, argparse.Namespace], None]

_VIEWS = {
    "latest-reviews": views.LatestReviews,
    "class-counts": views.DailyClassCounts,
    "negative-bursts": views.NegativeBursts,
    "idf": views.RunningIdf,
}

_STREAMING_OPTIONS = ("--interval", "--batch-bytes")

_OPTIONS = {
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "input of one stream batch",
    },
    "--chunk-size": {
        "type": int,
        "default": CHUNK_SIZE,
        "help": "messages per training chunk",
    },
    "--day": {"help": "arrival day as yyyy-MM-dd; today in UTC by default"},
    "--days": {"nargs": "+", "help": "arrival days as yyyy-MM-dd; all by default"},
    "--from-text": {
        "action": "store_true",
        "help": "learn from words, without base vectors",
    },
    "--interval": {
        "help": "keep running with this trigger interval, such as '10 seconds'"
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "keep the topics in Kafka instead of in folders",
    },
    "--monitor": {"action": "store_true", "help": "print parsed rows before cleaning"},
    "--output": {"help": "write the result here instead of printing its first rows"},
    "--overwrite": {"action": "store_true", "help": "supersede the day's saved models"},
    "--partitions": {
        "type": int,
        "default": 1,
        "help": "most partitions of a Kafka topic",
    },
    "--payload-bytes": {
        "type": int,
        "default": BACKLOG_BATCH_BYTES,
        "help": "limit of a batch",
    },
    "--search": {
        "metavar": "URL",
        "help": "index through this server's bulk API, not in folders",
    },
    "--stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "view": {"choices": _VIEWS},
}

_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, arguments in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args)


def register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS.append((command, arguments))
        return command

    return register


@register_command("roots_file", "category_pages", "harvest_root")
def discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every category reachable from the root URLs in a text file."""
    roots = (
        read_lines(spark, args.roots_file)
        .filter("line != ''")
        .selectExpr("line AS root_url")
    )
    pages = _table(spark, args, "category_pages")
    HarvestJob(spark, args.harvest_root).discover_categories(roots, pages)


@register_command("urls_file", "listing_responses", "harvest_root")
def product_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a list of product paths for each category URL in a text file."""
    lines = read_lines(spark, args.urls_file)
    responses = _table(spark, args, "listing_responses")
    HarvestJob(spark, args.harvest_root).write_product_lists(lines, responses)


@register_command("lists_folder", "harvest_root")
def import_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a folder of <category>.txt product lists written by another harvester."""
    lines = read_lines(spark, args.lists_folder)
    HarvestJob(spark, args.harvest_root).product_lists.replace(lines, ["line_no"])


@register_command("review_responses", "harvest_root")
def review_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON-lines review dump for each product list and record the pending requests."""
    job = HarvestJob(spark, args.harvest_root)
    lines = job.product_lists.read()
    responses = _table(spark, args, "review_responses")
    job.write_review_dumps(lines, responses)
    job.write_pending_requests(lines, responses)


@register_command(
    "urls_file", "listing_responses", "review_responses", "harvest_root", "lake"
)
def harvest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Harvest products and reviews, then load the cleaned reviews into the lake."""
    counts = HarvestJob(spark, args.harvest_root).load_lake(
        read_lines(spark, args.urls_file),
        _table(spark, args, "listing_responses"),
        _table(spark, args, "review_responses"),
        Lake(spark, args.lake),
    )
    counts.show()


@register_command("product_pages", "output")
def scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the comments from stored product pages."""
    comments = scraping.filter_by_min_words(
        scraping.extract_html_reviews(_table(spark, args, "product_pages"))
    )
    SnapshotTable(spark, args.output).replace(comments)


@register_command(
    "folder",
    "root",
    *_STREAMING_OPTIONS,
    "--stages",
    "--monitor",
    "--kafka",
    "--partitions",
    "--search",
)
def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest JSON-lines files into the lake and the raw and processed indexes."""
    make_kafka_topic = partial(
        KafkaTopic,
        spark,
        args.kafka,
        partitions=args.partitions,
        batch_bytes=args.batch_bytes,
    )
    pipeline = IngestPipeline(
        spark,
        args.root,
        make_topic=make_kafka_topic if args.kafka else None,
        make_index=partial(http_index, args.search) if args.search else None,
        monitor=show_rows if args.monitor else None,
        batch_bytes=args.batch_bytes,
    )
    pipeline.run(args.folder, args.stages, args.interval)


@register_command("folder", "topic", "root", *_STREAMING_OPTIONS)
def gateway(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate JSON-lines files and publish the accepted lines to a topic."""
    job = Gateway(spark, args.root)
    topic = open_topic(spark, args.topic)
    job.start(args.folder, topic, args.interval, args.batch_bytes).awaitTermination()


@register_command("topic", "committed_topic", "root", "--payload-bytes", "--search")
def drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index and forward a topic's backlog in offset order, in size-limited batches."""
    index = http_index(args.search, "raw") if args.search else None
    processor = BacklogProcessor(
        spark, args.root, index, open_topic(spark, args.committed_topic)
    )
    processor.drain(open_topic(spark, args.topic), args.payload_bytes)


@register_command(
    "topic", "lake", "processed_topic", "checkpoints", *_STREAMING_OPTIONS
)
def speed_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a topic's cleaned reviews and publish their tokens."""
    source = _source(spark, args)
    processed = open_topic(spark, args.processed_topic)
    lake = Lake(spark, args.lake)
    await_all(
        start_review_streams(source, lake, processed, args.checkpoints, args.interval)
    )


@register_command("topic", "output_topic", "checkpoint", *_STREAMING_OPTIONS)
def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate a topic's messages by payload and forward them to the output topic."""
    source = _source(spark, args)
    output = open_topic(spark, args.output_topic)
    drop_replays(source, output, args.checkpoint, args.interval).awaitTermination()


@register_command("view", "topic", "root", *_STREAMING_OPTIONS)
def update_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a materialized view of a topic."""
    view = _VIEWS[args.view](spark, args.root)
    view.start(_source(spark, args), args.interval).awaitTermination()
    view.read().show()


@register_command("topic", "lake")
def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a topic's messages and insert those not already in the lake."""
    clean_df = reviews.clean_messages(open_topic(spark, args.topic).read())
    Lake(spark, args.lake).add_missing(reviews.flatten_reviews(clean_df))


@register_command("lake", "--days")
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the lake's small files into fewer, larger files."""
    print("compacted:", *Lake(spark, args.lake).compact(args.days))


@register_command("lake", "model_root", "--day", "--overwrite")
def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, evaluate and save the three classifiers on one day of lake data."""
    training.run_daily_training(
        spark, args.lake, _resolve_day(args), args.model_root, args.overwrite
    ).show()


@register_command("model_root", "--day")
def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select the model to serve based on one day's saved tuning results."""
    store = ModelStore(spark, args.model_root)
    store.promote(_resolve_day(args))
    print("promoted:", *store.promotion())


@register_command("model_root", "topic", "root", *_STREAMING_OPTIONS)
def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a topic with the promoted model."""
    model = ModelStore(spark, args.model_root).load_promoted()
    training.serve(spark, model, _source(spark, args), args.root, args.interval)


@register_command("lake", "model_root")
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a logistic regression model for each day in the lake that does not have one."""
    training.backfill(spark, args.lake, args.model_root).orderBy("arrival_day").show()


@register_command("lake", "topic", "root", *_STREAMING_OPTIONS)
def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a topic with a model trained on the lake."""
    lake_df = Lake(spark, args.lake).read()
    source = _source(spark, args)
    training.score_stream(lake_df, source, args.root, args.interval)


@register_command("topic", "root", *_STREAMING_OPTIONS, "--chunk-size", "--from-text")
def train_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally train the pair encoder on a topic of film reviews."""
    encoder = TEXT_ENCODER if args.from_text else VECTOR_MAP
    trainer = PairTrainer(spark, args.root, args.chunk_size, encoder)
    trainer.start(_source(spark, args, PAIR_MESSAGE), args.interval).awaitTermination()
    trainer.report().orderBy("chunk_id").show()


@register_command("name", "data_dir", "--output")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query from starsift.plans (e.g. text.product_keywords) on a folder of tables."""
    module, _, function = args.name.partition(".")
    result = getattr(import_module(f"starsift.plans.{module}"), function)(
        spark, args.data_dir
    )
    if args.output:
        SnapshotTable(spark, args.output).replace(result)
    else:
        result.show()


def _resolve_day(args: argparse.Namespace) -> str:
    return args.day or f"{datetime.now(UTC):%Y-%m-%d}"


def _source(
    spark: SparkSession, args: argparse.Namespace, schema: str = MESSAGE
) -> Topic:
    return open_topic(spark, args.topic, schema, args.batch_bytes)


def _table(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(getattr(args, name))
