"""Sentiment, entities and emotions of video comments.

A TOPIC is a folder or kafka://host:port/name. A TARGET is a folder or the http(s) URL of a search
index. A LOADER is module:function, a function without arguments that returns a model.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs import collector, dashboard, model_answers, store, tables
from crowdtone.jobs.end_to_end import run_end_to_end, start_end_to_end
from crowdtone.learning import text_models
from crowdtone.plans.audience import search_comments
from crowdtone.plans.catalog import QUERIES
from crowdtone.schemas import INPUT_TABLES
from crowdtone.scoring import Backend
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.scoring.models import ModelBackend
from crowdtone.session import build_session
from crowdtone.sinks.search_index import SearchIndexTarget
from crowdtone.sinks.targets import FolderTarget, Target
from crowdtone.sources import landed
from crowdtone.sources.dataset import Dataset
from crowdtone.sources.topics import MAX_BATCH_RECORDS, FolderTopic, KafkaTopic, Topic
from crowdtone.storage.tables import AppendTable, Snapshot
from crowdtone.streaming import ingest
from crowdtone.streaming.enrichment import start_enrichment
from crowdtone.streaming.live_reports import HourlySentiment
from crowdtone.streaming.runner import Progress, await_any_and_stop_others

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is None:
        parser.print_help()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crowdtone").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(args.master), args)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline on video URLs and landed pages, once or continuously."""
    pipeline_args = _urls(spark, args), args.pages, _backend(spark, args), args.folder
    if args.every:
        await_any_and_stop_others(
            start_end_to_end(*pipeline_args, args.every, args.format)
        )
    else:
        _output_result(run_end_to_end(*pipeline_args, args.format), args)


def collect(spark: SparkSession, args: Arguments) -> None:
    """Publish new comments from the landed pages of the given videos."""
    topic = _topic(spark, args.topic)
    urls = _urls(spark, args)
    print(collector.collect_comments(urls, args.pages, args.folder, topic, args.format))


def follow(spark: SparkSession, args: Arguments) -> None:
    """Stream new comments to the topic as pages land, optionally filtered by video."""
    pages = landed.read_thread_pages(
        spark, args.pages, streaming=True, file_format=args.format
    )
    seen_ids = spark.read.parquet(args.seen_ids) if args.seen_ids else None
    publisher = collector.Collector(
        spark, args.folder, _topic(spark, args.topic), seen_ids
    )
    ingest.start_collector(
        pages, publisher, _progress(args), _urls(spark, args)
    ).awaitTermination()


def relay(spark: SparkSession, args: Arguments) -> None:
    """Publish the body of every landed POST request."""
    requests = landed.read_relay_requests(spark, args.requests, True, args.format)
    topic = _topic(spark, args.topic)
    ingest.start_relay(requests, topic, _progress(args), args.echo).awaitTermination()


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Create the comment and entity tables, or migrate them to the current schemas."""
    _target(spark, args.target).ensure_tables()


def enrich(spark: SparkSession, args: Arguments) -> None:
    """Score the topic's messages and write them to the comment and entity tables."""
    start_enrichment(
        _topic(spark, args.topic),
        _target(spark, args.target),
        _backend(spark, args),
        _progress(args),
        max_records=args.max_records,
        echo_rows=args.echo,
    ).awaitTermination()


def hourly(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into an hourly sentiment aggregate for each video."""
    records = _topic(spark, args.topic).stream(args.max_records)
    report = HourlySentiment(spark, args.report)
    report.start(records, _backend(spark, args), _progress(args)).awaitTermination()


def curve(spark: SparkSession, args: Arguments) -> None:
    """Print the current hourly sentiment report, latest window first."""
    report = HourlySentiment(spark, args.report).read()
    _output_result(report.orderBy(report.window_start.desc(), "video_id"), args)


def ask(spark: SparkSession, args: Arguments) -> None:
    """Run model inference on landed comments that have no result yet, and store the output."""
    jobs = {
        "analyses": model_answers.request_analyses,
        "emotions": model_answers.request_emotions,
    }
    comments = Dataset(spark, args.data).comments()
    jobs[args.answers](
        comments, resolve_name(args.model), AppendTable(spark, args.folder)
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the dashboard's report tables from a folder of enriched tables."""
    dashboard.refresh_from_stream(
        FolderTarget(spark, args.tables), Snapshot(spark, args.folder)
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export landed comments and their stored model results as search index documents."""
    tables.export_tables(
        Dataset(spark, args.data).enriched(), Snapshot(spark, args.folder)
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact appended deliveries to one row per comment, partitioned by day."""
    deliveries = AppendTable(spark, args.deliveries).read(
        INPUT_TABLES["video_comments"]
    )
    store.compact_comments(deliveries, Snapshot(spark, args.folder))


def search(spark: SparkSession, args: Arguments) -> None:
    """Search landed comments by keyword, field value and time range."""
    filters = dict(args.where)
    _output_result(
        search_comments(spark, args.data, args.terms, filters, args.since, args.until),
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a folder of landed tables."""
    query_fn = QUERIES[args.name]
    kwargs = {"folder": args.keep} if args.keep else {}
    if kwargs and "folder" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{args.name} writes nothing to keep; use --output for its result"
        )
    _output_result(query_fn(spark, args.data, **kwargs), args)


def predict(spark: SparkSession, args: Arguments) -> None:
    """Score landed comments with a model saved by a training query."""
    scorers = {
        "sentiment": text_models.predict_sentiment,
        "emotion": text_models.predict_emotion,
    }
    model = text_models.load_model(Snapshot(spark, args.trained))
    texts = Dataset(spark, args.data).comments().select("id", "video_id", "text")
    _output_result(scorers[args.kind](model, texts), args)


def _urls(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.url_table:
        return spark.read.parquet(args.url_table)
    return (
        spark.createDataFrame([(url,) for url in args.urls], "url string")
        if args.urls
        else None
    )


def _topic(spark: SparkSession, uri: str) -> Topic:
    if uri.startswith("kafka://"):
        bootstrap_servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, bootstrap_servers, topic_name)
    return FolderTopic(spark, uri)


def _target(spark: SparkSession, uri: str) -> Target:
    is_search_index = uri.startswith(("http://", "https://"))
    return SearchIndexTarget(uri) if is_search_index else FolderTarget(spark, uri)


def _backend(spark: SparkSession, args: Arguments) -> Backend:
    if args.models:
        return ModelBackend(*map(resolve_name, args.models))
    word_lists = Dataset(spark, args.word_lists)
    return LexiconBackend(word_lists.table("lexicon"), word_lists.table("gazetteer"))


def _progress(args: Arguments) -> Progress:
    return Progress(args.progress, args.every)


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


_OPTIONS = {
    "name": dict(choices=QUERIES, metavar="NAME", help="one of the queries below"),
    "terms": dict(nargs="*", help="words of which a comment must hold one"),
    "answers": dict(
        choices=["analyses", "emotions"], help="what the model answers with"
    ),
    "kind": dict(
        choices=["sentiment", "emotion"], help="what the model was trained for"
    ),
    "--urls": dict(nargs="+", metavar="URL", help="links to the videos to watch"),
    "--url-table": dict(help="Parquet table of such links in a url column"),
    "--pages": dict(required=True, help="folder of landed thread pages"),
    "--requests": dict(required=True, help="folder of landed relay requests"),
    "--format": dict(default="json", help="format of the landed files (default: json)"),
    "--data": dict(required=True, help="folder of landed tables"),
    "--deliveries": dict(required=True, help="table of appended deliveries"),
    "--tables": dict(required=True, help="folder that holds the two enriched tables"),
    "--seen-ids": dict(help="Parquet table of ids that were handled elsewhere"),
    "--folder": dict(required=True, help="where this job keeps what it writes"),
    "--report": dict(required=True, help="folder of an hourly report"),
    "--keep": dict(
        metavar="FOLDER", help="where the query writes its tables, progress or model"
    ),
    "--trained": dict(required=True, metavar="FOLDER", help="where the model was kept"),
    "--topic": dict(required=True, help="folder or kafka://host:port/name"),
    "--target": dict(required=True, help="folder or URL of a search index"),
    "--word-lists": dict(help="folder with lexicon.parquet and gazetteer.parquet"),
    "--models": dict(
        nargs=2, metavar="LOADER", help="the analyzer's, then the emotion model's"
    ),
    "--model": dict(required=True, metavar="LOADER", help="module:function"),
    "--progress": dict(required=True, help="folder for the stream's offsets and state"),
    "--every": dict(
        help='keep running and look for input this often, such as "30 seconds"'
    ),
    "--max-records": dict(
        type=int, default=MAX_BATCH_RECORDS, help="largest micro-batch"
    ),
    "--echo": dict(
        type=int, default=0, metavar="ROWS", help="rows to print of each batch"
    ),
    "--where": dict(nargs=2, action="append", default=[], metavar=("FIELD", "VALUE")),
    "--since": dict(
        type=datetime.fromisoformat, help="first time included; UTC without a zone"
    ),
    "--until": dict(type=datetime.fromisoformat, help="first time left out"),
    "--output": dict(help="write the whole result to this new Parquet folder"),
    "--show": dict(
        type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    ),
}
_URLS = "--urls|--url-table"
_BACKEND = "--word-lists|--models"
_STREAM = "--progress --every"
_RESULT = "--output --show"

# Options per subcommand. "|" forms a mutually exclusive group, required unless it ends in "?".
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    run: f"{_URLS} --pages --format {_BACKEND} --folder --every {_RESULT}",
    collect: f"{_URLS} --pages --format --topic --folder",
    follow: f"{_URLS}? --pages --format --seen-ids --topic --folder {_STREAM}",
    relay: f"--requests --format --topic {_STREAM} --echo",
    prepare: "--target",
    enrich: f"--topic --target {_BACKEND} {_STREAM} --max-records --echo",
    hourly: f"--topic --report {_BACKEND} {_STREAM} --max-records",
    curve: f"--report {_RESULT}",
    ask: "answers --data --model --folder",
    refresh: "--tables --folder",
    export: "--data --folder",
    compact: "--deliveries --folder",
    search: f"terms --data --where --since --until {_RESULT}",
    query: f"name --data --keep {_RESULT}",
    predict: f"kind --data --trained {_RESULT}",
}


def _parser() -> argparse.ArgumentParser:
    kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(prog="crowdtone", description=__doc__, **kwargs)
    parser.add_argument("--master", help="Spark master, if not that of spark-submit")
    parser.set_defaults(command=None)
    subparsers = parser.add_subparsers(metavar="COMMAND")
    for command, options in _COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=doc, description=doc, **kwargs
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            option_names = option.removesuffix("?").split("|")
            group = subparser
            if len(option_names) > 1:
                group = subparser.add_mutually_exclusive_group(
                    required=not option.endswith("?")
                )
            for name in option_names:
                group.add_argument(name, **_OPTIONS[name])
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in QUERIES.items()
    )
    return parser
