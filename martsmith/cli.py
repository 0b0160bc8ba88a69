"""The command line: ``python -m martsmith publish | audit | report | stream | list``."""

import argparse
import datetime
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from martsmith.plans.jobs import JOBS, publish_marts
from martsmith.plans.reports import REPORTS, TOPICS
from martsmith.plans.streams import STREAMS
from martsmith.plans.warehouse import SOURCE_PATH_ENV_VAR, publish_and_audit
from martsmith.session import build_session
from martsmith.sinks.targets import FolderTarget, Target, target_from_environment
from martsmith.sources.csv_files import CsvFolder
from martsmith.sources.schemas import MART_SOURCES
from martsmith.workspace import scratch_scope

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure is logged and ends the process with a non-zero status."""
    arguments = parse_args(argv)
    if arguments.command == "list":
        print(describe_all())
        return
    logging.basicConfig(
        filename=arguments.log_file,
        format="%(asctime)s [%(levelname)s] %(name)s: %(message)s",
    )
    logging.getLogger("martsmith").setLevel(logging.INFO)
    spark = build_session(f"martsmith {arguments.command}")
    try:
        arguments.run(spark, arguments)
    except Exception as error:
        log.error("%s failed: %s", arguments.command, error)
        raise
    finally:
        spark.stop()


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="martsmith", description="Marketplace marts on Spark."
    )
    parser.add_argument(
        "--log-file", help="append the log here instead of to standard error"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all reports and streams")
    target_help = "folder to publish to; by default the target named in the environment"

    publish = commands.add_parser(
        "publish", help="build the marts from CSV and replace them"
    )
    publish.set_defaults(run=_publish)
    publish.add_argument(
        "jobs", nargs="*", help=f"any of {', '.join(JOBS)}; by default all"
    )
    source = os.environ.get(SOURCE_PATH_ENV_VAR)
    publish.add_argument(
        "--source",
        default=source,
        required=not source,
        help="folder of <table>.csv sources",
    )
    publish.add_argument(
        "--location",
        type=_table_location,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="read one source from another path",
    )
    publish.add_argument(
        "--infer-types", action="store_true", help="ignore the declared types"
    )
    publish.add_argument("--target", help=target_help)
    publish.add_argument(
        "--journal", help="folder of this refresh; a rerun skips finished tables"
    )

    report = commands.add_parser(
        "report", help="run a report and publish it under its name"
    )
    report.set_defaults(run=_report)
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    report.add_argument("--target", help=target_help)
    report.add_argument(
        "--out-dir", help="folder for the job's own tables, state or model"
    )
    report.add_argument("--file", help="the export that csv_large_file_load reads")
    report.add_argument(
        "--cutoff",
        type=datetime.date.fromisoformat,
        help="a model learns from before this day",
    )

    audit = commands.add_parser(
        "audit", help="publish the marts, read them back and compare"
    )
    audit.set_defaults(run=_audit)
    audit.add_argument("--data", required=True, help="folder of <table>.parquet tables")

    stream = commands.add_parser("stream", help="start or resume a streaming job")
    stream.set_defaults(run=_stream)
    stream.add_argument("name", choices=STREAMS, metavar="NAME")
    stream.add_argument(
        "--inbox", required=True, help="Parquet files arrive in <inbox>/<table>"
    )
    stream.add_argument(
        "--out-dir", required=True, help="folder for its checkpoint and tables"
    )
    stream.add_argument("--data", help="folder of the tables at rest")
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default catch up and stop"
    )
    return parser.parse_args(argv)


def describe_all() -> str:
    def line(name: str, function: Callable) -> str:
        return f"  {name:33}{inspect.getdoc(function).splitlines()[0]}"

    lines = []
    for topic, reports in TOPICS.items():
        lines += [f"{topic} (report NAME)", *(line(r.__name__, r) for r in reports), ""]
    lines += [
        "Streams (stream NAME)",
        *(line(name, job.follow) for name, job in STREAMS.items()),
    ]
    return "\n".join(lines)


def _table_location(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    tables = [source.name for source in MART_SOURCES]
    if table not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with a table among {tables}"
        )
    return table, path


def _resolve_target(arguments: argparse.Namespace) -> Target:
    return (
        FolderTarget(arguments.target)
        if arguments.target
        else target_from_environment()
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sources = CsvFolder(
        arguments.source, dict(arguments.location), arguments.infer_types
    )
    publish_marts(
        spark,
        sources,
        _resolve_target(arguments),
        arguments.jobs or JOBS,
        arguments.journal,
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = REPORTS[arguments.name]
    target = _resolve_target(arguments)
    options = {
        "out_dir": arguments.out_dir,
        "cutoff": arguments.cutoff,
        "file": arguments.file,
    }
    given = {name: value for name, value in options.items() if value}
    if surplus := given.keys() - inspect.signature(report).parameters.keys():
        raise ValueError(f"{arguments.name} takes no {' or '.join(sorted(surplus))}")
    with scratch_scope(spark):
        target.replace(arguments.name, report(spark, arguments.data, **given))
    log.info("replaced %s in %s", arguments.name, target)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    publish_and_audit(spark, arguments.data).show(100, truncate=False)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAMS[arguments.name]
    query = job.start(
        spark, arguments.inbox, arguments.out_dir, arguments.data, arguments.interval
    )
    query.awaitTermination()
