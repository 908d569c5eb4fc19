"""Command-line interface: ``python -m changelake <command>``.

A failed command exits with code 1 so that a scheduler can alert on it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changelake.errors import JobError
from changelake.jobs import all_jobs, parse_options
from changelake.plans.batch_run import RunSettings, run_batch
from changelake.plans.history.compaction import compact_logs
from changelake.plans.history.erasure import erase_users
from changelake.plans.ingest.evolution import ingest_with_schema_evolution
from changelake.plans.ingest.latency import LATENCY_LIMIT_SECONDS
from changelake.plans.ingest.load import ingest, rebuild, read_stored_log
from changelake.plans.ingest.repair import repair_logs
from changelake.plans.lake.upkeep import compact_lake
from changelake.plans.models.build import MARTS, ModelBuild
from changelake.plans.models.catalog import publish
from changelake.plans.models.export import EXPORTS, export_marts
from changelake.plans.models.export_diff import refresh_export
from changelake.plans.models.refresh import refresh_sales_marts
from changelake.plans.models.staging import build_staging_view
from changelake.plans.quality.gate import raise_on_failed_checks, run_gate
from changelake.plans.quality.suite import require_passed, run_suite
from changelake.session import build_session
from changelake.sources.dataset import stream_table
from changelake.sources.lake import FolderLake
from changelake.sources.topics import TOPIC_PATTERN, read_kafka_stream
from changelake.sources.warehouse import Warehouse
from changelake.streaming import item_matching, orders, products, topic_flow
from changelake.streaming.landing import FLUSH_INTERVAL, LINES_PER_FILE, LandingWriter
from changelake.tables import PRODUCTS, SOURCE_TABLES, TOPIC_RECORDS

logger = logging.getLogger(__name__)

TOPIC_STREAMS = {
    "current-orders": orders.start_current_orders,
    "daily-sales": orders.start_daily_sales,
    "unpaid-orders": orders.start_unpaid_orders,
    "item-matching": item_matching.start_item_matching,
    "deduplication": topic_flow.start_deduplication,
    "change-rates": topic_flow.start_change_rates,
    "topic-sessions": topic_flow.start_topic_sessions,
}


def land(args: argparse.Namespace) -> None:
    """Land the CDC topics as files in the lake."""
    spark = build_session()
    writer = LandingWriter(spark, args.lake, args.pattern, args.lines_per_file)
    writer.start(_read_topic_stream(spark, args), args.every).awaitTermination()


def stream(args: argparse.Namespace) -> None:
    """Maintain a streaming table from the CDC topics in a dedicated warehouse directory."""
    warehouse = _open_warehouse(args)
    TOPIC_STREAMS[args.name](
        _read_topic_stream(warehouse.spark, args), warehouse, args.every
    ).awaitTermination()


def stock_alerts(args: argparse.Namespace) -> None:
    """Write an alert to a dedicated warehouse directory whenever a product goes out of stock."""
    warehouse = _open_warehouse(args)
    products_df = build_staging_view(
        Warehouse(warehouse.spark, args.products_from).read(PRODUCTS.log), PRODUCTS
    )
    products.start_stockout_alerts(
        _read_topic_stream(warehouse.spark, args), warehouse, products_df, args.every
    ).awaitTermination()


def run(args: argparse.Namespace) -> None:
    """Run the full batch pipeline: ingest, build, test, export and quality gate."""
    settings = RunSettings(
        strict=args.strict,
        latency_limit_seconds=args.latency_limit,
        export_dir=args.export_dir,
        catalog_prefix=args.catalog,
        time_limit=args.time_limit,
        incremental=args.incremental,
    )
    report = run_batch(_open_lake(args), _open_warehouse(args), settings)
    for stage in report.stages:
        print(f"{stage.name:8}{stage.status:9}{stage.seconds:7.1f} s  {stage.detail}")
    if not report.succeeded:
        raise JobError("the batch run failed")


def load(args: argparse.Namespace) -> None:
    """Load new lake files into the change logs."""
    ingest(_open_lake(args), _open_warehouse(args), strict=args.strict)


def widen(args: argparse.Namespace) -> None:
    """Load new lake files with schema evolution, adding new fields to the change logs as columns."""
    ingest_with_schema_evolution(_open_lake(args), _open_warehouse(args))


def repair(args: argparse.Namespace) -> None:
    """Reconcile the change logs with the ingested files, restoring missing rows and dropping duplicates."""
    with (warehouse := _open_warehouse(args)).exclusive(RunSettings.time_limit):
        repair_logs(_open_lake(args), warehouse)


def erase(args: argparse.Namespace) -> None:
    """Permanently erase deleted users' emails and names from the change log, lake files and customer mart."""
    with (warehouse := _open_warehouse(args)).exclusive(RunSettings.time_limit):
        erase_users(_open_lake(args), warehouse, args.lake)


def reload(args: argparse.Namespace) -> None:
    """Overwrite the change logs with a full reload of the files still in the lake."""
    rebuild(_open_lake(args), _open_warehouse(args))


def build(args: argparse.Namespace) -> None:
    """Rebuild the marts and run the data tests."""
    with ModelBuild(_open_warehouse(args)) as model_build:
        require_passed(run_suite(model_build.warehouse, model_build.run().models))


def refresh(args: argparse.Namespace) -> None:
    """Incrementally refresh the two sales marts from newly loaded changes."""
    refresh_sales_marts(_open_warehouse(args))


def export(args: argparse.Namespace) -> None:
    """Export the stored marts as CSV and print the export directory."""
    warehouse = _open_warehouse(args)
    marts = {mart.name: warehouse.read(mart.name) for mart in MARTS}
    print(
        export_marts(
            warehouse.spark, marts, args.export_dir or warehouse.folder / EXPORTS
        )
    )


def export_changes(args: argparse.Namespace) -> None:
    """Export the stored marts as CSV, save their diffs against the previous export and print the changed row counts."""
    warehouse = _open_warehouse(args)
    marts = {mart.name: warehouse.read(mart.name) for mart in MARTS}
    for name, diff_df in refresh_export(
        warehouse, marts, args.export_dir or warehouse.folder / EXPORTS
    ).items():
        print(name, diff_df.count())


def gate(args: argparse.Namespace) -> None:
    """Check the latest run's latency and data tests, and log both results."""
    raise_on_failed_checks(run_gate(_open_warehouse(args), args.latency_limit))


def publish_views(args: argparse.Namespace) -> None:
    """Publish the warehouse tables and staging views to the Spark catalog and print their names."""
    print(*publish(_open_warehouse(args), args.prefix), sep="\n")


def shrink_logs(args: argparse.Namespace) -> None:
    """Compact the change logs by dropping superseded changes older than the retention horizon."""
    compact_logs(_open_warehouse(args), args.horizon)


def pack_lake(args: argparse.Namespace) -> None:
    """Compact the lake's small files into a table with a few large files."""
    compact_lake(_open_lake(args), _open_warehouse(args))


def unlock(args: argparse.Namespace) -> None:
    """Release a stale warehouse lock left by a crashed run."""
    _open_warehouse(args).unlock()


def expired(args: argparse.Namespace) -> None:
    """Print the warehouse directories that are no longer needed."""
    for folder in _open_warehouse(args).expired_folders():
        print(folder)


def sql(args: argparse.Namespace) -> None:
    """Query the warehouse tables and staging views."""
    warehouse = _open_warehouse(args)
    for name in warehouse.tables:
        warehouse.read(name).createOrReplaceTempView(name)
    for table in SOURCE_TABLES:
        read_stored_log(warehouse, table).drop("__object").createOrReplaceTempView(
            table.log
        )
        build_staging_view(warehouse.read(table.log), table).createOrReplaceTempView(
            table.view
        )
    _save_or_show(warehouse.spark.sql(args.query), args)


def job(args: argparse.Namespace) -> None:
    """Run a job on a data directory or a warehouse."""
    job_fn = all_jobs()[args.name]
    raw_options = dict(setting.partition("=")[::2] for setting in args.set)
    options = parse_options(
        job_fn, raw_options | ({"output": args.output} if args.output else {})
    )
    _save_or_show(job_fn(build_session(), args.data_dir, **options), args)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on a data directory."""
    for name, job_fn in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job_fn).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    lake = _build_option_parser(
        "--lake", required=True, help="folder of the lake, the parent of raw/"
    )
    strict = _build_option_parser(
        "--strict",
        action="store_true",
        help="stop at a malformed line instead of quarantining it",
    )
    latency_limit = _build_option_parser(
        "--latency-limit",
        type=float,
        default=LATENCY_LIMIT_SECONDS,
        help="seconds (default: %(default)s)",
    )
    export_dir = _build_option_parser(
        "--export-dir",
        help="folder for CSV exports (default: exports/ in the warehouse)",
    )
    save = _build_option_parser(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its first rows",
    )
    topics = _build_topic_parser()

    parser = argparse.ArgumentParser(
        prog="changelake", description="Change-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("land", land, topics, lake).add_argument(
        "--lines-per-file", type=int, default=LINES_PER_FILE
    )
    run_parser = add_command(
        "run", run, lake, warehouse, strict, latency_limit, export_dir
    )
    run_parser.add_argument(
        "--incremental",
        action="store_true",
        help="refresh instead of build, test and export",
    )
    run_parser.add_argument(
        "--catalog",
        metavar="PREFIX",
        help="also publish the tables in the databases PREFIX_*",
    )
    run_parser.add_argument(
        "--time-limit",
        type=_parse_minutes,
        default=RunSettings.time_limit,
        help="minutes for which others are kept out",
    )
    add_command("ingest", load, lake, warehouse, strict)
    add_command("build", build, warehouse)
    add_command("refresh", refresh, warehouse)
    add_command("export", export, warehouse, export_dir)
    add_command("export-changes", export_changes, warehouse, export_dir)
    add_command("gate", gate, warehouse, latency_limit)
    add_command("publish", publish_views, warehouse).add_argument(
        "prefix", help="first part of the databases' names"
    )
    add_command("sql", sql, warehouse, save).add_argument("query")
    add_command("stream", stream, topics, warehouse).add_argument(
        "name", choices=TOPIC_STREAMS
    )
    add_command("stock-alerts", stock_alerts, topics, warehouse).add_argument(
        "--products-from",
        required=True,
        help="the warehouse that holds the product log",
    )
    add_command("widen-logs", widen, lake, warehouse)
    add_command("repair-logs", repair, lake, warehouse)
    add_command("erase-users", erase, lake, warehouse)
    add_command("rebuild", reload, lake, warehouse)
    add_command("compact-logs", shrink_logs, warehouse).add_argument(
        "--horizon",
        type=datetime.fromisoformat,
        required=True,
        help="UTC time from which every change is kept",
    )
    add_command("compact-lake", pack_lake, lake, warehouse)
    add_command("unlock", unlock, warehouse)
    add_command("expired", expired, warehouse)
    add_command("jobs", jobs)
    job_parser = add_command(
        "job",
        job,
        save,
        _build_option_parser(
            "--output", help="where a job that stores tables keeps them"
        ),
    )
    job_parser.add_argument("name", choices=all_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set one of its options",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("changelake").setLevel(logging.INFO)
    try:
        args.action(args)
    except JobError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_option_parser(flag: str, **kwargs: object) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_topic_parser() -> argparse.ArgumentParser:
    parser = _build_option_parser(
        "--pattern",
        default=TOPIC_PATTERN,
        help="topics to subscribe to (default: %(default)s)",
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read from these Kafka brokers"
    )
    source.add_argument("--data-dir", help="read the topic records of this data folder")
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most records from Kafka, or files from a folder, per batch",
    )
    parser.add_argument(
        "--every",
        default=FLUSH_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )
    return parser


def _read_topic_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return read_kafka_stream(spark, args.kafka, args.pattern, args.batch_size)
    return stream_table(spark, args.data_dir, TOPIC_RECORDS, args.batch_size)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _open_lake(args: argparse.Namespace) -> FolderLake:
    return FolderLake(build_session(), args.lake)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)
