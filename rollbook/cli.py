"""Command-line interface: ``python -m rollbook {refresh,backfill,follow,retire,run,sql,tidy}``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RefreshFailed, RollbookError
from rollbook.models import jobs as model_jobs
from rollbook.plans import jobs as load_jobs
from rollbook.plans.loads import Loader
from rollbook.plans.refresh import refresh, sources_to_skip
from rollbook.quality import jobs as quality_jobs
from rollbook.reports import jobs as report_jobs
from rollbook.session import start_session
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.opening import open_sources
from rollbook.streaming.jobs import STAND_INS, STREAMS, retire_streams, start_stream
from rollbook.warehouse import jobs as warehouse_jobs
from rollbook.warehouse.catalog import publish_to_catalog
from rollbook.warehouse.dashboards import Dashboards
from rollbook.warehouse.store import RETENTION, Warehouse

logger = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (load_jobs, warehouse_jobs, quality_jobs, report_jobs, model_jobs)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on failure, even if only one source failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or start_session(), options)
    except RollbookError as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    with open_sources(spark, options.input) as sources:
        refresh(
            sources, _warehouse(spark, options), settings, options.skip, options.run_id
        )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    with open_sources(spark, options.input) as sources:
        loader = Loader(sources, _warehouse(spark, options), _build_settings(options))
        years = options.years or loader.settings.backfill_years
        if "attendance" in options.sources:
            loader.attendance(years)
        if "enrollment" in options.sources:
            loader.enrollment(years)
        if "acadience" in options.sources:
            loader.benchmark_history()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    start_stream(
        spark, options.stream, options.input, warehouse, options.every
    ).awaitTermination()


def _retire(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in retire_streams(_warehouse(spark, options), options.streams):
        logger.info("%s now belongs to the batch loads", name)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job, job_kwargs = JOBS[options.job], {}
    parameters = inspect.signature(job).parameters
    if options.warehouse:
        if "warehouse_dir" not in parameters:
            raise RollbookError(
                f"{options.job} stores nothing, so it takes no --warehouse"
            )
        job_kwargs["warehouse_dir"] = options.warehouse
    year_kwargs = {
        "settings": Settings(school_year=options.year),
        "school_year": options.year,
    }
    job_kwargs |= {
        name: value for name, value in year_kwargs.items() if name in parameters
    }
    result_df = job(spark, options.location, **job_kwargs)
    _write_or_show(result_df, options.output)
    if job is load_jobs.refresh_warehouse:
        error = RefreshFailed(dict(result_df.select("source", "status").collect()))
        if error.failed:
            raise error


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        Dashboards(spark, options.warehouse).sql(options.query), options.output
    )


def _tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    tables = {table.name: table for table in warehouse.tables()}
    for name in options.compact:
        if name not in tables:
            raise RollbookError(f"there is no table {name}")
        warehouse.compact(tables[name])
    for table in tables.values():
        for expired_dir in warehouse.expire(table, timedelta(hours=options.keep_hours)):
            print(expired_dir)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if options.catalog is not None:
        publish_to_catalog(warehouse, options.catalog)
    return warehouse


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        school_year=options.year, strict_attendance=options.strict_attendance
    )


def _skip_list(text: str) -> set[str]:
    try:
        return sources_to_skip(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    write_args = argparse.ArgumentParser(add_help=False)
    write_args.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    write_args.add_argument(
        "--catalog",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="also list the tables and views in the metastore, in databases with this prefix",
    )
    year_args = argparse.ArgumentParser(add_help=False)
    year_args.add_argument(
        "--year", type=int, default=DEFAULT_SETTINGS.school_year, help="the end year"
    )
    load_args = argparse.ArgumentParser(add_help=False, parents=[write_args, year_args])
    load_args.add_argument(
        "--input", required=True, help="folder of CSV files or Parquet extracts"
    )
    load_args.add_argument("--strict-attendance", action="store_true")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result; else it is previewed"
    )

    parser = argparse.ArgumentParser(
        prog="rollbook", description="A school district's warehouse."
    )
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "refresh", parents=[load_args], help="run the nightly refresh"
    )
    command.add_argument(
        "--skip", type=_skip_list, default=set(), help="sources, with commas"
    )
    command.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    command.set_defaults(command=_refresh)

    command = commands.add_parser(
        "backfill", parents=[load_args], help="load past years"
    )
    command.add_argument(
        "sources", nargs="+", choices=("attendance", "enrollment", "acadience")
    )
    command.add_argument(
        "--years", type=int, nargs="+", help="by default, all up to --year"
    )
    command.set_defaults(command=_backfill)

    command = commands.add_parser(
        "follow", parents=[write_args], help="apply rows as they land"
    )
    command.add_argument("stream", choices=STREAMS)
    command.add_argument("--input", required=True, help="folder of Parquet extracts")
    command.add_argument(
        "--every", help="an interval like '10 minutes'; else stop when caught up"
    )
    command.set_defaults(command=_follow)

    command = commands.add_parser(
        "retire",
        parents=[write_args],
        help="hand the tables of streams back to the nightly refresh",
    )
    command.add_argument("streams", nargs="+", choices=STAND_INS)
    command.set_defaults(command=_retire)

    command = commands.add_parser(
        "run", parents=[output_args, year_args], help="run one job"
    )
    command.add_argument(
        "job", choices=sorted(JOBS), metavar="JOB", help=", ".join(sorted(JOBS))
    )
    command.add_argument("location", help="a warehouse, or an input folder")
    command.add_argument(
        "--warehouse", help="where a job that stores something does so"
    )
    command.set_defaults(command=_run)

    command = commands.add_parser(
        "sql", parents=[output_args], help="query tables and views"
    )
    command.add_argument("--warehouse", required=True, help="folder of the warehouse")
    command.add_argument("query")
    command.set_defaults(command=_sql)

    command = commands.add_parser(
        "tidy", parents=[write_args], help="expire superseded states"
    )
    command.add_argument("--compact", nargs="+", default=(), metavar="TABLE")
    command.add_argument(
        "--keep-hours",
        type=float,
        default=RETENTION / timedelta(hours=1),
        help="how long a superseded state stays for the queries that began with it",
    )
    command.set_defaults(command=_tidy)
    return parser
