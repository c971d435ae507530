"""Spark jobs that process stock symbols, daily quotes and news for a list of companies.

A command exits with status 1 if there is nothing to publish, leaving the existing data unchanged.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from firmpulse.catalog import get_all_queries
from firmpulse.plans.files.lake import copy_to_lake
from firmpulse.plans.files.records import parse_records
from firmpulse.plans.files.serving import publish_json_lines
from firmpulse.plans.ingest import requests
from firmpulse.plans.ingest.datasets import DATASETS, NEWS, QUOTES
from firmpulse.plans.ingest.refresh import RefreshRun, new_run_id
from firmpulse.plans.news import search as news_search
from firmpulse.session import build_session
from firmpulse.sources.fetch import ResponseStore
from firmpulse.sources.line_files import read_lines
from firmpulse.sources.scratch import materialize
from firmpulse.sources.snapshots import NOT_FOUND, Snapshot, SnapshotNotFound
from firmpulse.sources.tables import Tables
from firmpulse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Maps each CLI option for a manually maintained CSV list to the table it overrides.
_LIST_OPTIONS = {
    "companies": "companies",
    "symbols": "tracked_symbols",
    "aliases": "company_aliases",
    "blacklist": "source_blacklist",
}


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    tables = Tables(spark, args.data)
    for option, table in _LIST_OPTIONS.items():
        tables = tables.with_list_file(table, getattr(args, option))
    return tables


def _build_news_search(args: argparse.Namespace) -> news_search.NewsSearch:
    languages = tuple(args.languages)
    content_types = tuple(args.types)
    return news_search.NewsSearch(
        args.as_of, args.days, languages, content_types, page_size=args.page_size
    )


def list_jobs(_args: argparse.Namespace) -> None:
    """List the jobs available to `run`, with a summary of each."""
    for name, job in get_all_queries().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a job on a directory of tables, and write the result as Parquet or show its first rows."""
    job = get_all_queries()[args.job]
    spark = build_session()
    job_options = {
        "output_dir": args.output,
        "search": _build_news_search(args),
        "as_of": args.as_of,
        "test_from": args.test_from,
    }
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        args.data,
        **{
            name: value
            for name, value in job_options.items()
            if name in job_params and value
        },
    )
    if args.output:
        with VersionedFolder(spark, f"{args.output}/results/{args.job}").commit(
            "result"
        ) as path:
            result_df.write.parquet(path)
        print(path)
    else:
        result_df.show(truncate=40)


def fetch(args: argparse.Namespace) -> None:
    """Request each key in a list from a provider and store the raw responses. Rerun to resume."""
    spark = build_session()
    tables = _load_tables(spark, args)
    if args.dataset == "symbols":
        requests_df = requests.build_symbol_requests(tables["companies"], args.endpoint)
    elif args.dataset == "quotes":
        requests_df = requests.build_quote_requests(
            tables["tracked_symbols"], args.endpoint, args.size
        )
    else:
        requests_df = requests.build_news_requests(
            tables["company_aliases"],
            tables["source_blacklist"],
            _build_news_search(args),
        )
    ResponseStore(spark, args.responses).fetch_missing(
        requests_df.withColumn("kind", lit(args.dataset)),
        pkgutil.resolve_name(args.transport),
        run_id=args.run_id or args.as_of.isoformat(),
        concurrency=args.concurrency,
        instalments=args.instalments,
    )


def refresh(args: argparse.Namespace) -> str | None:
    """Publish the symbols, quotes and news snapshots from stored responses."""
    spark = build_session()
    tables = _load_tables(spark, args)
    datasets_by_name = {
        **DATASETS,
        QUOTES.name: QUOTES.with_options(strict=args.strict),
    }
    datasets = [datasets_by_name[name] for name in args.datasets]
    if args.responses:
        for dataset in datasets:
            tables = tables.with_table(
                dataset.response_table,
                ResponseStore(spark, args.responses).read(dataset.name),
            )

    refresh_run = RefreshRun(
        spark, args.store, args.run_id or new_run_id(), dict(args.file_name)
    )
    summary = refresh_run.refresh_all(tables, datasets).collect()
    for row in summary:
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
        if args.single_file and row.status != NOT_FOUND:
            dataset = datasets_by_name[row.dataset]
            refresh_run.snapshot(dataset).export(
                args.store, f"{refresh_run.file_name(dataset)}.csv"
            )
    return NOT_FOUND if any(row.status == NOT_FOUND for row in summary) else None


def search(args: argparse.Namespace) -> str:
    """Publish the news snapshot by searching the article corpus instead of querying the provider."""
    spark = build_session()
    tables = _load_tables(spark, args)
    search_config = _build_news_search(args)
    eligible_df = news_search.filter_eligible_articles(
        tables["articles"], tables["source_blacklist"], search_config
    )
    news_df = materialize(
        news_search.build_news_file_rows(
            tables["company_aliases"], eligible_df, search_config.page_size
        )
    )
    return Snapshot(spark, f"{args.store}/{NEWS.file_name}", NEWS.file_layout).publish(
        news_df
    )


def serve(args: argparse.Namespace) -> str:
    """Export a published snapshot, or CSV files in the same format, as JSON Lines."""
    spark = build_session()
    dataset = DATASETS[args.dataset]
    if args.files:
        records_df = parse_records(
            read_lines(spark, args.files, quoted_breaks=True), dataset.file_layout
        ).drop("file_name")
    else:
        try:
            records_df = Snapshot(
                spark, f"{args.store}/{dataset.file_name}", dataset.file_layout
            ).read()
        except SnapshotNotFound as exc:
            log.warning("Not found: nothing has been published in %s", exc)
            return NOT_FOUND
    return publish_json_lines(records_df, args.output)


def lake_copy(args: argparse.Namespace) -> None:
    """Copy semicolon-delimited files of any schema to the data lake, each as one named comma-delimited file."""
    lines_df = read_lines(build_session(), args.source)
    copy_to_lake(lines_df.replace(dict(args.rename), subset="file_name"), args.lake)


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data",
        help="folder of Parquet tables, for the inputs that are not given as files",
    )
    for option, table in _LIST_OPTIONS.items():
        parser.add_argument(
            f"--{option}",
            metavar="CSV",
            help=f"file to use instead of the table {table}",
        )
    return parser


def _build_search_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="last day of a search (default: today)",
    )
    parser.add_argument(
        "--days",
        type=int,
        default=news_search.LOOK_BACK_DAYS,
        help="how far a search looks back",
    )
    parser.add_argument("--languages", nargs="+", default=news_search.LANGUAGES)
    parser.add_argument(
        "--types",
        nargs="+",
        default=news_search.CONTENT_TYPES,
        help="content types of articles",
    )
    parser.add_argument(
        "--page-size",
        type=int,
        default=news_search.PAGE_SIZE,
        help="articles per company",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", list_jobs)

    cmd_parser = add_command("run", run, _build_search_parser())
    cmd_parser.add_argument("job", choices=get_all_queries(), metavar="job")
    cmd_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    cmd_parser.add_argument(
        "--output", help="folder for the result and for whatever the job stores"
    )
    cmd_parser.add_argument(
        "--test-from",
        type=date.fromisoformat,
        help="first day that a model must not learn from",
    )

    cmd_parser = add_command(
        "fetch", fetch, _build_input_parser(), _build_search_parser()
    )
    cmd_parser.add_argument("dataset", choices=DATASETS)
    cmd_parser.add_argument(
        "--transport",
        required=True,
        metavar="MODULE:FUNCTION",
        help="sends one request",
    )
    cmd_parser.add_argument(
        "--responses", required=True, help="folder of the response store"
    )
    cmd_parser.add_argument(
        "--run-id",
        help="keys that this run has stored are skipped (default: the as-of day)",
    )
    cmd_parser.add_argument(
        "--endpoint",
        default=requests.QUOTE_ENDPOINT,
        help="address of the quote provider",
    )
    cmd_parser.add_argument(
        "--size",
        choices=requests.OUTPUT_SIZES,
        default="compact",
        help="length of a series",
    )
    cmd_parser.add_argument(
        "--concurrency", type=int, default=1, help="requests under way at the same time"
    )
    cmd_parser.add_argument(
        "--instalments", type=int, default=10, help="a stop loses at most one of them"
    )

    cmd_parser = add_command("refresh", refresh, _build_input_parser())
    cmd_parser.add_argument(
        "--datasets", nargs="+", choices=DATASETS, default=list(DATASETS)
    )
    cmd_parser.add_argument("--store", required=True, help="folder of the snapshots")
    cmd_parser.add_argument(
        "--responses",
        help="response store that `fetch` has filled, instead of the tables",
    )
    cmd_parser.add_argument("--run-id", help="repeat an id to resume that run")
    cmd_parser.add_argument(
        "--file-name", nargs=2, action="append", default=[], metavar=("DATASET", "NAME")
    )
    cmd_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable price or volume"
    )
    cmd_parser.add_argument(
        "--single-file",
        action="store_true",
        help="also publish each snapshot as one .csv file",
    )

    cmd_parser = add_command(
        "search", search, _build_input_parser(), _build_search_parser()
    )
    cmd_parser.add_argument("--store", required=True, help="folder of the snapshots")

    cmd_parser = add_command("serve", serve)
    cmd_parser.add_argument("dataset", choices=DATASETS)
    source_group = cmd_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="folder of the snapshots")
    source_group.add_argument(
        "--files", help="CSV file or folder of files, one record per line"
    )
    cmd_parser.add_argument("--output", required=True, help="folder for the JSON Lines")

    cmd_parser = add_command("lake-copy", lake_copy)
    cmd_parser.add_argument("source", help="CSV file or folder of files")
    cmd_parser.add_argument("lake", help="folder to publish them in")
    cmd_parser.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "NAME_IN_LAKE"),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmpulse").setLevel(logging.INFO)
    return int(args.action(args) == NOT_FOUND)
