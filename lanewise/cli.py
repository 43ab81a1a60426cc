"""Run the lab's jobs from the command line or through spark-submit."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.paths import COMPRESSED_SUFFIX, Remote
from lanewise.plans.export import export_from_database, export_reports
from lanewise.plans.snapshot import extract_snapshot, open_catalog, write_snapshot
from lanewise.plans.transfers import plan_from_catalog, plan_transfers
from lanewise.queries import all_queries
from lanewise.session import build_session
from lanewise.sources.database import Database
from lanewise.sources.manifests import MANIFEST_PREFIX, stream_manifest_folder
from lanewise.sources.tables import read_table, stream_table
from lanewise.streaming.deliveries import ExportRequests, ManifestPlans
from lanewise.streaming.job import StreamJob
from lanewise.streaming.results import (
    DailyThroughput,
    KitQualityTrend,
    LibraryQc,
    TargetReached,
)
from lanewise.streaming.scans import MatePairs, UploadSessions

# Each streaming job with the table that it follows, and whether it also reads the catalog.
_TABLE_STREAMS = {
    "library-qc": (LibraryQc, "seq_results", True),
    "daily-throughput": (DailyThroughput, "seq_results", False),
    "kit-quality-trend": (KitQualityTrend, "seq_results", True),
    "target-reached": (TargetReached, "seq_results", True),
    "export-requests": (ExportRequests, "export_requests", True),
    "mate-pairs": (MatePairs, "storage_files", False),
    "upload-sessions": (UploadSessions, "storage_files", False),
}


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one CSV delivery report per requested job."""
    requests = (
        args.id
        if args.requests is None
        else read_table(spark, args.requests, "export_requests", verify=True)
    )
    if args.connection:
        return export_from_database(
            spark,
            _load_database_config(args),
            requests,
            args.output,
            resume=args.resume,
        )
    return export_reports(
        open_catalog(spark, args.catalog), requests, args.output, resume=args.resume
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Plan the transfers for the manifests in a folder."""
    options = {
        "prefix": args.prefix,
        "distinct": args.distinct,
        "first_only": args.first_only,
    }
    return plan_transfers(
        spark, args.manifests, _build_remote(args), args.output, **options
    )


def _plan_passed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Plan the transfers of all libraries that passed QC, from the catalog."""
    return plan_from_catalog(
        open_catalog(spark, args.catalog), _build_remote(args), args.output
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a checked snapshot of a catalog folder."""
    return write_snapshot(open_catalog(spark, args.catalog), args.output)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a snapshot of the catalog from the lab's database."""
    return extract_snapshot(spark, _load_database_config(args), args.output)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over a growing table."""
    job, table, reads_catalog = _TABLE_STREAMS[args.job]
    context = (
        open_catalog(spark, args.catalog or args.tables) if reads_catalog else spark
    )
    return _run_streaming_job(
        job(context, args.output), stream_table(spark, args.tables, table), args.every
    )


def _watch_manifests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Plan each manifest that appears in a folder, exactly once."""
    options = {
        "prefix": args.prefix,
        "distinct": args.distinct,
        "downloads": args.manifests,
    }
    job = ManifestPlans(spark, args.output, _build_remote(args), **options)
    return _run_streaming_job(
        job, stream_manifest_folder(spark, args.manifests, args.prefix), args.every
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    result = all_queries()[args.name](spark, args.tables)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _load_database_config(args: argparse.Namespace) -> Database:
    return Database(**json.loads(args.connection.read_text(encoding="utf-8")))


def _build_remote(args: argparse.Namespace) -> Remote:
    return Remote(args.user, args.host, args.suffix)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, every: str | None
) -> DataFrame:
    job.start(stream, every).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``run`` to the function that carries it out."""
    output, catalog, remote, manifests, trigger = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument(
        "--output", required=True, help="folder that the job keeps its results in"
    )
    catalog.add_argument(
        "--catalog",
        required=True,
        help="folder of the nine catalog tables, or of snapshots",
    )
    remote.add_argument("--user", required=True, help="account that fetches the files")
    remote.add_argument("--host", required=True, help="host that serves the files")
    remote.add_argument(
        "--suffix",
        default=COMPRESSED_SUFFIX,
        help="ending of the files to fetch; empty for all",
    )
    manifests.add_argument(
        "--manifests", required=True, help="folder of manifest CSV files"
    )
    manifests.add_argument(
        "--prefix", default=MANIFEST_PREFIX, help="how the manifests' file names start"
    )
    manifests.add_argument(
        "--distinct",
        action="store_true",
        help="plan each sample and directory once per manifest",
    )
    trigger.add_argument(
        "--every",
        help="keep running at this interval, like '5 minutes'; else stop when caught up",
    )

    parser = argparse.ArgumentParser(prog="lanewise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    export = command(_export, output)
    source = export.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--catalog", help="folder of the nine catalog tables, or of snapshots"
    )
    source.add_argument(
        "--connection",
        type=Path,
        help="JSON file with the url and options of the lab's database",
    )
    wanted = export.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--id", help="one job, merged or not")
    wanted.add_argument(
        "--requests", help="folder that holds the export_requests table"
    )
    export.add_argument(
        "--resume",
        action="store_true",
        help="leave the jobs that are already finished as they are",
    )
    plan = command(_plan, manifests, remote, output)
    plan.add_argument(
        "--first-only", action="store_true", help="plan only the first manifest by name"
    )
    command(_plan_passed, catalog, remote, output)
    command(_snapshot, catalog, output)
    extract = command(_extract, output)
    extract.add_argument(
        "--connection", required=True, type=Path, help="JSON file with url and options"
    )
    watch = command(_watch, output, trigger)
    watch.add_argument("job", choices=_TABLE_STREAMS)
    watch.add_argument(
        "--tables", required=True, help="folder that holds the growing table"
    )
    watch.add_argument(
        "--catalog", help="where the catalog is, if not in the same folder"
    )
    command(_watch_manifests, manifests, remote, output, trigger)
    query = command(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--tables", required=True, help="folder of input tables")
    query.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args).show(truncate=60)
