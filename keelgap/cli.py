"""Detect likely collisions in ships' position reports and maintain the related tables."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from keelgap import session
from keelgap.functions.geo import KM_PER_NM
from keelgap.plans import collision_job, publication
from keelgap.plans.archive import DailyArchive
from keelgap.plans.encounter_store import EncounterStore
from keelgap.plans.fix_store import FixStore
from keelgap.plans.register import VesselRegister
from keelgap.queries.catalogue import QUERIES
from keelgap.settings import DEFAULTS, Reach, SearchArea, Settings
from keelgap.sources import replay
from keelgap.sources.daily_files import read_reports
from keelgap.sources.network_files import read_by_header
from keelgap.sources.tables import read_parquet
from keelgap.streaming import ingest
from keelgap.streaming.area_counts import AreaCounts
from keelgap.streaming.encounters import LiveEncounters, ProximityAlerts
from keelgap.streaming.sessions import SilenceAlerts, Trips
from keelgap.streaming.vessels import LatestPositions, ScreenedFixes

EXIT_NO_RESULTS = 1

_STREAMING_TABLES = {
    "screening": ScreenedFixes,
    "positions": LatestPositions,
    "proximity": ProximityAlerts,
    "encounters": LiveEncounters,
    "silence": SilenceAlerts,
    "trips": Trips,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keelgap").setLevel(logging.INFO)
    return options.run(spark or session.session_builder().getOrCreate(), options) or 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Find encounters in daily files and write results.txt and a map. Exit with 1 if none exist."""
    settings = _settings(options)
    if options.from_archive:
        archive = DailyArchive(spark, options.pattern)
        reports = archive.reports(settings.first_day, settings.last_day)
    else:
        reader = read_by_header if options.by_header else read_reports
        reports = reader(spark, options.pattern, options.decimal_comma)
    result = collision_job.run_on(reports, options.output, settings)
    print(f"{result.n_cleaned:,} fixes after cleaning")
    if not result.found:
        print(
            f"No two vessels came within {options.metres:g} m; no report.",
            file=sys.stderr,
        )
        return EXIT_NO_RESULTS
    print(*result.report_lines, sep="\n")
    return 0


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a dataset's events, map layers, voyages and validated lines, with a manifest."""
    manifest = publication.publish_all(
        spark, options.data_dir, options.output, _settings(options)
    )
    manifest.show(truncate=False)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new daily files into a typed table partitioned by day."""
    n_new_files = DailyArchive(spark, options.output).load(
        options.pattern, options.decimal_comma
    )
    print(f"{n_new_files:,} new files")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge late-arriving data into a stored copy of the fixes and refresh its encounters."""
    fix_store = FixStore(spark, f"{options.output}/fixes")
    fix_store.create(read_parquet(spark, options.fixes, "fixes"))
    fix_store.apply(read_parquet(spark, options.deliveries, "late_fixes"))
    EncounterStore(fix_store.table, options.output, _settings(options)).refresh()


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert static reports into the vessel register."""
    reports = read_parquet(spark, options.reports, "static_reports")
    VesselRegister(spark, options.output).load(reports)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream daily files from a directory and append their valid fixes to a table."""
    ingest.start_ingest_stream(
        spark,
        options.inbox,
        options.output,
        options.every,
        options.decimal_comma,
        options.batch_bytes,
    ).awaitTermination()


def _live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain a streaming table from Parquet fixes arriving in a directory."""
    table = _STREAMING_TABLES[options.table](spark, options.output, _settings(options))
    fix_stream = replay.stream_fixes(spark, options.inbox, options.batch_bytes)
    table.start(fix_stream, options.every).awaitTermination()


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain rolling counts per watch area from Parquet fixes arriving in a directory."""
    table = AreaCounts(
        spark, options.output, read_parquet(spark, options.areas, "watch_areas")
    )
    fix_stream = replay.stream_fixes(spark, options.inbox, options.batch_bytes)
    table.start(fix_stream, options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a data directory and show the first rows or write the full result."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keelgap", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    search_parser = _build_search_parser()
    file_parser = _build_file_parser()
    stream_parser = _build_stream_parser()
    choices = {"table": list(_STREAMING_TABLES), "name": list(QUERIES)}
    for handler, arguments, parents in (
        (_report, ("pattern", "output"), [search_parser, file_parser]),
        (_publish, ("data_dir", "output"), [search_parser]),
        (_archive, ("pattern", "output"), [file_parser]),
        (_merge, ("fixes", "deliveries", "output"), [search_parser]),
        (_register, ("reports", "output"), []),
        (_ingest, ("inbox", "output"), [file_parser, stream_parser]),
        (_live, ("table", "inbox", "output"), [search_parser, stream_parser]),
        (_count, ("areas", "inbox", "output"), [stream_parser]),
        (_query, ("name", "data_dir"), []),
    ):
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            arg_choices = choices.get(argument)
            help_text = f"one of: {', '.join(arg_choices)}" if arg_choices else None
            subparser.add_argument(
                argument, metavar=argument, choices=arg_choices, help=help_text
            )
    subparsers.choices["report"].add_argument(
        "--from-archive",
        action="store_true",
        help="the pattern is the folder of an archive",
    )
    subparsers.choices["report"].add_argument(
        "--by-header",
        action="store_true",
        help="find each file's columns by their titles",
    )
    subparsers.choices["query"].add_argument(
        "--output", help="new folder to write Parquet to"
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _build_search_parser() -> argparse.ArgumentParser:
    area = DEFAULTS.area
    parse_date = date.fromisoformat
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--centre",
        nargs=2,
        type=float,
        metavar=("LAT", "LON"),
        default=(area.lat, area.lon),
    )
    parser.add_argument("--radius-nm", type=float, default=area.radius_km / KM_PER_NM)
    parser.add_argument("--first-day", type=parse_date, default=DEFAULTS.first_day)
    parser.add_argument("--last-day", type=parse_date, default=DEFAULTS.last_day)
    parser.add_argument("--metres", type=float, default=DEFAULTS.contact.metres)
    parser.add_argument("--seconds", type=int, default=DEFAULTS.contact.seconds)
    parser.add_argument("--top", type=int, default=DEFAULTS.top_n)
    return parser


def _build_file_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--decimal-comma", action="store_true", help='read "57,87" as 57.87'
    )
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop when all is read"
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        area=SearchArea(
            *options.centre, radius_km=round(options.radius_nm * KM_PER_NM, 9)
        ),
        first_day=options.first_day,
        last_day=options.last_day,
        contact=Reach(options.metres, options.seconds),
        top_n=options.top,
    )
