"""Command-line interface. Input directories are partitioned by country, as country_id=N.

Load commands exit with the highest exit code across all countries. Every command exits with 1 on an error.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comarca import queries
from comarca.plans import daily, landing, star
from comarca.plans.lake import Lake
from comarca.plans.reports import dashboards
from comarca.plans.sql_warehouse import SqlWarehouse
from comarca.plans.staging import read_staging, read_staging_csv
from comarca.plans.warehouse import Warehouse, validate
from comarca.session import build_session
from comarca.sources import filesystem
from comarca.sources.datasets import COUNTRY_COL, SCHEMAS, Tables
from comarca.sources.downloads import Downloads, read_downloads
from comarca.sources.jdbc import SETTINGS_PREFIX, Database
from comarca.sources.records import RecordReader
from comarca.streaming import jobs
from comarca.streaming.inbox import FileStreamSource

logger = logging.getLogger(__name__)


def _read_stored_table(lake: Lake, spec: star.TableSpec) -> DataFrame:
    table = Warehouse(lake).table(spec)
    filesystem.require_paths(lake.spark, table.path)
    return table.read()


# Maps each streaming job's name to its input dataset and a factory that takes the lake and the CLI arguments.
STREAMS = {
    jobs.PopulationStagingJob.name: (
        "raw_population",
        lambda lake, args: jobs.PopulationStagingJob(lake, repairs=args.repairs),
    ),
    jobs.PopulationFactJob.name: (
        "staged_population",
        lambda lake, _: jobs.PopulationFactJob(lake),
    ),
    jobs.DeathsDashboardJob.name: (
        "staged_deaths",
        lambda lake, _: jobs.DeathsDashboardJob(
            lake, _read_stored_table(lake, star.DIM_PROVINCE)
        ),
    ),
    jobs.PopulationCorrectionsJob.name: (
        "population_updates",
        lambda lake, _: jobs.PopulationCorrectionsJob(
            Warehouse(lake), _read_stored_table(lake, star.DIM_MUNICIPALITY)
        ),
    ),
    jobs.UpdateMonitorJob.name: (
        "population_updates",
        lambda lake, _: jobs.UpdateMonitorJob(
            lake, _read_stored_table(lake, star.DIM_MUNICIPALITY)
        ),
    ),
}


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time to the driver."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _finalize_run(totals_df: DataFrame, lake: Lake) -> int:
    dashboards.publish(
        totals_df.selectExpr(
            COUNTRY_COL, "IF(exit_code = 0, 'loaded', 'failed') AS status"
        ),
        Warehouse(lake),
    )
    _print_rows(totals_df.orderBy("exit_code", COUNTRY_COL))
    return totals_df.selectExpr("coalesce(max(exit_code), 0)").first()[0]


def _get_downloads(spark: SparkSession, args: argparse.Namespace) -> Downloads:
    reader = RecordReader(
        landing.SOURCE_SEPARATOR, args.encoding, "," if args.decimal_comma else "."
    )
    downloads = read_downloads(spark, args.downloads, reader)
    for file in downloads.catalog.filter("problem IS NOT NULL").toLocalIterator():
        logger.warning(
            "Country %d: %s is not landed (%s)",
            file.country_id,
            file.download,
            file.problem,
        )
    return downloads


def _read_staging_tables(lake: Lake, args: argparse.Namespace) -> Tables:
    return read_staging_csv(lake) if args.csv else read_staging(lake)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land downloaded text files and workbooks, clean them, load the warehouse and publish the dashboards."""
    lake = Lake(spark, args.lake, args.namespace)
    geography_scan = landing.read_external(
        lake, args.geography, "geography", args.encoding
    )
    totals_df = daily.run_from_downloads(
        _get_downloads(spark, args),
        geography_scan,
        lake,
        decimal_comma=args.decimal_comma,
    )
    return _finalize_run(totals_df, lake)


def _run_land(spark: SparkSession, args: argparse.Namespace) -> int:
    """Only land the downloads, overwriting the previous version of each."""
    _print_rows(
        landing.land_downloads(_get_downloads(spark, args), Lake(spark, args.lake))
        .groupBy("status")
        .count()
    )
    return 0


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the daily pipeline from files already landed in the lake, or from CSV files landed by another program."""
    lake = Lake(spark, args.lake, args.namespace)
    if args.repairs and not args.landed:
        raise SystemExit(
            "--repairs would damage the lake's own files, which are landed as text."
        )
    scans = {
        "geography": landing.read_external(
            lake, args.geography, "geography", args.encoding
        )
    }
    if not args.landed:
        return _finalize_run(
            daily.run_from_landed(
                scans["geography"], lake, decimal_comma=args.decimal_comma
            ),
            lake,
        )
    scans |= {
        name: landing.read_external(lake, args.landed, name, args.encoding)
        for name in landing.FILE_PATTERNS
    }
    raw_tables, unusable_files = (
        dict(zip(scans, tables)) for tables in zip(*scans.values())
    )
    options = {"repairs": args.repairs, "decimal_comma": args.decimal_comma}
    return _finalize_run(
        daily.run_from_raw(raw_tables, lake, unusable_files=unusable_files, **options),
        lake,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Only validate the lake's staging data, load the warehouse and publish the dashboards."""
    lake = Lake(spark, args.lake, args.namespace)
    return _finalize_run(
        daily.run_from_staging(_read_staging_tables(lake, args), lake), lake
    )


def _run_load_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the lake's staging data and load it into the database in spark.comarca.jdbc.url."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url, for example with --conf.")
    validated = validate(_read_staging_tables(Lake(spark, args.lake), args))
    warehouse = SqlWarehouse(database, args.namespace)
    if conflicting_countries := warehouse.load(validated, append=args.append):
        logger.warning(
            "Not appended, since keys of theirs are stored already: countries %s",
            conflicting_countries,
        )
    _print_rows(warehouse.control_totals())
    all_loaded = (
        not conflicting_countries
        and validated.findings.filter("status != 'loaded'").isEmpty()
    )
    return daily.RunExitCode.LOADED if all_loaded else daily.RunExitCode.NOT_LOADED


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job over the Parquet files added to a directory since its last run."""
    dataset, job_factory = STREAMS[args.job]
    job = job_factory(Lake(spark, args.lake, args.namespace), args)
    FileStreamSource(args.inbox, SCHEMAS[dataset]).start(
        job, args.every
    ).awaitTermination()
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query over a directory of Parquet datasets."""
    query = queries.by_name()[args.name]
    if args.lake and "lake_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} keeps nothing in a lake.")
    result_df = query(
        spark, args.data, **({"lake_dir": args.lake} if args.lake else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _print_rows(result_df)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="comarca", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_cmd = add_command("daily", _run_daily)
    land_cmd = add_command("land", _run_land)
    rebuild_cmd = add_command("rebuild", _run_rebuild)
    load_cmd = add_command("load", _run_load)
    load_sql_cmd = add_command("load-sql", _run_load_sql)
    stream_cmd = add_command("stream", _run_stream)
    query_cmd = add_command("query", _run_query)
    for cmd in (daily_cmd, land_cmd, rebuild_cmd, load_cmd, load_sql_cmd, stream_cmd):
        cmd.add_argument(
            "--lake", required=True, help="the folder for everything that is written"
        )
        cmd.add_argument(
            "--namespace",
            default="dw",
            help="the database or schema of the warehouse tables",
        )
    for cmd in (daily_cmd, land_cmd, rebuild_cmd):
        cmd.add_argument(
            "--encoding", default="UTF-8", help="the encoding of the text files"
        )
        cmd.add_argument(
            "--decimal-comma",
            action="store_true",
            help="keep the fractions of shares such as 12,5",
        )
    for cmd in (daily_cmd, land_cmd):
        cmd.add_argument(
            "--downloads", required=True, help="the folder of downloaded files"
        )
    for cmd in (daily_cmd, rebuild_cmd):
        cmd.add_argument(
            "--geography",
            required=True,
            help="the folder of semicolon lookups of provinces",
        )
    for cmd in (rebuild_cmd, stream_cmd):
        cmd.add_argument(
            "--repairs",
            action="store_true",
            help="population files print their codes as 28.0",
        )
    for cmd in (load_cmd, load_sql_cmd):
        cmd.add_argument(
            "--csv",
            action="store_true",
            help="read the CSV copies of staging, with any edits",
        )
    load_sql_cmd.add_argument(
        "--append",
        action="store_true",
        help="clear nothing; a stored key refuses its country",
    )
    rebuild_cmd.add_argument(
        "--landed", help="a folder of comma files to read in place of the lake's own"
    )
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream_cmd.add_argument(
        "--every", help="keep running and poll at this interval, such as '5 minutes'"
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(queries.by_name()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument("--data", required=True, help="the folder of input datasets")
    query_cmd.add_argument(
        "--lake", help="the lake of a query that writes; a new one by default"
    )
    query_cmd.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise it is printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("comarca").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    return args.run(spark, args)
