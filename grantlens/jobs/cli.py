"""Command-line interface: ``python -m grantlens <command> ...``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from grantlens.directory.ingest import DirectoryListing
from grantlens.jobs.dashboard import refresh_datasets
from grantlens.jobs.refresh import refresh
from grantlens.options import DEFAULT_MEMBER_LIMIT, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.registry import all_queries
from grantlens.session import get_session
from grantlens.sinks import SchemaDestination
from grantlens.sources import Sources
from grantlens.sources.schemas import CATALOG_TABLES
from grantlens.sources.tables import DEFAULT_INFORMATION_SCHEMA
from grantlens.sources.validation import validate

log = logging.getLogger(__name__)

ALL_CATALOGS = "*"
VALIDATION_TABLE = "grant_source_counts"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Arguments are validated before a Spark session starts or anything is written."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.command == "query"
        and "data_dir" in _get_query_parameters(arguments.name)
        and not arguments.source_folder
    ):
        parser.error(f"{arguments.name} reads files, and needs --source-folder")
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("grantlens").setLevel(logging.INFO)
        spark = get_session(f"grantlens {arguments.command}")
    arguments.run(spark, arguments)


def result_table_name(query_name: str) -> str:
    """Return the name of the table that the ``query`` command writes its result to."""
    return f"{query_name}_result"


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalogs = arguments.audit_catalogs
    destination = _build_destination(spark, arguments)
    log.info(
        "auditing %s into %s",
        "all catalogs" if catalogs is None else catalogs,
        destination,
    )
    options = dataclasses.replace(_options(arguments), catalogs=catalogs)
    refresh(
        Audit(_sources(spark, arguments), options),
        destination,
        arguments.mode,
        arguments.run_id,
    )


def _run_dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    refresh_datasets(_build_destination(spark, arguments))


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sources = _sources(spark, arguments)
    sources.verify(["dir_pages"])
    listing = DirectoryListing(sources["dir_pages"])
    listing.write(_build_destination(spark, arguments), listing.tables())


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sources = _sources(spark, arguments)
    sources.verify(CATALOG_TABLES if arguments.validate else [])
    query = all_queries()[arguments.name]
    destination = _build_destination(spark, arguments)
    available_kwargs = {
        "data": sources,
        "data_dir": arguments.source_folder,
        "options": _options(arguments),
        "destination": destination,
        "folder": arguments.folder,
    }
    result_df = query(
        spark,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in _get_query_parameters(arguments.name)
        },
    )
    if arguments.validate:
        for counts in destination.write(
            VALIDATION_TABLE, validate(sources, destination)
        ).collect():
            log.info("validated %s", counts.asDict())
    destination.write(result_table_name(arguments.name), result_df)


def _get_query_parameters(query_name: str) -> list[str]:
    return list(inspect.signature(all_queries()[query_name]).parameters)


def _sources(spark: SparkSession, arguments: argparse.Namespace) -> Sources:
    if arguments.source_folder:
        return Sources.from_folder(spark, arguments.source_folder)
    if arguments.source_schema:
        return Sources.from_catalog(
            spark, arguments.source_schema, arguments.source_schema
        )
    return Sources.from_catalog(
        spark, arguments.directory_schema, arguments.information_schema
    )


def _options(arguments: argparse.Namespace) -> AuditOptions:
    return AuditOptions(
        workspace_id=arguments.workspace_id,
        lookup_workspace_groups=arguments.workspace_groups,
        member_limit=None if arguments.all_members else arguments.member_limit,
    )


def _build_destination(
    spark: SparkSession, arguments: argparse.Namespace
) -> SchemaDestination:
    return SchemaDestination(
        spark,
        arguments.output_catalog,
        arguments.output_schema,
        arguments.output_location,
    )


def _parse_catalog_list(text: str) -> list[str] | None:
    """Split a comma-separated catalog list without trimming, since a name may begin or end with a space."""
    return None if text == ALL_CATALOGS else [name for name in text.split(",") if name]


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output-catalog", required=True, help="catalog of the tables to write"
    )
    output_parser.add_argument(
        "--output-schema", required=True, help="schema of the tables to write"
    )
    output_parser.add_argument(
        "--output-location", help="where to keep that schema if it has to be made"
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source-folder", help="folder with all source tables as Parquet"
    )
    source_group.add_argument(
        "--source-schema", help="schema with all source tables, as tables or views"
    )
    source_group.add_argument(
        "--directory-schema", help="schema with the directory tables"
    )
    source_parser.add_argument(
        "--information-schema",
        default=DEFAULT_INFORMATION_SCHEMA,
        help="goes with --directory-schema",
    )

    audit_parser = argparse.ArgumentParser(add_help=False)
    audit_parser.add_argument(
        "--workspace-id",
        required=True,
        type=int,
        help="whose default groups to recognise",
    )
    audit_parser.add_argument(
        "--workspace-groups",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="look those groups up",
    )
    limit_group = audit_parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--member-limit",
        type=int,
        default=DEFAULT_MEMBER_LIMIT,
        help="entries read per group",
    )
    limit_group.add_argument(
        "--all-members", action="store_true", help="read every entry of every group"
    )

    parser = argparse.ArgumentParser(
        prog="grantlens", description="Audit who can read and write each table."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparser = subparsers.add_parser(
        "refresh",
        parents=[output_parser, source_parser, audit_parser],
        help="write the five audit tables",
    )
    subparser.add_argument(
        "--audit-catalogs",
        required=True,
        type=_parse_catalog_list,
        help=f"names between commas, or {ALL_CATALOGS} for all",
    )
    subparser.add_argument(
        "--mode", choices=["overwrite", "append"], default="overwrite"
    )
    subparser.add_argument(
        "--run-id", help="an append that is repeated under one id adds its rows once"
    )
    subparser.set_defaults(run=_run_refresh)

    subparser = subparsers.add_parser(
        "dashboard", parents=[output_parser], help="recompute the dashboard's datasets"
    )
    subparser.set_defaults(run=_run_dashboard)

    subparser = subparsers.add_parser(
        "ingest",
        parents=[output_parser, source_parser],
        help="make directory tables from raw pages",
    )
    subparser.set_defaults(run=_run_ingest)

    subparser = subparsers.add_parser(
        "query",
        parents=[output_parser, source_parser, audit_parser],
        help="run a query and write <name>_result",
    )
    subparser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--validate",
        action="store_true",
        help="also count and write the offending source rows",
    )
    subparser.add_argument(
        "--folder",
        help="for the exports, checkpoints and running tables of some queries",
    )
    subparser.set_defaults(run=_run_query)
    return parser
