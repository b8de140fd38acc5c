"""Predefined queries that run the jobs that write audit tables.

If no ``destination`` is given, they write to a new schema in the shared folder.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantlens.changes import log as change_log
from grantlens.directory.ingest import with_directory_from_pages
from grantlens.jobs import cli, refresh
from grantlens.jobs.dashboard import refresh_datasets
from grantlens.model import READ_TABLE_NAME, WRITE_TABLE_NAME
from grantlens.operators.staging import checkpoint, run_concurrently
from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.resolution import SuppliedMaps
from grantlens.session import new_output_path
from grantlens.sinks import Destination, SchemaDestination
from grantlens.sinks.destinations import (
    SESSION_CATALOG,
    destination_or_default,
    generate_schema_name,
)
from grantlens.sources import Data, Sources
from grantlens.sources.schemas import CATALOG_TABLES, DIRECTORY_TABLES
from grantlens.sources.tables import catalog_table_name


def direct_catalog_privileges(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Write the direct grants on each catalog, with grantees resolved to principals."""
    audit = Audit(Sources.of(spark, data), options, ["catalog"])
    return refresh.write_direct_table(
        audit, "catalog", refresh.RefreshRun(destination_or_default(destination, spark))
    )


def direct_schema_privileges(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Write the direct grants on each schema, with grantees resolved to principals."""
    audit = Audit(Sources.of(spark, data), options, ["schema"])
    return refresh.write_direct_table(
        audit, "schema", refresh.RefreshRun(destination_or_default(destination, spark))
    )


def direct_table_privileges(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Write the direct grants on each table, with grantees resolved to principals."""
    audit = Audit(Sources.of(spark, data), options, ["table"])
    return refresh.write_direct_table(
        audit, "table", refresh.RefreshRun(destination_or_default(destination, spark))
    )


def table_read_access(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Write the users and service principals with effective read access to each table."""
    audit = Audit(Sources.of(spark, data), options)
    return destination_or_default(destination, spark).write(
        READ_TABLE_NAME, audit.read_access()
    )


def table_write_access(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Write the users and service principals with effective write access to each table."""
    audit = Audit(Sources.of(spark, data), options)
    return destination_or_default(destination, spark).write(
        WRITE_TABLE_NAME, audit.write_access()
    )


def audit_from_directory_pages(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Write both access tables, parsing the directory from its raw pages."""
    destination = destination_or_default(destination, spark)
    sources = with_directory_from_pages(Sources.of(spark, data), quarantine=destination)
    return refresh.write_access_tables(
        Audit(sources, options), refresh.RefreshRun(destination)
    )


def refresh_audit_tables(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Overwrite all five audit tables and return a summary."""
    destination = destination_or_default(destination, spark)
    refresh.refresh(Audit(Sources.of(spark, data), options), destination)
    return refresh.summary(destination)


def refresh_listed_catalogs(
    spark: SparkSession,
    data_dir: str,
    options: AuditOptions = EXAMPLE_OPTIONS,
    catalogs: str = "main,system, sandbox,retired_mart,main",
) -> DataFrame:
    """Refresh exactly the catalogs in a comma-separated list via the CLI, and return a summary."""
    arguments = [
        "refresh",
        f"--audit-catalogs={catalogs}",
        f"--source-folder={data_dir}",
    ]
    return refresh.summary(_run_command(spark, arguments, options))


def reports_from_catalog_tables(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    report: str = "access_rollup",
) -> DataFrame:
    """Save the sources as catalog tables and run a report before and after replaying the grant change log."""
    sources = Sources.of(spark, data)
    source_schema = SchemaDestination.unnamed(spark)
    table_names = [*CATALOG_TABLES, *DIRECTORY_TABLES]
    run_concurrently(
        spark,
        *(
            partial(source_schema.write, catalog_table_name(name), sources[name])
            for name in table_names
        ),
    )

    def run_report(run_no: int) -> DataFrame:
        destination = _run_command(
            spark,
            ["query", report, f"--source-schema={source_schema}", "--validate"],
            options,
        )
        return destination.read(cli.result_table_name(report)).selectExpr(
            f"{run_no} AS run_no", "*"
        )

    before_df = run_report(1)
    updated_grants_df = change_log.replay_changes(
        sources["table_privileges"], sources["privilege_changes"]
    )
    source_schema.write(
        "table_privileges", updated_grants_df.selectExpr("*", "string(NULL) AS grantor")
    )
    return before_df.unionByName(run_report(2))


def refresh_after_stop(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
    initial_catalogs: Sequence[str] = ("main",),
) -> DataFrame:
    """Simulate recovery: interrupt a refresh after the direct grant tables, rerun it, and summarise both states."""
    destination = destination_or_default(destination, spark)

    def summarise_phase(phase: str) -> DataFrame:
        return refresh.summary(destination).selectExpr(f"'{phase}' AS phase", "*")

    initial_audit = Audit(
        Sources.of(spark, data), replace(options, catalogs=initial_catalogs)
    )
    refresh.refresh(initial_audit, destination)

    refresh_steps = refresh.iter_refresh_steps(
        initial_audit.with_options(options), destination
    )
    next(refresh_steps)
    refresh_steps.close()
    stopped_summary_df = checkpoint(summarise_phase("stopped"))

    refresh.refresh(Audit(Sources.of(spark, data), options), destination)
    return stopped_summary_df.unionByName(summarise_phase("restarted"))


def append_audit_runs(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
    initial_catalogs: Sequence[str] = ("main", "sandbox"),
    append_ignored_catalogs: Sequence[str] = ("main",),
) -> DataFrame:
    """Build the audit tables with an overwrite run followed by an append run, and return a summary."""
    destination = destination_or_default(destination, spark)
    initial_audit = Audit(
        Sources.of(spark, data), replace(options, catalogs=initial_catalogs)
    )
    refresh.refresh(initial_audit, destination)
    append_options = replace(
        options,
        catalogs=None,
        ignored_catalogs=[*options.ignored_catalogs, *append_ignored_catalogs],
    )
    refresh.refresh(
        initial_audit.with_options(append_options), destination, mode="append"
    )
    return refresh.summary(destination)


def refresh_dashboard(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
) -> DataFrame:
    """Refresh the audit tables, then the dashboard datasets, and return the per-catalog overview."""
    destination = destination_or_default(destination, spark)
    refresh.refresh(Audit(Sources.of(spark, data), options), destination)
    return refresh_datasets(destination)


def _run_command(
    spark: SparkSession, arguments: Sequence[str], options: AuditOptions
) -> Destination:
    """Run a CLI command against a new output schema, and return that schema as a destination."""
    schema_name = generate_schema_name()
    common_arguments = [
        f"--output-catalog={SESSION_CATALOG}",
        f"--output-schema={schema_name}",
        f"--output-location={new_output_path(spark, 'schema')}",
        f"--workspace-id={options.workspace_id}",
        (
            "--workspace-groups"
            if options.lookup_workspace_groups
            else "--no-workspace-groups"
        ),
        (
            "--all-members"
            if options.member_limit is None
            else f"--member-limit={options.member_limit}"
        ),
    ]
    cli.main([*arguments, *common_arguments], spark)
    return SchemaDestination(spark, SESSION_CATALOG, schema_name)
