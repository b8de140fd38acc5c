"""Entry points for running streaming jobs over a folder of source tables.

Each job processes the available files, stops, and returns its output table. Passing the same ``folder``
again resumes from its checkpoints; omitting it starts a new run under the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.session import new_output_path
from grantlens.sinks import SchemaDestination
from grantlens.sources import Sources
from grantlens.streaming import alerts, audit_tables, directory, monitoring
from grantlens.streaming.runtime import read_source_stream


def stream_direct_table_grants(
    spark: SparkSession,
    data_dir: str,
    options: AuditOptions = EXAMPLE_OPTIONS,
    folder: str | None = None,
) -> DataFrame:
    """Resolve table grants as they arrive and append them to the direct-grant table."""
    grants = read_source_stream(spark, data_dir, "table_privileges")
    sources = Sources.from_folder(spark, data_dir)
    return audit_tables.direct_grants(
        grants, sources, options, _folder_or_default(folder, spark)
    ).catch_up()


def stream_write_access(
    spark: SparkSession,
    data_dir: str,
    options: AuditOptions = EXAMPLE_OPTIONS,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally update effective write access as table grants arrive."""
    grants = read_source_stream(spark, data_dir, "table_privileges")
    sources = Sources.from_folder(spark, data_dir)
    return audit_tables.write_access(
        grants, sources, options, _folder_or_default(folder, spark)
    ).catch_up()


def stream_access_tables(
    spark: SparkSession,
    data_dir: str,
    options: AuditOptions = EXAMPLE_OPTIONS,
    folder: str | None = None,
    destination: SchemaDestination | None = None,
) -> DataFrame:
    """Update effective read and write access from the change log, publishing views to ``destination`` if given."""
    changes = read_source_stream(spark, data_dir, "privilege_changes")
    audit = Audit.of_folder(spark, data_dir, options)
    job = audit_tables.access_tables(changes, audit, _folder_or_default(folder, spark))
    if destination:
        job.table.publish(destination)
    return job.catch_up()


def stream_directory_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest directory pages as they arrive, keeping the first record for each ID."""
    pages = read_source_stream(spark, data_dir, "dir_pages")
    return directory.first_sightings(
        pages, _folder_or_default(folder, spark)
    ).catch_up()


def stream_current_grants(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the current state of every changed grant."""
    changes = read_source_stream(spark, data_dir, "privilege_changes")
    return monitoring.current_grants(
        changes, _folder_or_default(folder, spark)
    ).catch_up()


def stream_grant_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain hourly counts of grants, revokes and grantees per catalog."""
    changes = read_source_stream(spark, data_dir, "privilege_changes")
    return monitoring.hourly_activity(
        changes, _folder_or_default(folder, spark)
    ).catch_up()


def stream_change_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect sessions in which one actor changes many privileges in quick succession."""
    changes = read_source_stream(spark, data_dir, "privilege_changes")
    return monitoring.bursts(changes, _folder_or_default(folder, spark)).catch_up()


def stream_short_lived_grants(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on privileges granted and revoked within an hour, which a daily audit would miss."""
    changes = read_source_stream(spark, data_dir, "privilege_changes")
    return alerts.short_lived_grants(
        changes, _folder_or_default(folder, spark)
    ).catch_up()


def stream_self_grants(
    spark: SparkSession,
    data_dir: str,
    options: AuditOptions = EXAMPLE_OPTIONS,
    folder: str | None = None,
) -> DataFrame:
    """Alert when someone grants a privilege to themselves or to a group they belong to."""
    changes = read_source_stream(spark, data_dir, "privilege_changes")
    sources = Sources.from_folder(spark, data_dir)
    return alerts.self_grants(
        changes, sources, options, _folder_or_default(folder, spark)
    ).catch_up()


def stream_last_use(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track read and write counts and their latest timestamps per principal name and table."""
    access_log = read_source_stream(spark, data_dir, "table_access_log")
    return monitoring.last_uses(
        access_log, _folder_or_default(folder, spark)
    ).catch_up()


def _folder_or_default(folder: str | None, spark: SparkSession) -> str:
    return folder or new_output_path(spark, "stream")
