"""Predefined jobs for the change log.

If no ``destination`` or ``folder`` is given, output is written to a new path in shared storage.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from grantlens.changes import history, impact, log
from grantlens.changes.incremental import AccessTables
from grantlens.changes.ledger import GrantStateTable
from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.session import new_output_path
from grantlens.sinks.destinations import (
    Destination,
    SchemaDestination,
    destination_or_default,
)
from grantlens.sources import Data, Sources

# Midpoint of the example account's change log.
EXAMPLE_TIMESTAMP = datetime(2025, 3, 16, tzinfo=UTC)


def apply_grant_changes(
    spark: SparkSession, data: Data, folder: str | None = None
) -> DataFrame:
    """Merge the change log into the grant state table and return the grants currently held."""
    sources = Sources.of(spark, data)
    state_table = GrantStateTable(spark, folder or new_output_path(spark, "ledger"))
    state_table.load(sources["table_privileges"])
    state_table.apply(state_table.next_batch, sources["privilege_changes"])
    return state_table.held()


def incremental_access_refresh(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    folder: str | None = None,
    cuts: Sequence[datetime] = (EXAMPLE_TIMESTAMP,),
    destination: SchemaDestination | None = None,
) -> DataFrame:
    """Load both access tables, then apply the change log in batches split on ``logged_at`` at ``cuts``.

    If ``folder`` contains a previous run, new changes are merged as one additional batch. The tables are
    published as views in ``destination``, if given.
    """
    audit = Audit(Sources.of(spark, data), options)
    access_tables = AccessTables(audit, folder or new_output_path(spark, "access"))
    access_tables.load()
    if destination:
        access_tables.publish(destination)
    for changes in log.split_log_into_batches(
        audit.sources["privilege_changes"], () if access_tables.next_batch else cuts
    ):
        access_tables.apply(access_tables.next_batch, changes)
    return access_tables.read()


def access_diff(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the principals who gained or lost read or write access through the logged changes."""
    sources = Sources.of(spark, data)
    return impact.access_diff(sources, options, sources["privilege_changes"])


def grant_history(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Write the validity periods of each table grant."""
    sources = Sources.of(spark, data)
    periods = history.build_grant_periods(
        sources["table_privileges"], sources["privilege_changes"]
    )
    return destination_or_default(destination, spark).write("grant_history", periods)


def ineffective_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Return no-op changes: grants of privileges already held and revokes of privileges not held."""
    sources = Sources.of(spark, data)
    return history.find_ineffective_changes(
        sources["table_privileges"], sources["privilege_changes"]
    )


def access_surviving_revokes(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return revokes after which a principal retained access, with the grantees that still provided it."""
    return impact.surviving_access(Sources.of(spark, data), options)
