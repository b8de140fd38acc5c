"""Audit tables updated incrementally from streaming table grants, with all other sources treated as static."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.changes.incremental import ACCESS_SCHEMA, AccessTables, IncrementalAudit
from grantlens.changes.log import filter_complete_grants
from grantlens.model import (
    DIRECT_TABLE_NAMES,
    GRANT_KEY,
    GRANTEE_COLUMNS,
    SOURCE_TABLE_KEY,
    TABLE_KEY,
    WRITE,
    WRITE_TABLE_NAME,
)
from grantlens.operators.staging import run_concurrently
from grantlens.options import AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.grants import Grants, to_grants
from grantlens.plans.resolution import GranteeMap, NameIndex, count_grants_by_grantee
from grantlens.sinks import AppendTable, KeyedTable
from grantlens.sinks.batches import COMPACT_EVERY
from grantlens.sources import Sources
from grantlens.streaming.runtime import Flow, StreamJob


def direct_grants(
    table_privileges: DataFrame, sources: Sources, options: AuditOptions, folder: str
) -> StreamJob:
    """Append each in-scope grant with its resolved principal, and quarantine grants with unresolved grantees."""
    spark = sources.spark
    table_name = DIRECT_TABLE_NAMES["table"]
    grants_df = to_grants(table_privileges, "table")
    resolved_schema = grants_df.withColumns(
        dict.fromkeys(GRANTEE_COLUMNS, F.lit(""))
    ).schema
    table = AppendTable(spark, f"{folder}/{table_name}", resolved_schema)
    quarantine = AppendTable(
        spark, f"{folder}/unresolved_table_grants", grants_df.schema
    )
    grant_scope = Grants(sources, options)
    name_index = NameIndex.of(sources, options).staged()

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        in_scope_df = grant_scope.in_scope(batch_df)
        grantee_map = GranteeMap(
            name_index.resolve(count_grants_by_grantee(in_scope_df))
        )
        resolved_df = grantee_map.attach(in_scope_df).withColumn(
            "grantee_key", F.col("grantee")
        )
        run_concurrently(
            spark,
            lambda: table.append(batch_id, resolved_df.select(*resolved_schema.names)),
            lambda: quarantine.append(
                batch_id, grantee_map.attach(in_scope_df, "anti")
            ),
        )

    return StreamJob(
        folder, [Flow(table_name, grants_df, write_batch)], table, quarantine
    )


def write_access(
    table_privileges: DataFrame,
    sources: Sources,
    options: AuditOptions,
    folder: str,
    compact_every: int = COMPACT_EVERY,
) -> StreamJob:
    """Incrementally maintain the write access table, starting from owner-only access.

    Grants are stored per grantee rather than per member, so the state is no larger than the input.
    Each batch recomputes its affected tables from all their grants so far, so privileges combine
    even when they arrive in different batches. Only the clusters containing those tables are read.
    """
    spark = sources.spark
    grants_df = filter_complete_grants(table_privileges).select(*GRANT_KEY)
    grant_state = KeyedTable(
        spark,
        f"{folder}/arrived_grants",
        grants_df.schema,
        GRANT_KEY,
        compact_every,
        SOURCE_TABLE_KEY,
    )
    table = KeyedTable(
        spark, f"{folder}/{WRITE_TABLE_NAME}", ACCESS_SCHEMA, TABLE_KEY, compact_every
    )
    audit = IncrementalAudit(
        Audit(sources.replacing(table_privileges=grant_state.read(before=0)), options)
    )
    if not table.is_loaded:
        table.load(audit.starting_access(WRITE))

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Duplicates collapse when the grants are aggregated, so there is no need to deduplicate before storing.
        affected_tables, _ = run_concurrently(
            spark,
            lambda: audit.tables_named_in(batch_df),
            lambda: grant_state.merge(batch_id, batch_df),
        )
        table.merge(
            batch_id,
            audit.access_to(
                affected_tables,
                grant_state.read(batch_id + 1, affected_tables.metrics["clusters"]),
                WRITE,
            ),
        )

    return StreamJob(folder, [Flow(WRITE_TABLE_NAME, grants_df, write_batch)], table)


def access_tables(
    changes_df: DataFrame, audit: Audit, folder: str, compact_every: int = COMPACT_EVERY
) -> StreamJob:
    """Incrementally maintain both access tables from the streaming change log, starting from a full ``audit``."""
    tables = AccessTables(audit, folder, compact_every)
    tables.load()
    return StreamJob(
        folder,
        [Flow("access_tables", changes_df, tables.apply)],
        tables,
        tables.ledger.rejected_changes,
    )
