"""Refresh the access tables incrementally by recomputing only the tables whose grants changed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from grantlens.changes.ledger import GrantStateTable
from grantlens.model import (
    ACCESS_COLUMNS,
    PRINCIPAL_OBJECT_KEY,
    READ,
    READ_TABLE_NAME,
    SCHEMA_KEY,
    TABLE_KEY,
    WRITE_TABLE_NAME,
)
from grantlens.operators.clustering import (
    CLUSTER_COLUMN,
    clustered_writer,
    collect_cluster_ids,
    cluster_pruning_filter,
)
from grantlens.operators.joins import union_all
from grantlens.operators.sieve import semi_join_by_keys, prefilter_by_keys
from grantlens.operators.staging import (
    Staged,
    checkpoint,
    computed_once,
    run_concurrently,
    stage,
)
from grantlens.plans import access
from grantlens.plans.audit import Audit
from grantlens.plans.bitmaps import ALL_BITMAP_AGGREGATES, TableBitmaps, merge_bitmaps
from grantlens.plans.grants import to_grants, object_columns
from grantlens.plans.resolution import GranteeMap
from grantlens.session import new_output_path
from grantlens.sinks import KeyedTable, SchemaDestination
from grantlens.sinks.batches import COMPACT_EVERY

ACCESS_SCHEMA = StructType(
    [
        StructField(
            name,
            ArrayType(StringType()) if name.endswith("_privilege") else StringType(),
        )
        for name in ACCESS_COLUMNS
    ]
)


class IncrementalAudit:
    """An audit that treats owners, schema access and group membership as static while table grants change.

    Owners and schema access are written once, clustered by key, so each batch reads only the relevant clusters.
    """

    def __init__(self, audit: Audit) -> None:
        self._audit = audit

    def starting_access(self, access_level: str) -> DataFrame:
        """Compute read or write access to all tables from the audit's initial table grants."""
        audit = self._audit
        schema_access, table_bitmaps = run_concurrently(
            audit.spark, lambda: self._open_schemas, lambda: audit.tables
        )
        return _compute_table_access(
            schema_access, table_bitmaps, audit.expanded, access_level
        )

    def tables_named_in(self, grants: DataFrame) -> Staged:
        """Stage the distinct in-scope tables in ``grants`` (table privilege rows), with their ``clusters``."""
        tables = self._audit.grants.in_scope(
            grants.selectExpr(*object_columns("table"))
        ).distinct()
        return stage(
            tables,
            clusters=collect_cluster_ids(TABLE_KEY),
            schema_clusters=collect_cluster_ids(SCHEMA_KEY),
        )

    def access_to(
        self, tables: Staged, table_privileges: DataFrame, access_level: str
    ) -> DataFrame:
        """Recompute access to ``tables`` (from ``tables_named_in``) using updated ``table_privileges``.

        The updated privileges may include new grantees.
        """
        audit = self._audit
        owners = self._owners.filter(
            cluster_pruning_filter(tables.metrics["clusters"])
        ).drop(CLUSTER_COLUMN)
        all_grants = to_grants(table_privileges, "table").unionByName(owners)
        grants = checkpoint(semi_join_by_keys(all_grants, tables, TABLE_KEY))
        table_bitmaps, members = run_concurrently(
            audit.spark,
            lambda: TableBitmaps(grants),
            lambda: audit.members_behind(grants),
        )
        schema_access = self._open_schemas.filter(
            cluster_pruning_filter(tables.metrics["schema_clusters"])
        )
        return _compute_table_access(
            prefilter_by_keys(schema_access, tables, SCHEMA_KEY),
            table_bitmaps,
            members,
            access_level,
        )

    @computed_once
    def _open_schemas(self) -> DataFrame:
        return self._stored(self._audit.open_schemas, SCHEMA_KEY)

    @computed_once
    def _owners(self) -> DataFrame:
        return self._stored(self._audit.grants.owners("table"), TABLE_KEY)

    def _stored(self, df: DataFrame, cluster_by: list[str]) -> DataFrame:
        folder = new_output_path(self._audit.spark, "standing")
        clustered_writer(df, cluster_by).parquet(folder)
        return self._audit.spark.read.parquet(folder)


class AccessTables:
    """The read and write access tables in one folder, along with the grant state table they are derived from.

    Every step is idempotent and safe to retry after a failure: a batch overwrites only its own output in
    each table, and depends only on the batches up to and including itself.
    """

    def __init__(
        self, audit: Audit, folder: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        self._sources = audit.sources
        self._standing = IncrementalAudit(audit)
        self.ledger = GrantStateTable(audit.spark, folder, compact_every)
        self.readers, self.writers = (
            KeyedTable(
                audit.spark, f"{folder}/{name}", ACCESS_SCHEMA, TABLE_KEY, compact_every
            )
            for name in (READ_TABLE_NAME, WRITE_TABLE_NAME)
        )

    @property
    def next_batch(self) -> int:
        """The id of the first batch that has not been committed to all tables."""
        return self.writers.next_batch

    def load(self) -> None:
        """Run the initial load from a full audit, skipping tables that already exist."""
        initial_grants = self._sources["table_privileges"]
        run_concurrently(
            self._sources.spark,
            self._load_access,
            lambda: self.ledger.load(initial_grants),
        )

    def publish(self, destination: SchemaDestination) -> None:
        """Publish both tables under their standard names as views that stay current after every batch."""
        self.readers.publish(destination, READ_TABLE_NAME)
        self.writers.publish(destination, WRITE_TABLE_NAME)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch of the change log, replacing the access rows of the affected tables."""
        changed_tables = self._standing.tables_named_in(
            self.ledger.apply(batch_id, changes)
        )
        current_grants = self.ledger.held(
            batch_id + 1, changed_tables.metrics["clusters"]
        )
        self.readers.merge(
            batch_id,
            self._standing.access_to(changed_tables, current_grants, READ),
            cleared=changed_tables.frame,
        )
        self.writers.merge(
            batch_id,
            access.filter_write_rows(self.readers.written_by(batch_id)),
            cleared=changed_tables.frame,
        )

    def read(self) -> DataFrame:
        """Return the union of the current rows of both tables."""
        return union_all(
            run_concurrently(self._sources.spark, self.readers.read, self.writers.read)
        )

    def _load_access(self) -> None:
        if not self.readers.is_loaded:
            self.readers.load(self._standing.starting_access(READ))
        if not self.writers.is_loaded:
            self.writers.load(access.filter_write_rows(self.readers.read(before=0)))


def _compute_table_access(
    schema_access: DataFrame,
    table_bitmaps: TableBitmaps,
    members: GranteeMap,
    access_level: str,
) -> DataFrame:
    """Compute table access, restricted by the stored ``schema_access``.

    A single shuffle serves both the privilege aggregation and the join with ``schema_access``.
    """
    merged_bitmaps = merge_bitmaps(
        table_bitmaps.supplied(members).repartition(*PRINCIPAL_OBJECT_KEY["schema"]),
        ALL_BITMAP_AGGREGATES,
    )
    return access.build_access_rows(
        access.behind(schema_access, merged_bitmaps), table_bitmaps, access_level
    )
