"""Maintain the current state of table grants by upserting batches of the change log."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantlens.changes import log
from grantlens.model import GRANT_KEY, SOURCE_TABLE_KEY
from grantlens.operators.clustering import collect_cluster_ids
from grantlens.operators.staging import run_concurrently, stage
from grantlens.sinks import AppendTable, KeyedTable
from grantlens.sinks.batches import COMPACT_EVERY
from grantlens.sources import SCHEMAS


class GrantStateTable:
    """Stores each grant's current state and the latest change applied to it.

    Revoked grants are kept as tombstones (``is_held`` is false). Without them, a late-arriving GRANT
    would restore a grant that a more recent REVOKE had removed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        self._spark = spark
        state_schema = StructType(
            [SCHEMAS["table_privileges"][name] for name in GRANT_KEY]
        )
        state_schema.add("is_held", "boolean").add("last_change_id", "long").add(
            "last_changed_at", "timestamp"
        )
        self._grants = KeyedTable(
            spark,
            f"{folder}/grants",
            state_schema,
            GRANT_KEY,
            compact_every,
            SOURCE_TABLE_KEY,
        )
        self.rejected_grants = AppendTable(
            spark, f"{folder}/rejected_grants", _quarantine_schema("table_privileges")
        )
        self.rejected_changes = AppendTable(
            spark, f"{folder}/rejected_changes", _quarantine_schema("privilege_changes")
        )

    def load(self, table_privileges: DataFrame) -> None:
        """Initialize the table from ``table_privileges``, unless it is already loaded."""
        if self._grants.is_loaded and self.rejected_grants.next_batch > 0:
            return
        initial_state = log.deduplicate_grants(table_privileges).selectExpr(
            "*",
            "true AS is_held",
            "bigint(NULL) AS last_change_id",
            "timestamp(NULL) AS last_changed_at",
        )
        run_concurrently(
            self._spark,
            lambda: self._grants.load(initial_state),
            lambda: self.rejected_grants.append(
                0, log.filter_incomplete_grants(table_privileges)
            ),
        )

    @property
    def next_batch(self) -> int:
        """The id of the first batch that has not been fully merged."""
        return min(self._grants.next_batch, self.rejected_changes.next_batch)

    def apply(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Merge one batch and return the new state of the upserted grants.

        A change is applied only if it is newer than the stored one, so duplicates and late arrivals are safe.
        """
        run_concurrently(
            self._spark,
            lambda: self._grants.merge(batch_id, self._decided(batch_id, changes)),
            lambda: self.rejected_changes.append(
                batch_id, self._newly_rejected(batch_id, changes)
            ),
        )
        return self._grants.written_by(batch_id)

    def held(
        self, before: float = math.inf, clusters: Collection[int] | None = None
    ) -> DataFrame:
        """Return the grants held now, or just before batch ``before``, each with its ``last_change_id``.

        Pass the ``clusters`` of specific tables to prune most other tables' grants from the scan.
        """
        return (
            self._grants.read(before, clusters)
            .filter("is_held")
            .select(*GRANT_KEY, "last_change_id")
        )

    def _decided(self, batch_id: int, changes: DataFrame) -> DataFrame:
        latest_changes = log.get_latest_changes(log.filter_valid_changes(changes))
        if batch_id == 0:
            return latest_changes
        incoming = stage(latest_changes, clusters=collect_cluster_ids(SOURCE_TABLE_KEY))
        stored_versions = (
            self._grants.read(batch_id, incoming.metrics["clusters"])
            .filter("last_change_id IS NOT NULL")
            .selectExpr(*GRANT_KEY, "struct(last_changed_at, last_change_id) AS stored")
        )
        return (
            incoming.frame.join(stored_versions, GRANT_KEY, "left")
            .filter(
                "stored IS NULL OR stored < struct(last_changed_at, last_change_id)"
            )
            .drop("stored")
        )

    def _newly_rejected(self, batch_id: int, changes: DataFrame) -> DataFrame:
        return (
            log.filter_invalid_changes(changes)
            .distinct()
            .join(self.rejected_changes.read(batch_id), "change_id", "anti")
        )


def _quarantine_schema(source_name: str) -> StructType:
    return StructType([*SCHEMAS[source_name]]).add("reason", "string")
