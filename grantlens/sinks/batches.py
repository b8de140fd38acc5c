"""Parquet tables with exactly-once batch appends and upserts.

Batch n writes to the directory ``batch-n`` and is committed only once Spark writes its ``_SUCCESS`` marker.
A crash therefore leaves the table unchanged, and a replay overwrites the previous attempt. Batch IDs are
consecutive from 0, and a single writer is assumed. Every ``compact_every`` batches, those that can no
longer be replayed are compacted, so a reader never opens more than that many batch directories.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlens.functions.names import quote_identifier
from grantlens.operators.clustering import (
    CLUSTER_COLUMN,
    clustered_writer,
    cluster_pruning_filter,
)
from grantlens.operators.sieve import split_by_bloom_filter, bloom_filtered_join
from grantlens.operators.staging import Staged, stage
from grantlens.sinks.destinations import MARK_SUCCESS, SchemaDestination
from grantlens.storage import StoredPath

COMPACT_EVERY = 16


class _BatchFolders(ABC):
    # Name prefix of compacted directories. The directory with ID n holds batches before n.
    _merged_kind: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._spark = spark
        self._folder = StoredPath(spark, str(folder).rstrip("/"))
        self._schema = schema
        self._compact_every = compact_every
        self._views: list[tuple[SchemaDestination, str]] = []

    @property
    def next_batch(self) -> int:
        """The ID following the last committed batch."""
        compacted_ids, batch_ids = self._contents(math.inf)
        return max(compacted_ids, default=0) + len(batch_ids)

    def publish(self, destination: SchemaDestination, name: str) -> None:
        """Expose the table as a SQL view that is updated after each batch this instance commits."""
        self._views.append((destination, name))
        self._update_views()

    @abstractmethod
    def _compact(self, batch_id: int, batch_ids: list[int]) -> None:
        """Compact the batches in ``batch_ids``, which precede ``batch_id``."""

    @abstractmethod
    def _as_sql(self, compacted_ids: list[int], batch_ids: list[int]) -> list[str]:
        """Build the SQL queries whose union returns the current rows."""

    def _commit(self, batch_id: int, writer: DataFrameWriter) -> None:
        compacted_ids, batch_ids = self._contents(batch_id)
        if max(compacted_ids, default=0) + len(batch_ids) < batch_id:
            raise ValueError(
                f"batch {batch_id} cannot be written to {self._folder.location} before all earlier ones"
            )
        if len(batch_ids) >= self._compact_every:
            self._compact(batch_id, batch_ids)
        self._write("batch", batch_id, writer)
        self._update_views()

    def _update_views(self) -> None:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._schema
        )
        for destination, name in self._views:
            queries = self._as_sql(*self._contents(math.inf)) or [
                f"SELECT {null_columns} LIMIT 0"
            ]
            destination.define_view(name, " UNION ALL ".join(queries))

    def _contents(self, before: float) -> tuple[list[int], list[int]]:
        """Return the IDs of committed compactions up to ``before``, and of committed batches since the latest one."""
        markers = self._folder.matches(f"{self._merged_kind}-*/_SUCCESS")
        dir_ids = (
            int(marker.removeprefix(f"{self._merged_kind}-").partition("/")[0])
            for marker in markers
        )
        compacted_ids = sorted(dir_id for dir_id in dir_ids if dir_id <= before)

        def is_visible(batch_id: int) -> bool:
            return (
                batch_id < before
                and (self._folder / f"batch-{batch_id}/_SUCCESS").exists()
            )

        return compacted_ids, list(
            takewhile(is_visible, count(max(compacted_ids, default=0)))
        )

    def _location(self, kind: str, dir_id: int) -> str:
        return f"{self._folder.location}/{kind}-{dir_id}"

    def _select(
        self, columns: Sequence[str], kind: str, dir_ids: list[int]
    ) -> list[str]:
        return [
            f"SELECT {', '.join(columns)} FROM parquet.{quote_identifier(self._location(kind, n))}"
            for n in dir_ids
        ]

    def _write(self, kind: str, dir_id: int, writer: DataFrameWriter) -> None:
        writer.options(**MARK_SUCCESS).mode("overwrite").parquet(
            self._location(kind, dir_id)
        )

    def _read(self, kind: str, dir_ids: list[int], schema: StructType) -> DataFrame:
        if not dir_ids:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*columns)
        return self._spark.read.schema(schema).parquet(
            *(self._location(kind, dir_id) for dir_id in dir_ids)
        )


class AppendTable(_BatchFolders):
    """An append-only table. Each ``segment-n`` holds the batches written since the previous segment."""

    _merged_kind = "segment"

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows of one batch."""
        self._commit(batch_id, df.write)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows, or the table as it was just before batch ``before``."""
        segment_ids, batch_ids = self._contents(before)
        recent_df = self._read("batch", batch_ids, self._schema)
        return (
            self._read("segment", segment_ids, self._schema).unionByName(recent_df)
            if segment_ids
            else recent_df
        )

    def _compact(self, batch_id: int, batch_ids: list[int]) -> None:
        self._write(
            "segment", batch_id, self._read("batch", batch_ids, self._schema).write
        )

    def _as_sql(self, compacted_ids: list[int], batch_ids: list[int]) -> list[str]:
        return self._select(
            self._schema.names, "segment", compacted_ids
        ) + self._select(self._schema.names, "batch", batch_ids)


class KeyedTable(_BatchFolders):
    """A merge-on-read table in which the latest batch containing a key replaces all rows for that key.

    A batch writes only its changes, and each ``snapshot-n`` is the full table before batch n. A key may have
    multiple rows and must not be null. Setting ``cluster_by`` to a subset of the key columns lets readers
    skip most data outside the clusters they need.
    """

    _merged_kind = "snapshot"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: list[str],
        compact_every: int = COMPACT_EVERY,
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder, schema, compact_every)
        self._key = key
        self._cluster_by = cluster_by
        self._layout = (
            StructType([*schema])
            .add("_cleared", "boolean")
            .add("_batch", "long")
            .add(CLUSTER_COLUMN, "integer")
        )

    @property
    def is_loaded(self) -> bool:
        """Whether the table has an initial snapshot."""
        return bool(self._folder.matches("snapshot-*/_SUCCESS"))

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot, which holds the table's rows before batch 0."""
        self._write("snapshot", 0, self._writer(df.selectExpr(*self._schema.names)))
        self._update_views()

    def merge(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete any other keys listed in ``cleared``."""
        changes_df = df.selectExpr(*self._schema.names, "false AS _cleared")
        if cleared is not None:
            tombstones_df = cleared.selectExpr(*self._key, "true AS _cleared")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(
            batch_id, self._writer(changes_df.selectExpr("*", f"{batch_id}L AS _batch"))
        )

    def read(
        self, before: float = math.inf, clusters: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before batch ``before``.

        Rows outside ``clusters`` may be pruned. The changed keys are staged and sized first to avoid
        shuffling the snapshot.
        """
        snapshot_ids, batch_ids = self._contents(before)

        def read_pruned(kind: str, dir_ids: list[int]) -> DataFrame:
            return self._read(kind, dir_ids, self._layout).filter(
                cluster_pruning_filter(clusters if self._cluster_by else None)
            )

        if not batch_ids:
            return read_pruned("snapshot", snapshot_ids[-1:]).select(
                *self._schema.names
            )
        latest_df = (
            read_pruned("batch", batch_ids[-1:])
            .filter("NOT _cleared")
            .select(*self._schema.names)
        )
        if not snapshot_ids and len(batch_ids) == 1:
            return latest_df
        existing_df = read_pruned("snapshot", snapshot_ids[-1:])
        if len(batch_ids) > 1:
            existing_df = existing_df.unionByName(
                read_pruned("batch", batch_ids[:-1]).filter("NOT _cleared")
            )
        changed_keys = stage(
            read_pruned("batch", batch_ids).selectExpr(*self._named_keys()).distinct()
        )
        return (
            self._surviving(existing_df, changed_keys)
            .select(*self._schema.names)
            .unionByName(latest_df)
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by one batch."""
        return (
            self._read("batch", [batch_id], self._layout)
            .filter("NOT _cleared")
            .select(*self._schema.names)
        )

    def superseded(self) -> list[str]:
        """List the directories that readers and replays no longer need, for a retention job to delete."""
        snapshot_ids, _ = self._contents(math.inf)
        min_retained_id = snapshot_ids[-2] if len(snapshot_ids) > 1 else 0
        name_parts = [
            name.partition("-") for name in self._folder.matches("{batch,snapshot}-*")
        ]
        return [
            self._location(kind, int(dir_id))
            for kind, _, dir_id in name_parts
            if int(dir_id) < min_retained_id
        ]

    def _compact(self, batch_id: int, batch_ids: list[int]) -> None:
        self._write("snapshot", batch_id, self._writer(self.read(before=batch_id)))

    def _as_sql(self, compacted_ids: list[int], batch_ids: list[int]) -> list[str]:
        columns = self._schema.names
        if not batch_ids:
            return self._select(columns, "snapshot", compacted_ids[-1:])
        row_queries = self._select(
            [*columns, "false AS _cleared", "-1L AS _batch"],
            "snapshot",
            compacted_ids[-1:],
        )
        row_queries += self._select(
            [*columns, "_cleared", "_batch"], "batch", batch_ids
        )
        key_queries = self._select(self._named_keys(), "batch", batch_ids)
        return [
            f"SELECT {', '.join(columns)} FROM ({' UNION ALL '.join(row_queries)})"
            f" ANTI JOIN ({' UNION '.join(key_queries)}) ON {self._is_replaced()} WHERE NOT _cleared"
        ]

    def _surviving(self, existing_df: DataFrame, changed_keys: Staged) -> DataFrame:
        """Return the rows of ``existing_df`` whose key was not changed by a later batch.

        If ``changed_keys`` is too large to broadcast, a Bloom filter selects candidate rows. Candidates are
        checked per distinct key and batch, so only the few retained rows are shuffled in full.
        """
        is_replaced = F.expr(self._is_replaced())
        if changed_keys.is_small:
            return existing_df.join(changed_keys.hinted, is_replaced, "anti")
        keys = changed_keys.narrowed(*(f"_new_{name} AS {name}" for name in self._key))
        version_key = [*self._key, "_batch"]
        candidates_df, unchanged_df = split_by_bloom_filter(
            existing_df.fillna({"_batch": -1}), keys, self._key
        )
        retained = stage(
            candidates_df.select(*version_key)
            .distinct()
            .join(changed_keys.frame, is_replaced, "anti")
        )
        return unchanged_df.unionByName(
            bloom_filtered_join(candidates_df, retained, version_key, "semi")
        )

    def _named_keys(self) -> list[str]:
        return [
            *(f"{name} AS _new_{name}" for name in self._key),
            "_batch AS _named_in",
        ]

    def _is_replaced(self) -> str:
        return " AND ".join(
            [
                *(f"{name} = _new_{name}" for name in self._key),
                "nvl(_batch, -1) < _named_in",
            ]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return clustered_writer(df, self._cluster_by) if self._cluster_by else df.write
