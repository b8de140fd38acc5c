"""Shared streaming runtime: reads file sources and writes micro-batches to batch tables.

No job sets a watermark, because an audit must not drop late data. State is stored off-heap in
RocksDB, and every sink is idempotent per micro-batch, so a job can be stopped at any time
and restarted from the same folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grantlens.session import is_local_session, set_defaults
from grantlens.sinks import AppendTable, KeyedTable
from grantlens.sources import SCHEMAS, Sources
from grantlens.sources.tables import table_path

# Cap the micro-batch size so that a backlog is not processed as one huge batch.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(32 * 1024**3)}

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(
    spark: SparkSession, folder: str, name: str, **batch_limit: str | int
) -> DataFrame:
    """Read the source table ``name`` in ``folder`` as a file stream with its declared schema.

    Existing files must match the schema. ``batch_limit`` is Spark's ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """
    Sources.from_folder(spark, folder).verify([name])
    # Use a glob that matches only this path, so the source can be either a single file or a folder.
    path_glob = table_path(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**(batch_limit or DEFAULT_BATCH_LIMIT))
        .parquet(path_glob)
    )


class ReadableTable(Protocol):
    """An output table maintained by a streaming job."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its write callback, which receives each batch ID and micro-batch."""

    name: str
    rows: DataFrame
    write: Callable[[int, DataFrame], None]
    output_mode: str = "append"


@dataclass(frozen=True)
class StreamJob:
    """A set of flows that maintain ``table``, storing their checkpoints and tables under ``folder``."""

    folder: str
    flows: Sequence[Flow]
    table: ReadableTable
    rejected: AppendTable | None = None

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the flows with one of Spark's triggers, such as ``processingTime="1 minute"``."""
        spark = self.flows[0].rows.sparkSession
        settings = dict(_STATE_SETTINGS)
        if is_local_session(spark):
            # State partitions are never coalesced, and Spark's default of 200 is too many for a few cores.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        temporary_conf_keys = set_defaults(spark, settings)
        try:
            return [self._start(flow, trigger) for flow in self.flows]
        finally:
            for key in temporary_conf_keys:
                spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the output table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.table.read()

    def _start(self, flow: Flow, trigger: dict[str, str | bool]) -> StreamingQuery:
        writer = (
            flow.rows.writeStream.outputMode(flow.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{flow.name}")
            .foreachBatch(lambda batch_df, batch_id: flow.write(batch_id, batch_df))
        )
        return (writer.trigger(**trigger) if trigger else writer).start()


def create_append_flow(
    folder: str, name: str, stream_df: DataFrame
) -> tuple[Flow, AppendTable]:
    """Create a flow that appends ``stream_df`` to a dedicated table, and return both."""
    table = AppendTable(stream_df.sparkSession, f"{folder}/{name}", stream_df.schema)
    return Flow(name, stream_df, table.append), table


def create_upsert_flow(
    folder: str, name: str, stream_df: DataFrame, key: list[str]
) -> tuple[Flow, KeyedTable]:
    """Create a flow that upserts the streaming aggregate ``stream_df`` into a dedicated table, and return both."""
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/{name}", stream_df.schema, key
    )
    return Flow(name, stream_df, table.merge, "update"), table
