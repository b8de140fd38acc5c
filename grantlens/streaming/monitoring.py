"""Streaming monitoring tables: current grant state, hourly activity, change bursts and last table usage."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.changes import log
from grantlens.functions.times import to_micros, micros_between, time_bucket_start
from grantlens.model import GRANT_KEY, SOURCE_TABLE_KEY
from grantlens.operators.staging import checkpoint
from grantlens.sinks import KeyedTable
from grantlens.streaming.runtime import (
    Flow,
    StreamJob,
    create_append_flow,
    create_upsert_flow,
)
from grantlens.usage.log import uses


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, deduplicated by ``change_id`` to handle redelivery."""
    return log.filter_valid_changes(changes).dropDuplicates(["change_id"])


def current_grants(changes: DataFrame, folder: str) -> StreamJob:
    """Track the latest state of every changed grant, and quarantine invalid changes in a separate table."""
    latest_changes = log.get_latest_changes(
        deduplicate_changes(changes), change_count=F.count("*")
    )
    upsert_flow, table = create_upsert_flow(
        folder, "current_grants", latest_changes, GRANT_KEY
    )
    invalid_changes = log.filter_invalid_changes(changes).dropDuplicates(["change_id"])
    rejected_flow, rejected_table = create_append_flow(
        folder, "rejected_changes", invalid_changes
    )
    return StreamJob(folder, [upsert_flow, rejected_flow], table, rejected_table)


def hourly_activity(changes: DataFrame, folder: str) -> StreamJob:
    """Count grants, revokes and distinct grantees per catalog and UTC hour.

    Streaming aggregations do not support exact distinct counts, and a set per hour would grow without
    bound. Instead, each change is unpivoted into two rows, one for the change and one for its grantee.
    After a single deduplication, all three metrics are plain counts.
    """
    group_key = ["table_catalog", "hour_start"]
    unpivoted = log.filter_valid_changes(changes).select(
        "table_catalog",
        time_bucket_start("changed_at", timedelta(hours=1)).alias("hour_start"),
        F.expr(
            "stack(2, change_id, is_grant, NULL, NULL, NULL, grantee) AS (change_id, is_grant, grantee)"
        ),
    )
    counts = (
        unpivoted.dropDuplicates([*group_key, "change_id", "grantee"])
        .groupBy(*group_key)
        .agg(
            F.expr("count_if(is_grant) AS grant_count"),
            F.expr("count_if(NOT is_grant) AS revoke_count"),
            F.expr("count(grantee) AS grantee_count"),
        )
    )
    upsert_flow, table = create_upsert_flow(
        folder, "hourly_activity", counts, group_key
    )
    return StreamJob(folder, [upsert_flow], table)


def bursts(
    changes: DataFrame,
    folder: str,
    gap: timedelta = timedelta(minutes=30),
    at_least: int = 20,
) -> StreamJob:
    """Track sessions in which one actor makes ``at_least`` changes or more, with no pause longer than ``gap``.

    Changes are pre-aggregated per actor into time slots of width ``gap``, so a slot never spans two
    sessions. Sessions are then built from the slots. This limits each window partition to one row per
    slot, even for high-volume automated actors, and lets a late change merge two sessions.
    """
    slots = (
        deduplicate_changes(changes.filter("actor IS NOT NULL"))
        .groupBy("actor", time_bucket_start("changed_at", gap).alias("slot"))
        .agg(
            F.expr("min(changed_at) AS first_at"),
            F.expr("max(changed_at) AS last_at"),
            F.expr("count(*) AS change_count"),
            F.expr("count_if(NOT is_grant) AS revoke_count"),
        )
    )
    spark = changes.sparkSession
    slot_table = KeyedTable(
        spark, f"{folder}/actor_slots", slots.schema, ["actor", "slot"]
    )
    burst_table = KeyedTable(
        spark, f"{folder}/change_bursts", slots.drop("slot").schema, ["actor"]
    )

    def write_batch(batch_id: int, updated_slots: DataFrame) -> None:
        updated_slots = checkpoint(updated_slots)
        slot_table.merge(batch_id, updated_slots)
        updated_actors = updated_slots.select("actor").distinct()
        sessions = _sessionize(
            slot_table.read(before=batch_id + 1).join(updated_actors, "actor", "semi"),
            gap,
        )
        burst_table.merge(
            batch_id,
            sessions.filter(f"change_count >= {at_least}"),
            cleared=updated_actors,
        )

    return StreamJob(
        folder, [Flow("change_bursts", slots, write_batch, "update")], burst_table
    )


def last_uses(access_log: DataFrame, folder: str) -> StreamJob:
    """Track read and write counts and their latest timestamps per principal name and table."""
    usage_stats = (
        uses(access_log)
        .dropDuplicates(["event_id"])
        .groupBy("principal_name", *SOURCE_TABLE_KEY)
        .agg(
            F.expr("count_if(NOT is_write) AS read_count"),
            F.expr("count_if(is_write) AS write_count"),
            F.expr("max(IF(is_write, NULL, used_at)) AS last_read_at"),
            F.expr("max(IF(is_write, used_at, NULL)) AS last_write_at"),
        )
    )
    upsert_flow, table = create_upsert_flow(
        folder, "last_uses", usage_stats, ["principal_name", *SOURCE_TABLE_KEY]
    )
    return StreamJob(folder, [upsert_flow], table)


def _sessionize(slots: DataFrame, gap: timedelta) -> DataFrame:
    actor_window = Window.partitionBy("actor").orderBy("slot")
    is_new_session = micros_between(
        F.lag("last_at").over(actor_window), "first_at"
    ) > to_micros(gap)
    return (
        slots.withColumn("after_pause", is_new_session)
        .withColumn("sitting", F.count_if("after_pause").over(actor_window))
        .groupBy("actor", "sitting")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(change_count) AS change_count"),
            F.expr("sum(revoke_count) AS revoke_count"),
        )
        .drop("sitting")
    )
