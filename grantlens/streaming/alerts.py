"""Streaming alerts on the change log, each appended to a table exactly once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.changes.log import GRANT, REVOKE
from grantlens.functions.times import to_micros, micros_between, time_bucket_start
from grantlens.groups.nesting import all_members
from grantlens.model import GRANT_KEY, GROUP, GROUP_KEY
from grantlens.operators.staging import checkpoint, stage
from grantlens.options import AuditOptions
from grantlens.plans.resolution import GranteeMap, NameIndex, count_grants_by_grantee
from grantlens.sinks import AppendTable
from grantlens.sources import Sources
from grantlens.streaming.monitoring import deduplicate_changes
from grantlens.streaming.runtime import Flow, StreamJob, create_append_flow


def short_lived_grants(
    changes: DataFrame, folder: str, within: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Pair each GRANT with every subsequent REVOKE of the same grant in the ``within`` interval.

    The stream-stream join uses the grant key and a time bucket of that width, with each GRANT
    exploded into its own bucket and the next. This spreads a frequently toggled grant over many
    join keys to limit skew, and avoids comparing changes that are far apart in time.
    """
    time_bucket = F.unix_micros(time_bucket_start("changed_at", within))
    grants_df = deduplicate_changes(changes.filter(f"change_type = '{GRANT}'")).select(
        *GRANT_KEY,
        F.col("change_id").alias("grant_change_id"),
        F.col("changed_at").alias("granted_at"),
        F.explode(F.array(time_bucket, time_bucket + to_micros(within))).alias("slot"),
    )
    revokes_df = deduplicate_changes(
        changes.filter(f"change_type = '{REVOKE}'")
    ).select(
        *GRANT_KEY,
        F.col("change_id").alias("revoke_change_id"),
        F.col("changed_at").alias("revoked_at"),
        time_bucket.alias("slot"),
    )
    pairs_df = (
        grants_df.join(revokes_df, [*GRANT_KEY, "slot"])
        .filter(
            "granted_at < revoked_at OR (granted_at = revoked_at AND grant_change_id < revoke_change_id)"
        )
        .filter(micros_between("granted_at", "revoked_at") <= to_micros(within))
        .select(
            "grant_change_id",
            "revoke_change_id",
            *GRANT_KEY,
            "granted_at",
            "revoked_at",
        )
    )
    alert_flow, table = create_append_flow(folder, "short_lived_grants", pairs_df)
    return StreamJob(folder, [alert_flow], table)


def self_grants(
    changes: DataFrame, sources: Sources, options: AuditOptions, folder: str
) -> StreamJob:
    """Report GRANTs whose actor is the grantee or a member of the grantee group, regardless of group size.

    The join key includes both group and actor, so a change never fans out to one row per member.
    """
    columns = ["change_id", "changed_at", "actor", *GRANT_KEY]
    grants_df = deduplicate_changes(
        changes.filter(f"change_type = '{GRANT}' AND actor IS NOT NULL")
    ).select(*columns)
    memberships = stage(
        all_members(sources)
        .selectExpr(*GROUP_KEY, "principal AS actor", "true AS is_member")
        .distinct()
    )
    name_index = NameIndex.of(sources, options).staged()
    alert_schema = grants_df.selectExpr("*", "true AS via_group").schema
    table = AppendTable(sources.spark, f"{folder}/self_grants", alert_schema)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        resolved_df = GranteeMap(
            name_index.resolve(count_grants_by_grantee(batch_df))
        ).attach(batch_df)
        alerts_df = (
            resolved_df.selectExpr(
                "*",
                "principal_id AS group_id",
                f"principal_type = '{GROUP}' AS via_group",
            )
            .join(memberships.hinted, [*GROUP_KEY, "actor"], "left")
            .filter("IF(via_group, is_member, actor = grantee)")
        )
        table.append(batch_id, alerts_df.select(*alert_schema.names))

    return StreamJob(folder, [Flow("self_grants", grants_df, write_batch)], table)
