"""Reconcile the access log with the audit to find unused access and usage without a matching grant.

The log identifies principals by name, so an event is attributed to every user and service principal with that
name. Events are aggregated per name and table before any join, to avoid skew from busy accounts or hot tables.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.changes.timeline import READING, WRITING, Timeline
from grantlens.model import (
    PRINCIPAL_OBJECT_KEY,
    PRINCIPAL_KEY,
    READ,
    SOURCE_TABLE_KEY,
    TABLE_KEY,
    WRITE,
)
from grantlens.operators.joins import skew_aware_join, union_all
from grantlens.operators.periods import PERIOD, contains
from grantlens.operators.sieve import bloom_filtered_join
from grantlens.operators.staging import checkpoint, run_concurrently, stage
from grantlens.options import AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.grants import Grants
from grantlens.plans.membership import get_users_and_service_principals
from grantlens.plans.resolution import GranteeMap
from grantlens.sources import Sources
from grantlens.usage.log import Review, uses


def dormant(audit: Audit, review: Review) -> DataFrame:
    """Return read and write access with no recent use, adding ``last_used_at``. A write also counts as a read."""
    join_key = ["principal", *TABLE_KEY]
    is_write = F.col("table_access_label") == WRITE
    last_uses = stage(review.last_uses(audit.sources["table_access_log"]))
    return (
        bloom_filtered_join(
            audit.effective_access(rereadable=not last_uses.is_small),
            last_uses,
            join_key,
            "left",
        )
        .selectExpr(
            "*",
            f"explode(IF(can_write, array('{READ}', '{WRITE}'), array('{READ}'))) AS table_access_label",
        )
        .withColumn(
            "last_used_at",
            F.when(is_write, F.col("last_write")).otherwise(F.col("last_use")),
        )
        .filter(~review.is_recent("last_used_at"))
        .select(
            *PRINCIPAL_KEY,
            "principal",
            *TABLE_KEY,
            "table_access_label",
            "last_used_at",
        )
    )


def find_excess_grants(
    sources: Sources, options: AuditOptions, review: Review
) -> DataFrame:
    """Return table grants that can be revoked, or reduced to SELECT, without removing recently used access.

    Groups are fully expanded regardless of the member limit, since changing a grant affects every member.
    """
    audit = Audit(sources, replace(options, member_limit=None), ["table"])
    recent_uses, members = run_concurrently(
        sources.spark,
        lambda: checkpoint(
            review.last_uses(sources["table_access_log"]).filter(
                review.is_recent("last_use")
            )
        ),
        lambda: stage(audit.expand().selectExpr("grantee_key AS grantee", "principal")),
    )
    grantee_usage = (
        skew_aware_join(recent_uses, members, ["principal"])
        .groupBy("grantee", *TABLE_KEY)
        .agg(
            F.expr("count(*) AS using_count"),
            F.bool_or(review.is_recent("last_write")).alias("is_written"),
        )
    )
    member_counts = members.frame.groupBy(F.col("grantee").alias("grantee_key")).agg(
        F.expr("count(*) AS member_count")
    )
    grantees = GranteeMap(
        audit.flat.frame.select("grantee_key", "grant_count").join(
            member_counts, "grantee_key", "left"
        )
    )
    grants = (
        audit.grants.explicit("table")
        .filter("privilege_type IN ('SELECT', 'MODIFY', 'ALL_PRIVILEGES')")
        .distinct()
    )
    return (
        grantees.attach(grants)
        .join(grantee_usage, ["grantee", *TABLE_KEY], "left")
        .selectExpr(
            *grants.columns,
            "nvl(member_count, 0) AS member_count",
            "nvl(using_count, 0) AS using_count",
            """CASE WHEN using_count IS NULL OR (privilege_type = 'MODIFY' AND NOT is_written) THEN 'revoke'
                    WHEN privilege_type = 'ALL_PRIVILEGES' AND NOT is_written THEN 'reduce_to_select' END AS advice""",
        )
        .filter("advice IS NOT NULL")
    )


def unexplained(sources: Sources, options: AuditOptions) -> DataFrame:
    """Return usage events on audited tables not covered by access held at event time, each with a ``reason``.

    Groups are fully expanded regardless of the member limit, since the catalog authorizes every member.
    """
    event_columns = [
        "event_id",
        "used_at",
        "principal_name",
        "action",
        *SOURCE_TABLE_KEY,
    ]
    pair_key = ["principal_name", *TABLE_KEY]
    logged_events = uses(sources["table_access_log"]).withColumns(
        {
            name: F.col(source_name)
            for name, source_name in zip(TABLE_KEY, SOURCE_TABLE_KEY)
        }
    )
    events = Grants(sources, options).in_scope(logged_events)
    required_level = f"IF(action = 'WRITE', {WRITING}, {READING})"
    usage_per_pair = events.groupBy(*pair_key).agg(
        F.expr("min(used_at) AS first_use"),
        F.expr("max(used_at) AS last_use"),
        F.expr("every(used_at IS NOT NULL) AS dated"),
        F.expr(f"max({required_level}) AS needed"),
    )
    pairs, principals = run_concurrently(
        sources.spark,
        lambda: checkpoint(usage_per_pair),
        lambda: stage(
            get_users_and_service_principals(sources)
            .selectExpr("principal AS principal_name", *PRINCIPAL_KEY)
            .dropna()
        ),
    )
    resolved_pairs = checkpoint(skew_aware_join(pairs, principals, ["principal_name"]))
    access_history = Timeline(sources, replace(options, member_limit=None)).access(
        of=resolved_pairs
    )
    periods = checkpoint(
        resolved_pairs.join(access_history, PRINCIPAL_OBJECT_KEY["table"], "left").drop(
            *PRINCIPAL_KEY
        )
    )
    # Skip per-event checks for (name, table) pairs whose events are all covered by a single access period.
    covered_pairs = periods.filter(
        f"dated AND level >= needed AND {contains('first_use')} AND {contains('last_use')}"
    )
    candidate_pairs = stage(
        pairs.join(covered_pairs, pair_key, "anti").select(*pair_key)
    )
    events, levels = run_concurrently(
        sources.spark,
        partial(
            checkpoint, bloom_filtered_join(events, candidate_pairs, pair_key, "semi")
        ),
        partial(
            stage,
            bloom_filtered_join(
                periods.select(*pair_key, *PERIOD, "level"),
                candidate_pairs,
                pair_key,
                "semi",
            ),
        ),
    )
    # Each event gets one row with a null level, plus one row per access period of each matching principal.
    event_levels = union_all(
        [
            events.selectExpr(*event_columns, "int(NULL) AS level"),
            skew_aware_join(events, levels, pair_key).selectExpr(
                *event_columns, f"IF({contains('used_at')}, level, 0) AS level"
            ),
        ]
    )
    return (
        event_levels.groupBy(*event_columns)
        .agg(F.expr("max(level) AS level"))
        .filter(f"nvl(level, 0) < {required_level}")
        .selectExpr(
            *event_columns,
            "IF(level IS NULL, 'unknown_principal', IF(level = 0, 'no_access', 'read_only')) AS reason",
        )
    )
