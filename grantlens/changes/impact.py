"""Analyze the impact of the change log on effective access."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.changes import log
from grantlens.changes.timeline import Timeline
from grantlens.functions.names import is_in
from grantlens.functions.privileges import (
    TABLE_MODIFY_PRIVILEGES,
    READ_OR_MODIFY_PRIVILEGES,
    TABLE_READ_PRIVILEGES,
)
from grantlens.model import (
    GRANT_KEY,
    PRINCIPAL_KEY,
    READ,
    SCHEMA_KEY,
    SOURCE_TABLE_KEY,
    WRITE,
)
from grantlens.operators.periods import contains
from grantlens.operators.sieve import bloom_filtered_join, prefilter_by_keys
from grantlens.operators.staging import checkpoint, run_concurrently, stage
from grantlens.options import AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.comparison import AFTER, BEFORE, BOTH, diff_table_grant_access
from grantlens.plans.grants import object_columns
from grantlens.plans.membership import Membership
from grantlens.sources import Sources


def access_diff(
    sources: Sources, options: AuditOptions, changes: DataFrame
) -> DataFrame:
    """Return each principal and table pair whose access level differs after applying ``changes``.

    Only tables with a changed read or write privilege, and their schemas, are evaluated.
    """
    membership = Membership(sources, options.member_limit)
    (affected_sources, table_grants), _ = run_concurrently(
        sources.spark,
        lambda: _filter_affected_sources(changes, sources),
        lambda: membership.reachability,
    )
    audit = Audit(affected_sources, options)
    audit.membership = membership
    scoped_grants = audit.grants.in_scope(
        table_grants.selectExpr(
            "grantee", *object_columns("table"), "privilege_type", "sides"
        )
    )
    owner_grants = audit.grants.owners("table").selectExpr("*", f"{BOTH} AS sides")
    return diff_table_grant_access(audit, scoped_grants.unionByName(owner_grants))


def _filter_affected_sources(
    changes: DataFrame, sources: Sources
) -> tuple[Sources, DataFrame]:
    """Return ``sources`` filtered to the changed tables and their schemas, and those tables' grants with ``sides``.

    The prefilter may let a few false positives through. Their grants are the same before and after, so
    they do not appear in the diff.
    """
    is_read_or_modify = is_in("privilege_type", READ_OR_MODIFY_PRIVILEGES)
    latest_changes = stage(
        log.get_latest_changes(
            log.filter_valid_changes(changes).filter(is_read_or_modify)
        )
    )
    table_keys = latest_changes.narrowed(*SOURCE_TABLE_KEY)
    schema_keys = latest_changes.narrowed(*object_columns("table")[:2])
    initial_grants = (
        log.filter_complete_grants(sources["table_privileges"])
        .filter(is_read_or_modify)
        .select(*GRANT_KEY)
    )
    # A changed grant appears once per side that holds it. Bitmap packing merges duplicates later, saving a shuffle.
    candidate_grants = prefilter_by_keys(initial_grants, table_keys, SOURCE_TABLE_KEY)
    changed_keys = latest_changes.narrowed(*GRANT_KEY, f"{BEFORE} AS sides")
    grants_before = bloom_filtered_join(
        candidate_grants, changed_keys, GRANT_KEY, "left"
    ).fillna({"sides": BOTH})
    new_grants = latest_changes.frame.filter("is_held").selectExpr(
        *GRANT_KEY, f"{AFTER} AS sides"
    )
    table_grants = checkpoint(grants_before.unionByName(new_grants))
    affected_sources = sources.replacing(
        table_privileges=table_grants,
        info_tables=prefilter_by_keys(
            sources["info_tables"], table_keys, SOURCE_TABLE_KEY
        ),
        schema_privileges=prefilter_by_keys(
            sources["schema_privileges"], schema_keys, SCHEMA_KEY
        ),
        info_schemata=prefilter_by_keys(
            sources["info_schemata"], schema_keys, SCHEMA_KEY
        ),
    )
    return affected_sources, table_grants


def surviving_access(sources: Sources, options: AuditOptions) -> DataFrame:
    """For each revoke of a held table grant, return the grantee's principals who retained an ``ability`` it gave.

    SELECT gives read access, MODIFY gives write access, and ALL_PRIVILEGES gives both. Membership and access
    are evaluated as of the revoke's timestamp, so later changes do not affect the result. ``kept_via`` lists
    the grantees that still provided a privilege for that ability at the time. Catalog and schema access are
    checked last, and only for principals who retained a privilege on the table itself.
    """
    timeline = Timeline(sources, options)

    def collect_grantees(privileges: tuple[str, ...]) -> Column:
        return F.sort_array(
            F.collect_set(F.when(is_in("privilege_type", privileges), F.col("grantee")))
        )

    def build_retained_ability(
        ability: str, privileges: tuple[str, ...], grantees_col: str
    ) -> Column:
        is_retained = is_in("privilege_type", privileges) & (F.size(grantees_col) > 0)
        return F.when(
            is_retained,
            F.struct(
                F.lit(ability).alias("ability"), F.col(grantees_col).alias("kept_via")
            ),
        )

    members = timeline.members
    revokes = timeline.revokes()
    output_columns = [*revokes.columns, *PRINCIPAL_KEY, "principal"]
    affected_principals = members.attach(revokes).filter(contains("changed_at"))
    affected_principals = checkpoint(
        affected_principals.select(
            *output_columns, F.monotonically_increasing_id().alias("case_no")
        )
    )
    remaining_grantees = stage(
        timeline.reaching_then(affected_principals, ["table"])
        .groupBy("case_no")
        .agg(
            collect_grantees(TABLE_READ_PRIVILEGES).alias("read_via"),
            collect_grantees(TABLE_MODIFY_PRIVILEGES).alias("modified_via"),
        )
        .filter("size(read_via) > 0")
    )
    abilities = F.array(
        build_retained_ability(READ, TABLE_READ_PRIVILEGES, "read_via"),
        build_retained_ability(WRITE, TABLE_MODIFY_PRIVILEGES, "modified_via"),
    )
    retained_access = checkpoint(
        bloom_filtered_join(
            affected_principals, remaining_grantees, ["case_no"], "inner"
        )
        .select(*affected_principals.columns, F.array_compact(abilities).alias("kept"))
        .filter("size(kept) > 0")
    )
    catalog_and_schema_access = (
        timeline.reaching_then(retained_access, ["catalog", "schema"])
        .groupBy("case_no")
        .agg(
            F.expr(
                "bool_or(object_level = 'catalog') AND bool_or(object_level = 'schema') AS is_inside"
            )
        )
        .filter("is_inside")
    )
    return retained_access.join(catalog_and_schema_access, "case_no", "semi").select(
        *output_columns, F.inline("kept")
    )
