"""Diff effective access before and after a change in a single pass instead of two audits.

Grants or memberships have a ``sides`` column, a two-bit mask of whether they apply before, after or both.
Access is compared as bitmaps, and only the tables that differ are exploded into rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.model import PRINCIPAL_KEY, READ, TABLE_KEY, WRITE
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import checkpoint, run_concurrently, stage
from grantlens.plans import access
from grantlens.plans.audit import Audit
from grantlens.plans.bitmaps import (
    MODIFIABLE,
    READABLE,
    TableBitmaps,
    is_table_in_bitmap,
)
from grantlens.plans.grants import Grants
from grantlens.plans.resolution import GranteeMap

BEFORE, AFTER = 1, 2
BOTH = BEFORE | AFTER
NO_ACCESS = "none"

_SIDES = {"before": BEFORE, "after": AFTER}


def between_directories(before: Audit, after: Audit) -> DataFrame:
    """Return the access changes between two audits of the same grants that resolve grantees differently."""
    members, tables = run_concurrently(
        before.spark, lambda: _affected_members(before, after), lambda: before.tables
    )
    return _diff_access_levels(before.grants, tables, members, gate_sides="sides")


def diff_table_grant_access(audit: Audit, tagged_grants: DataFrame) -> DataFrame:
    """Return the access changes for table grants tagged with ``sides``; ``audit`` must cover all their grantees."""
    members, tables = run_concurrently(
        audit.spark,
        lambda: audit.expanded,
        lambda: TableBitmaps(tagged_grants, kept_apart=["sides"]),
    )
    return _diff_access_levels(audit.grants, tables, members, gate_sides=str(BOTH))


def get_added_access_rows(changes_df: DataFrame) -> DataFrame:
    """Return the rows that a change adds to the read and write access tables, labelled by ``table_access_label``."""
    labels_expr = f"array(IF(access_before = '{NO_ACCESS}', '{READ}', NULL), IF(access_after = '{WRITE}', '{WRITE}', NULL))"
    added_df = changes_df.selectExpr(
        *PRINCIPAL_KEY,
        "principal",
        *TABLE_KEY,
        f"explode({labels_expr}) AS table_access_label",
    )
    return added_df.filter("table_access_label IS NOT NULL")


def _affected_members(before: Audit, after: Audit) -> GranteeMap:
    """Merge both audits' grantee mappings, tagged with ``sides``, keeping only principals whose grantees differ."""
    before_df, after_df = run_concurrently(before.spark, before.expand, after.expand)
    mappings_df = checkpoint(
        before_df.selectExpr("*", f"{BEFORE} AS sides")
        .unionByName(after_df.selectExpr("*", f"{AFTER} AS sides"))
        .groupBy("grantee_key", *PRINCIPAL_KEY)
        .agg(
            F.expr("bit_or(sides) AS sides"),
            F.expr("max(struct(sides, principal, principal_display_name)) AS names"),
        )
    )
    affected_principals = stage(
        mappings_df.groupBy("principal_id", "principal_type")
        .agg(F.expr("max(names) AS names"), F.expr("bit_and(sides) AS common"))
        .filter(f"common != {BOTH}")
        .select(*PRINCIPAL_KEY, "names.principal", "names.principal_display_name")
    )
    return GranteeMap(
        skew_aware_join(mappings_df.drop("names"), affected_principals, PRINCIPAL_KEY),
        before.flat,
    )


def _diff_access_levels(
    grants: Grants, tables: TableBitmaps, members: GranteeMap, gate_sides: str
) -> DataFrame:
    aggregates, access_exprs = {}, []
    for when, side_bit in _SIDES.items():
        aggregates[f"readable_{when}"] = (
            f"bit_or(IF(sides & {side_bit} = 0, 0, {READABLE}))"
        )
        aggregates[f"modifiable_{when}"] = (
            f"bit_or(IF(sides & {side_bit} = 0, 0, {MODIFIABLE}))"
        )
        effective_read = (
            f"IF(catalog_sides & schema_sides & {side_bit} = 0, 0, readable_{when})"
        )
        access_exprs += [
            f"{effective_read} AS reads_{when}",
            f"{effective_read} & modifiable_{when} AS writes_{when}",
        ]
    bitmaps_df = access.admitted(
        grants, members, tables, aggregates, sides=f"bit_or({gate_sides})"
    ).selectExpr("*", *access_exprs)
    changes_df = tables.unfold(
        bitmaps_df, "(reads_before ^ reads_after) | (writes_before ^ writes_after)"
    )
    return changes_df.select(
        *PRINCIPAL_KEY, "principal", *TABLE_KEY, *map(_access_level_column, _SIDES)
    )


def _access_level_column(when: str) -> Column:
    access_level = (
        F.when(is_table_in_bitmap(f"writes_{when}"), WRITE)
        .when(is_table_in_bitmap(f"reads_{when}"), READ)
        .otherwise(NO_ACCESS)
    )
    return access_level.alias(f"access_{when}")
