"""Detect ineffective, redundant, excessive and orphaned grants and ownerships."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions import privileges
from grantlens.model import (
    CATALOG_KEY,
    GROUP,
    PRINCIPAL_OBJECT_KEY,
    LEVELS,
    PRINCIPAL_KEY,
    TABLE_KEY,
)
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import checkpoint, run_concurrently, stage
from grantlens.plans import access, bitmaps
from grantlens.plans.audit import Audit
from grantlens.plans.grants import object_columns, union_grant_levels
from grantlens.plans.membership import get_users_and_service_principals
from grantlens.plans.resolution import GranteeMap


def find_blocked_grants(audit: Audit) -> DataFrame:
    """Find table privileges that give no access, and flag the missing catalog, schema or read privilege."""
    catalog_privileges, schema_privileges, table_bitmaps = run_concurrently(
        audit.spark,
        lambda: stage(
            access.get_entry_privileges(audit.grants, audit.expanded, "catalog")
        ),
        lambda: stage(
            access.get_entry_privileges(audit.grants, audit.expanded, "schema")
        ),
        lambda: audit.tables,
    )
    principal_bitmaps = (
        table_bitmaps.held_in_full(audit.expanded, named=True)
        .join(schema_privileges.hinted, PRINCIPAL_OBJECT_KEY["schema"], "left")
        .join(catalog_privileges.hinted, PRINCIPAL_OBJECT_KEY["catalog"], "left")
    )
    return (
        table_bitmaps.unfold(
            principal_bitmaps,
            bitmaps.privilege_bitmap_expr(privileges.READ_OR_MODIFY_PRIVILEGES),
        )
        .select(
            *PRINCIPAL_KEY,
            "principal",
            *TABLE_KEY,
            bitmaps.privilege_list().alias("table_privilege"),
            F.isnull("catalog_bits").alias("lacks_catalog"),
            F.isnull("schema_bits").alias("lacks_schema"),
            (~bitmaps.is_table_in_bitmap(bitmaps.READABLE)).alias("lacks_read"),
        )
        .filter("lacks_catalog OR lacks_schema OR lacks_read")
    )


def find_combined_write_access(audit: Audit) -> DataFrame:
    """Find write access that exists only because SELECT comes from one grantee and MODIFY from another."""
    audit.prepare()
    principal_bitmaps = access.behind(
        audit.open_schemas, audit.tables.traced(audit.expanded)
    )
    return audit.tables.unfold(
        principal_bitmaps, "readable & modifiable & ~writable_as_such"
    ).select(
        *PRINCIPAL_KEY,
        "principal",
        *TABLE_KEY,
        bitmaps.source_grantees("readable").alias("select_via"),
        bitmaps.source_grantees("modifiable").alias("modify_via"),
    )


def redundant_grants(audit: Audit) -> DataFrame:
    """Find individual grants of a privilege that the principal already inherits from a group.

    The grants of each privilege are packed into bitmaps, so groups are expanded and compared per block.
    """
    # Catalogs and schemas are encoded as tables with an empty name. Flags distinguish null names from empty ones.
    nullable_cols = ["schema_name", "table_name"]
    grant_type_cols = [
        "object_level",
        "privilege_type",
        *(f"has_{name}" for name in nullable_cols),
    ]
    revocable_grants = (
        audit.grants.stacked.filter(f"privilege_type != '{privileges.OWNER}'")
        .withColumns({f"has_{name}": F.isnotnull(name) for name in nullable_cols})
        .fillna("", nullable_cols)
    )
    expanded_map, table_bitmaps = run_concurrently(
        audit.spark,
        lambda: audit.expanded,
        lambda: bitmaps.TableBitmaps(revocable_grants, kept_apart=grant_type_cols),
    )
    bitmap_key = [*bitmaps.BLOCK_KEY, *grant_type_cols]
    grant_bitmaps = table_bitmaps.words.selectExpr(
        "grantee", *bitmap_key, f"{bitmaps.ANY_PRIVILEGE} AS word"
    )
    grant_bitmaps = checkpoint(
        audit.flat.attach(grant_bitmaps).select(*grant_bitmaps.columns, *PRINCIPAL_KEY)
    )
    group_bitmaps = grant_bitmaps.filter(f"principal_type = '{GROUP}'").drop(
        *PRINCIPAL_KEY
    )
    inherited = expanded_map.attach(group_bitmaps).selectExpr(
        *PRINCIPAL_KEY, *bitmap_key, "grantee AS cover", "word AS covered"
    )
    joined = grant_bitmaps.filter(f"principal_type != '{GROUP}'").join(
        inherited, ["principal_id", "principal_type", *bitmap_key]
    )
    grant_key = [
        "object_level",
        "grantee",
        *TABLE_KEY,
        "privilege_type",
        *PRINCIPAL_KEY,
    ]
    return (
        table_bitmaps.unfold(joined, "word & covered")
        .withColumns(
            {name: F.when(F.col(f"has_{name}"), F.col(name)) for name in nullable_cols}
        )
        .groupBy(*grant_key)
        .agg(F.expr("sort_array(collect_list(cover)) AS covered_by"))
    )


def find_orphaned_objects(audit: Audit) -> DataFrame:
    """Find catalogs, schemas and tables that no active user or service principal owns."""
    owners = union_grant_levels({level: audit.grants.owners(level) for level in LEVELS})
    members = audit.expand().join(
        get_users_and_service_principals(audit.sources).select(
            *PRINCIPAL_KEY, "active"
        ),
        PRINCIPAL_KEY,
    )
    grantee_status = (
        audit.flat.frame.selectExpr("grantee_key", "boolean(NULL) AS active")
        .unionByName(members.selectExpr("grantee_key", "active IS NOT FALSE AS active"))
        .groupBy("grantee_key")
        .agg(
            F.expr(
                """CASE bool_or(active) WHEN true THEN 'owned' WHEN false THEN 'inactive' ELSE 'empty_group' END
                   AS standing"""
            )
        )
    )
    return (
        GranteeMap(grantee_status, audit.flat)
        .attach(owners, "left")
        .selectExpr(
            "object_level",
            *TABLE_KEY,
            "grantee AS owner_name",
            "IF(grantee IS NULL, 'no_owner', coalesce(standing, 'unresolved')) AS reason",
        )
        .filter("reason != 'owned'")
    )


def find_inactive_access(audit: Audit) -> DataFrame:
    """Count the tables that each deactivated principal can still read and write, per catalog.

    Groups are filtered to their inactive members before any grant is expanded.
    """
    inactive_principals = get_users_and_service_principals(audit.sources).filter(
        "NOT active"
    )
    inactive_map, table_bitmaps = run_concurrently(
        audit.spark,
        lambda: GranteeMap(
            audit.expand().join(inactive_principals, PRINCIPAL_KEY, "semi"), audit.flat
        ),
        lambda: audit.tables,
    )
    # Users and service principals take precedence over groups, so a matching name implies an individual grant.
    direct_read_expr = f"IF(grantee = principal, {bitmaps.READABLE}, 0)"
    principal_bitmaps = table_bitmaps.held(
        inactive_map,
        readable=bitmaps.READABLE,
        modifiable=bitmaps.MODIFIABLE,
        personal=direct_read_expr,
    )
    return (
        access.behind(
            access.get_accessible_schemas(audit.grants, inactive_map),
            principal_bitmaps.filter("readable != 0"),
        )
        .groupBy(*PRINCIPAL_KEY, "principal", *CATALOG_KEY)
        .agg(
            F.expr("sum(bit_count(readable)) AS read_tables"),
            F.expr("sum(bit_count(readable & modifiable)) AS write_tables"),
            F.expr("sum(bit_count(personal)) AS direct_tables"),
        )
    )


def find_unsponsored_grants(audit: Audit) -> DataFrame:
    """Find table grants that have no active grantor.

    ``reason`` is the first of ``inactive``, ``unknown`` and ``not_recorded`` that applies to any of the grantors.
    """
    grants = audit.grants.in_scope(
        audit.sources["table_privileges"].selectExpr(
            "grantee", *object_columns("table"), "privilege_type", "grantor"
        )
    )
    grantors = stage(
        get_users_and_service_principals(audit.sources)
        .groupBy(F.col("principal").alias("grantor"))
        .agg(F.expr("bool_or(active IS NOT FALSE) AS active"))
    )
    return (
        skew_aware_join(
            grants.dropna(subset=["grantee", "privilege_type"]),
            grantors,
            ["grantor"],
            "left",
        )
        .groupBy("grantee", *TABLE_KEY, "privilege_type")
        .agg(F.expr("""CASE WHEN bool_or(active) THEN NULL
                        WHEN count(active) > 0 THEN 'inactive'
                        WHEN count(grantor) > 0 THEN 'unknown'
                        ELSE 'not_recorded' END AS reason"""))
        .filter("reason IS NOT NULL")
    )


def find_duty_conflicts(
    effective: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Find principals that violate a separation-of-duties rule.

    Each named rule is a pair of SQL predicates over ``Audit.effective_access``, and is violated by a
    principal that has access matching each. All rules are evaluated in a single pass, without a self-join.
    """
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(F.expr(first_predicate)).alias("first_tables"),
            F.count_if(F.expr(second_predicate)).alias("second_tables"),
        )
        for name, (first_predicate, second_predicate) in rules.items()
    ]
    if not rule_counts:
        raise ValueError("give at least one rule")
    return (
        effective.groupBy(*PRINCIPAL_KEY, "principal")
        .agg(F.array(*rule_counts).alias("sides"))
        .select(*PRINCIPAL_KEY, "principal", F.inline("sides"))
        .filter("first_tables > 0 AND second_tables > 0")
    )
