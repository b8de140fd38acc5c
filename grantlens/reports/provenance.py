"""Trace access to the grantees that provide it, and measure the impact of revoking their grants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.model import PRINCIPAL_OBJECT_KEY, PRINCIPAL_KEY, TABLE_KEY
from grantlens.plans import access
from grantlens.plans.audit import Audit
from grantlens.plans.bitmaps import BLOCK_KEY, READABLE, source_grantees
from grantlens.plans.resolution import filter_granted_groups


def explain_reads(audit: Audit) -> DataFrame:
    """Return each read access with the grantees that provide its catalog, schema and table privileges."""
    agg_exprs = {
        "readable": f"bit_or({READABLE})",
        "shares": f"collect_list(struct(grantee, {READABLE} AS readable))",
    }
    sorted_arrays = {
        name: F.sort_array(name) for name in ("catalog_via", "schema_via", "shares")
    }
    principal_bitmaps = audit.admitted(
        agg_exprs, via="collect_list(grantee)"
    ).withColumns(sorted_arrays)
    return audit.tables.unfold(principal_bitmaps, "readable").select(
        *PRINCIPAL_KEY,
        "principal",
        *TABLE_KEY,
        "catalog_via",
        "schema_via",
        source_grantees("readable").alias("table_via"),
    )


def group_revocation_impact(audit: Audit) -> DataFrame:
    """For each granted group, count the read access that would be lost if only its grants were revoked.

    Access is lost if and only if the grantee is its sole source at the catalog, schema or table level,
    so a single pass covers all groups.
    """
    audit.prepare()
    accessible_schemas = access.get_accessible_schemas(
        audit.grants, audit.expanded, source="IF(count(*) = 1, max(grantee), NULL)"
    )
    lost_bitmaps = (
        access.behind(
            accessible_schemas,
            _with_other_sources(audit.tables.supplied(audit.expanded)),
        )
        .selectExpr(
            *PRINCIPAL_KEY,
            *BLOCK_KEY,
            """stack(3, catalog_source, readable, schema_source, readable, grantee, readable & ~readable_otherwise)
               AS (grantee_key, lost)""",
        )
        .filter("grantee_key IS NOT NULL AND lost != 0")
        .groupBy("grantee_key", *PRINCIPAL_KEY, *BLOCK_KEY)
        .agg(F.expr("bit_or(lost) AS lost"))
    )
    grouping_sets = [["grantee_key", *PRINCIPAL_KEY], ["grantee_key", *BLOCK_KEY]]
    impact = (
        lost_bitmaps.groupingSets(
            grouping_sets, "grantee_key", *PRINCIPAL_KEY, *BLOCK_KEY
        )
        .agg(
            F.expr("sum(bit_count(lost)) AS accesses"),
            F.expr("bit_count(bit_or(lost)) AS tables"),
        )
        .groupBy("grantee_key")
        .agg(
            F.expr("sum(accesses) FILTER (WHERE block IS NOT NULL) AS lost_access"),
            F.expr("count(principal_id) AS affected_principals"),
            F.expr("sum(tables) FILTER (WHERE block IS NOT NULL) AS affected_tables"),
        )
    )
    return (
        filter_granted_groups(audit.flat.frame)
        .drop("group_scope")
        .join(impact, "grantee_key", "left")
        .fillna(0)
    )


def _with_other_sources(grantee_bitmaps: DataFrame) -> DataFrame:
    """Add the bitmaps ``readable``, via this grantee, and ``readable_otherwise``, via the principal's other grantees."""
    window = Window.partitionBy(*PRINCIPAL_OBJECT_KEY["schema"], "block")
    preceding_bits, following_bits = (
        F.coalesce(
            F.bit_or("readable").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )
        for ordered_window in (
            window.orderBy("grantee"),
            window.orderBy(F.desc("grantee")),
        )
    )
    read_bitmaps = grantee_bitmaps.selectExpr("*", f"{READABLE} AS readable").filter(
        "readable != 0"
    )
    return read_bitmaps.withColumn(
        "readable_otherwise", preceding_bits.bitwiseOR(following_bits)
    )
