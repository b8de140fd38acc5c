"""Built-in report queries."""

from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from grantlens.directory.ingest import with_directory_from_pages
from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans import comparison
from grantlens.plans.audit import Audit
from grantlens.reports import (
    estimates,
    exposure,
    findings,
    peers,
    provenance,
    recertification,
)
from grantlens.session import new_output_path
from grantlens.sources import Data, Sources

EXAMPLE_DUTY_RULES = {
    "can copy production data out": (
        "endswith(catalog_name, '_prod')",
        "can_write AND catalog_name IN ('sandbox', 'partner-share')",
    ),
    "writes development and production": (
        "can_write AND endswith(catalog_name, '_dev')",
        "can_write AND endswith(catalog_name, '_prod')",
    ),
}


def table_access_counts(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Count readers and writers per table, surfacing tables with no readers or a single writer."""
    return exposure.count_access_per_table(Audit(Sources.of(spark, data), options))


def principal_access_counts(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Count the catalogs, schemas and tables that each user and service principal can access."""
    return exposure.count_access_per_principal(Audit(Sources.of(spark, data), options))


def access_rollup(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Compute exact access totals per schema, per catalog and overall."""
    return exposure.rollup(Audit(Sources.of(spark, data), options).access_blocks())


def most_exposed_tables(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    per_catalog: int = 10,
) -> DataFrame:
    """Return the tables with the most readers in each catalog."""
    return exposure.rank_most_exposed_tables(
        Audit(Sources.of(spark, data), options).effective_access(), per_catalog
    )


def privilege_matrix(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Build a crosstab of direct grants by catalog, object level, principal type and privilege."""
    return exposure.build_privilege_matrix(
        Audit(Sources.of(spark, data), options).direct_grants()
    )


def approx_reader_counts(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Estimate distinct readers per schema, per catalog and overall."""
    return estimates.estimate_reader_counts(Audit(Sources.of(spark, data), options))


def approx_access_percentiles(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Estimate percentiles of readable tables per principal, by catalog and principal type."""
    return estimates.readable_table_percentiles(
        Audit(Sources.of(spark, data), options).access_blocks()
    )


def approx_heavy_grantees(
    spark: SparkSession, data: Data, share: float = 0.01
) -> DataFrame:
    """Find the grantees that hold a large share of each catalog's table grants (heavy hitters)."""
    return estimates.find_heavy_grantees(
        Sources.of(spark, data)["table_privileges"], share
    )


def blocked_table_grants(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find table privileges that give no access, and flag the missing prerequisites."""
    return findings.find_blocked_grants(Audit(Sources.of(spark, data), options))


def write_by_combined_grants(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find write access that results only from combining SELECT from one grantee with MODIFY from another."""
    return findings.find_combined_write_access(Audit(Sources.of(spark, data), options))


def redundant_direct_grants(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find individual grants that can be revoked because a group provides the same privilege."""
    return findings.redundant_grants(Audit(Sources.of(spark, data), options))


def orphaned_objects(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find catalogs, schemas and tables that have no active owner."""
    return findings.find_orphaned_objects(Audit(Sources.of(spark, data), options))


def inactive_principal_access(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Count the tables that deactivated principals can still access, per catalog."""
    return findings.find_inactive_access(Audit(Sources.of(spark, data), options))


def unsponsored_grants(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find table grants whose grantors are all inactive, unknown or not recorded."""
    return findings.find_unsponsored_grants(Audit(Sources.of(spark, data), options))


def duty_conflicts(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    rules: Mapping[str, tuple[str, str]] = EXAMPLE_DUTY_RULES,
) -> DataFrame:
    """Find principals that violate a separation-of-duties rule by holding both conflicting kinds of access."""
    return findings.find_duty_conflicts(
        Audit(Sources.of(spark, data), options).effective_access(), rules
    )


def explain_read_access(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """List the grantees that provide each read access at the catalog, schema and table levels."""
    return provenance.explain_reads(Audit(Sources.of(spark, data), options))


def group_revocation_impact(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Count the read access that would be lost by revoking each group's grants."""
    return provenance.group_revocation_impact(Audit(Sources.of(spark, data), options))


def access_hidden_by_member_limit(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find access that the audit misses because ``member_limit`` truncates each group's member list."""
    limited_audit = Audit(Sources.of(spark, data), options)
    unlimited_audit = limited_audit.with_options(replace(options, member_limit=None))
    return comparison.get_added_access_rows(
        comparison.between_directories(limited_audit, unlimited_audit)
    )


def directory_change_impact(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Find access gained or lost between the stored directory and the newer directory pages, with grants unchanged."""
    stored_audit = Audit(Sources.of(spark, data), options)
    refreshed_audit = Audit(with_directory_from_pages(stored_audit.sources), options)
    return comparison.between_directories(stored_audit, refreshed_audit).drop(
        "principal"
    )


def access_profiles(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Group principals by the exact set of tables they can read."""
    return peers.build_access_profiles(
        Audit(Sources.of(spark, data), options).access_blocks()
    )


def approx_similar_principals(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find pairs of principals with similar sets of readable tables, with no false negatives."""
    return peers.find_similar_readers(
        Audit(Sources.of(spark, data), options).access_blocks(), threshold
    )


def export_owner_reviews(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    folder: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write CSV review sheets, partitioned by catalog, that assign each access to its nearest resolvable owner."""
    audit = Audit(Sources.of(spark, data), options)
    return recertification.export_sheets(
        audit, folder or new_output_path(spark, "sheets"), compression
    )


def sample_access_for_review(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    seed: int = 42,
) -> DataFrame:
    """Return a deterministic sample of read access, stratified by catalog and principal type."""
    effective = Audit(Sources.of(spark, data), options).effective_access(
        rereadable=True
    )
    return recertification.sample_access(effective, seed)
