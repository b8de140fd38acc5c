"""Predefined queries for each step of the audit."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from grantlens.functions.privileges import OWNER
from grantlens.model import GRANTEE_COLUMNS, LEVELS
from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.grants import union_grant_levels
from grantlens.plans.membership import get_named_principals
from grantlens.plans.resolution import GranteeMap, resolve_names
from grantlens.sources import Data, Sources

EXAMPLE_PRIVILEGE_SETS = {
    "tag": ("APPLY_TAG", "ALL_PRIVILEGES", OWNER),
    "manage": ("MANAGE", OWNER),
    "nothing": (),
}


def audited_grants(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the union of in-scope grants and ownerships across all three levels."""
    return Audit(Sources.of(spark, data), options).grants.stacked


def object_owners(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return each audited object with its owner name and the principal that name resolves to, if any."""
    audit = Audit(Sources.of(spark, data), options)
    owners = union_grant_levels({level: audit.grants.owners(level) for level in LEVELS})
    grantee_map = GranteeMap(resolve_names(owners, audit.sources, options))
    return grantee_map.attach(owners, "left").selectExpr(
        "object_level",
        "catalog_name",
        "schema_name",
        "table_name",
        "grantee AS owner_name",
        "principal_type",
        "principal_id",
        "principal_display_name",
    )


def directory_principals(spark: SparkSession, data: Data) -> DataFrame:
    """Return the union of named users, service principals and account groups."""
    return get_named_principals(Sources.of(spark, data))


def resolve_flat(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Resolve each grantee to a single user, service principal or group."""
    audit = Audit(Sources.of(spark, data), options)
    return resolve_names(audit.grants.stacked, audit.sources, options).select(
        *GRANTEE_COLUMNS
    )


def resolve_expanded(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Resolve each grantee to its users and service principals, expanding nested groups."""
    return Audit(Sources.of(spark, data), options).expand()


def direct_grants_nothing_ignored(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    ignored_catalogs: Sequence[str] = (),
    ignored_schemas: Sequence[str] = (),
) -> DataFrame:
    """Return direct grants at all levels, including those on built-in catalogs and schemas."""
    options = replace(
        options, ignored_catalogs=ignored_catalogs, ignored_schemas=ignored_schemas
    )
    return Audit(Sources.of(spark, data), options).direct_grants()


def catalog_access(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the principals with access to each catalog and the privileges that grant it."""
    return Audit(Sources.of(spark, data), options, ["catalog"]).catalog_access()


def schema_access(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the principals with an access privilege on each schema, regardless of catalog access."""
    return Audit(Sources.of(spark, data), options, ["schema"]).schema_access()


def catalog_schema_access(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the principals with access to both a schema and its catalog."""
    return Audit(
        Sources.of(spark, data), options, ["catalog", "schema"]
    ).catalog_schema_access()


def table_privilege_sets(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return each principal's privileges on each table, whether held directly, as owner or through groups."""
    return Audit(Sources.of(spark, data), options, ["table"]).table_privileges()


def table_level_readers(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the principals with a read privilege on each table, without checking catalog or schema access."""
    return Audit(Sources.of(spark, data), options, ["table"]).table_readers()


def table_level_writers(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the principals with read and write privileges on each table, without checking catalog or schema access."""
    return Audit(Sources.of(spark, data), options, ["table"]).table_writers()


def custom_privilege_access(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    privilege_sets: Mapping[str, Iterable[str]] = EXAMPLE_PRIVILEGE_SETS,
) -> DataFrame:
    """Return effective access by labelled privilege sets, such as who can tag or manage each table."""
    return Audit(Sources.of(spark, data), options).custom_access(privilege_sets)


def table_access_unlimited(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return effective read and write access with no group member limit."""
    return Audit(
        Sources.of(spark, data), replace(options, member_limit=None)
    ).read_and_write_access()
