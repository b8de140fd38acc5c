"""Predefined queries on groups."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from grantlens.groups import entries, nesting, overlap
from grantlens.options import DEFAULT_MEMBER_LIMIT, EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.membership import Membership
from grantlens.sources import Data, Sources


def resolve_group_entries(
    spark: SparkSession, data: Data, member_limit: int = DEFAULT_MEMBER_LIMIT
) -> DataFrame:
    """Resolve every direct member by type and id, showing which entries an audit skips and why."""
    return entries.resolve_entry_statuses(Sources.of(spark, data), member_limit)


def truncated_groups(
    spark: SparkSession, data: Data, member_limit: int = DEFAULT_MEMBER_LIMIT
) -> DataFrame:
    """Return the groups whose member lists exceed ``member_limit``."""
    return entries.find_truncated_groups(Sources.of(spark, data), member_limit)


def expand_all_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Return the full effective membership of every group."""
    return nesting.all_members(Sources.of(spark, data))


def group_closure(spark: SparkSession, data: Data) -> DataFrame:
    """Return the transitive closure of group nesting, with the shortest distance for each pair."""
    return Membership(Sources.of(spark, data)).closure.frame


def membership_cycles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the groups in membership cycles, labelled by strongly connected component."""
    return nesting.find_cycles(Sources.of(spark, data))


def group_families(spark: SparkSession, data: Data) -> DataFrame:
    """Split account groups into connected components of the nesting graph, which can be migrated independently."""
    return nesting.find_group_families(Sources.of(spark, data))


def membership_paths(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the shortest membership path through which each principal inherits a granted group's privileges."""
    return nesting.find_membership_paths(Audit(Sources.of(spark, data), options))


def unused_groups(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return the account groups that neither hold nor inherit any audited privilege."""
    return nesting.unused(Audit(Sources.of(spark, data), options))


def similar_groups(
    spark: SparkSession, data: Data, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return pairs of account groups with nearly identical effective members."""
    return overlap.find_similar_groups(Sources.of(spark, data), threshold)


def frequent_group_sets(
    spark: SparkSession, data: Data, min_support: int = 10
) -> DataFrame:
    """Return pairs and triples of groups that share at least ``min_support`` members."""
    return overlap.find_frequent_group_sets(Sources.of(spark, data), min_support)
