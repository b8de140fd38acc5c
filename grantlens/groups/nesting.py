"""Graph analysis of nested groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.groups.entries import count_member_entries
from grantlens.model import ACCOUNT, GROUP_KEY, PRINCIPAL_KEY
from grantlens.operators.graph import connected_components, strong_components
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import stage
from grantlens.plans.audit import Audit
from grantlens.plans.membership import Membership, get_account_groups
from grantlens.plans.resolution import filter_granted_groups
from grantlens.sources import Sources


def all_members(sources: Sources) -> DataFrame:
    """Expand every group to its direct and nested users and service principals, with their minimum ``depth``."""
    groups_df = sources["dir_groups"].selectExpr("group_scope", "id AS group_id")
    members_df = Membership(sources).members_of(groups_df)
    return members_df.groupBy(*GROUP_KEY, *PRINCIPAL_KEY, "principal").agg(
        F.expr("min(depth) AS depth")
    )


def find_cycles(sources: Sources) -> DataFrame:
    """Return account groups in a cycle, with the minimum id and size of their strongly connected component."""
    return _with_component_sizes(strong_components(_account_edges(sources)), "cycle")


def find_group_families(sources: Sources) -> DataFrame:
    """Label each account group with the minimum id and size of its connected component in the nesting graph."""
    components_df = (
        get_account_groups(sources)
        .selectExpr("id AS node")
        .join(connected_components(_account_edges(sources)), "node", "left")
        .selectExpr("node", "coalesce(component, node) AS component")
    )
    return _with_component_sizes(components_df, "family")


def find_membership_paths(audit: Audit) -> DataFrame:
    """Return the shortest membership path from each granted group to each of its effective members."""
    return (
        audit.membership.members_of(
            filter_granted_groups(audit.flat.frame), with_path=True
        )
        .groupBy("grantee_key", *PRINCIPAL_KEY)
        .agg(F.expr("min(struct(depth, group_path)) AS best"))
        .select("grantee_key", *PRINCIPAL_KEY, "best.group_path", "best.depth")
    )


def unused(audit: Audit) -> DataFrame:
    """Return account groups that have no grants and are not nested, at any depth, in a group that does."""
    reachable_df = Membership(audit.sources).groups_below(
        filter_granted_groups(audit.flat.frame)
    )
    return (
        get_account_groups(audit.sources)
        .withColumnRenamed("id", "group_id")
        .join(reachable_df.select(*GROUP_KEY).distinct(), GROUP_KEY, "anti")
        .join(count_member_entries(audit.sources), GROUP_KEY, "left")
        .selectExpr(
            "group_id", "display_name", "coalesce(entry_count, 0) AS entry_count"
        )
    )


def _account_edges(sources: Sources) -> DataFrame:
    nesting_df = Membership(sources).nesting().filter(f"group_scope = '{ACCOUNT}'")
    return nesting_df.selectExpr("group_id AS source", "nested_group_id AS target")


def _with_component_sizes(components_df: DataFrame, prefix: str) -> DataFrame:
    staged_sizes = stage(components_df.groupBy("component").count())
    return skew_aware_join(components_df, staged_sizes, ["component"]).selectExpr(
        "node AS group_id", f"component AS {prefix}_id", f"count AS {prefix}_size"
    )
