"""Find account groups whose effective members overlap, as candidates for merging or bundling."""

from fractions import Fraction

from pyspark.sql import DataFrame

from grantlens.model import PRINCIPAL_KEY
from grantlens.operators.itemsets import frequent_itemsets
from grantlens.operators.sets import similar_sets
from grantlens.operators.staging import checkpoint
from grantlens.plans.membership import Membership, get_account_groups
from grantlens.sources import Sources


def find_similar_groups(sources: Sources, threshold: Fraction) -> DataFrame:
    """Return all pairs of groups whose member sets have a Jaccard similarity of at least ``threshold``."""
    return similar_sets(
        _get_effective_members(sources), ["group_id"], PRINCIPAL_KEY, threshold
    ).selectExpr(
        "a.group_id AS group_id_a",
        "b.group_id AS group_id_b",
        "shared_count",
        "union_count",
        "similarity",
    )


def find_frequent_group_sets(sources: Sources, min_support: int) -> DataFrame:
    """Return all pairs and triples of groups with at least ``min_support`` members in common.

    ``confidence`` is the fraction of the largest group's members that belong to every group in the set.
    """
    itemsets_df = frequent_itemsets(
        _get_effective_members(sources), PRINCIPAL_KEY, "group_id", min_support
    )
    return itemsets_df.selectExpr(
        "items AS group_ids", "support", "support / largest AS confidence"
    )


def _get_effective_members(sources: Sources) -> DataFrame:
    groups_df = get_account_groups(sources).selectExpr("group_scope", "id AS group_id")
    return checkpoint(
        Membership(sources)
        .members_of(groups_df)
        .select("group_id", *PRINCIPAL_KEY)
        .distinct()
    )
