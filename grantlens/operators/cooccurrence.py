"""Weighted frequent items per group (``circle``), without a cross product of each member's groups and items.

A member's weight (``vote``) is inversely proportional to its item count, so a member with nearly every item
contributes little to each. An item's share in a group is the fraction of the group's total weight that
supports it. Members whose combined weight cannot reach the minimum share generate no candidate items. They
are only checked against the candidates from other members, which keeps every share exact and avoids row
explosion for members with very many groups and items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import Staged, checkpoint, stage

# Weights are scaled to integers so that their sums do not depend on row order.
VOTE_SCALE = 10**9


def find_frequent_items(
    memberships: DataFrame,
    items: DataFrame,
    member_key: Sequence[str],
    pseudocount: int,
    min_share: float,
) -> tuple[Staged, DataFrame]:
    """Find the items with at least ``min_share`` in each group of two or more members, and their supporting votes.

    ``memberships`` has the ``member_key`` columns and the group column ``circle``; ``items`` has the
    ``member_key`` columns and the item columns. Both must be deduplicated and are read several times. Shares
    are smoothed by adding ``pseudocount`` virtual members with average weight and no items to each group, so
    that very small groups cannot produce high shares.

    Returns:
        One row per group and frequent item, with its ``support`` and ``share``; and rows of member, group, item,
        ``vote`` and the group's total weight ``all_votes``, which include every vote for a frequent item.
    """
    group_item_key = [
        "circle",
        *(name for name in items.columns if name not in member_key),
    ]
    member_weights = stage(
        items.groupBy(*member_key).agg(F.expr(f"{VOTE_SCALE} DIV count(*) AS vote")),
        total=F.sum("vote"),
    )
    smoothing_weight = (
        pseudocount * (member_weights.metrics["total"] // member_weights.rows)
        if member_weights.rows
        else 0
    )
    weighted_memberships = checkpoint(
        skew_aware_join(memberships, member_weights, member_key)
    )
    group_totals = weighted_memberships.groupBy("circle").agg(
        F.expr(f"sum(vote) + {smoothing_weight} AS all_votes"),
        F.expr("count(*) AS size"),
    )
    eligible_members = stage(
        skew_aware_join(
            weighted_memberships, stage(group_totals.filter("size > 1")), ["circle"]
        )
    )

    generates_candidates = f"vote * size >= {min_share}D * all_votes"
    candidate_votes = checkpoint(
        skew_aware_join(
            items,
            eligible_members.narrowed("*", where=generates_candidates),
            member_key,
        )
    )
    candidates = stage(candidate_votes.select(*group_item_key).distinct())
    low_weight_probes = skew_aware_join(
        eligible_members.frame.filter(f"NOT ({generates_candidates})"),
        candidates,
        ["circle"],
    )
    votes = candidate_votes.unionByName(
        checkpoint(low_weight_probes.join(items, items.columns, "semi"))
    ).drop("size")

    item_support = votes.groupBy(*group_item_key, "all_votes").agg(
        F.expr("sum(vote) AS support")
    )
    shares = item_support.selectExpr(
        *group_item_key, "support", "support / all_votes AS share"
    )
    return stage(shares.filter(F.col("share") >= min_share)), votes
