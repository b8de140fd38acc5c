"""Recommend groups to users based on the memberships of their peers."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.model import ACCOUNT, USER
from grantlens.operators.cooccurrence import find_frequent_items
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.ranking import top_n_per_group, add_group_row_number
from grantlens.operators.staging import Staged, checkpoint, run_concurrently, stage
from grantlens.plans.membership import entries
from grantlens.sinks import Destination
from grantlens.sources import Sources

log = logging.getLogger(__name__)

QUALITY_TABLE = "membership_suggestion_quality"
_MEMBERSHIP_KEY = ["user_id", "group_id"]

# Pseudocount added to the denominator so that very small peer groups cannot produce overconfident scores.
_SUPPORT_SMOOTHING = 2


def get_direct_memberships(sources: Sources) -> DataFrame:
    """Return the distinct (user, group) pairs for direct members of account groups."""
    return (
        entries(sources)
        .filter(f"group_scope = '{ACCOUNT}' AND principal_type = '{USER}'")
        .selectExpr("principal_id AS user_id", "group_id")
        .join(sources["dir_users"].selectExpr("id AS user_id"), "user_id", "semi")
        .distinct()
    )


def suggest_groups(
    memberships: DataFrame, per_user: int = 5, min_share: float = 0.05
) -> DataFrame:
    """Return the top ``per_user`` new groups for each user, with ``suggestion_rank`` and ``score``.

    A user's peer groups (the ``circle`` column) are each group they belong to, plus the set of all users.
    A candidate group's score is its highest share in any of them (see ``find_frequent_items``). Shares are
    diluted in large peer groups, so close peers have the most influence.

    The top-N result is exact: for a user in m groups, it lies within the top m + ``per_user`` ranks of
    each peer group, so only those ranks are looked up. ``min_share`` is purely an optimisation: lower
    shares are computed in a second pass, only for users whose suggestions they could still change.
    """
    memberships = checkpoint(memberships)
    peer_groups = memberships.selectExpr(
        "user_id", "concat('group ', group_id) AS circle"
    )
    (frequent_groups, _), users = run_concurrently(
        memberships.sparkSession,
        lambda: find_frequent_items(
            peer_groups, memberships, ["user_id"], _SUPPORT_SMOOTHING, min_share
        ),
        lambda: stage(
            memberships.groupBy("user_id").agg(F.expr("count(*) AS group_count"))
        ),
    )
    global_shares = memberships.groupBy("group_id").agg(
        F.expr(f"count(*) / {users.rows + _SUPPORT_SMOOTHING} AS share")
    )

    def get_top_suggestions(peer_shares: Staged, users: Staged) -> DataFrame:
        shares = peer_shares.frame.drop("support").unionByName(
            global_shares.selectExpr("*", "'everyone' AS circle")
        )
        rankings = stage(
            add_group_row_number(
                shares, ["circle"], [F.desc("share"), "group_id"], "place", "places"
            )
        )

        global_peer_group = users.frame.selectExpr("*", "'everyone' AS circle")
        user_peer_groups = checkpoint(
            skew_aware_join(peer_groups, users, ["user_id"]).unionByName(
                global_peer_group
            )
        )
        ranking_sizes = rankings.narrowed("circle", "places", where="place = 1")
        lookup_keys = skew_aware_join(
            user_peer_groups, ranking_sizes, ["circle"]
        ).selectExpr(
            "user_id",
            "circle",
            f"explode(sequence(1L, least(places, group_count + {per_user}))) AS place",
        )
        candidates = (
            skew_aware_join(checkpoint(lookup_keys), rankings, ["circle", "place"])
            .groupBy(*_MEMBERSHIP_KEY)
            .agg(F.expr("max(share) AS score"))
            .join(memberships, _MEMBERSHIP_KEY, "anti")
        )
        top_candidates = top_n_per_group(
            candidates,
            ["user_id"],
            [F.desc("score"), "group_id"],
            per_user,
            "suggestion_rank",
        )
        return top_candidates.select(*_MEMBERSHIP_KEY, "suggestion_rank", "score")

    suggestions = checkpoint(get_top_suggestions(frequent_groups, users))
    last_ranked = suggestions.filter(f"suggestion_rank = {per_user}").select(
        "user_id", "score"
    )
    cutoffs = users.frame.join(last_ranked, "user_id", "left").fillna({"score": 0.0})
    pending_users = stage(
        cutoffs.filter(F.col("score") < min_share), lowest=F.min("score")
    ).narrowed(*users.frame.columns)
    if not pending_users.rows:
        return suggestions

    pending_peer_groups = stage(
        skew_aware_join(peer_groups, pending_users, ["user_id"])
        .select("circle")
        .distinct()
    )
    peers = checkpoint(skew_aware_join(peer_groups, pending_peer_groups, ["circle"]))
    # Shares below the lowest cutoff cannot reach any user's top N. Halve it so that rounding cannot drop ties.
    second_pass_shares, _ = find_frequent_items(
        peers,
        memberships,
        ["user_id"],
        _SUPPORT_SMOOTHING,
        pending_users.metrics["lowest"] / 2,
    )
    return suggestions.join(pending_users.hinted, "user_id", "anti").unionByName(
        get_top_suggestions(second_pass_shares, pending_users)
    )


def backtest(sources: Sources, hidden: Column, destination: Destination) -> DataFrame:
    """Suggest groups with the memberships matching ``hidden`` held out, and record how many are recovered."""
    memberships = checkpoint(get_direct_memberships(sources))
    suggestions = checkpoint(suggest_groups(memberships.filter(~hidden)))
    recall_counts = (
        memberships.filter(hidden)
        .join(suggestions, _MEMBERSHIP_KEY, "left")
        .selectExpr("count(*) AS hidden_memberships", "count(score) AS recovered")
    )
    metrics = destination.write(QUALITY_TABLE, recall_counts).first()
    log.info(
        "suggestions recover %d of %d hidden memberships",
        metrics.recovered,
        metrics.hidden_memberships,
    )
    return suggestions
