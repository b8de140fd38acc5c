"""Diagnostics for which group member entries an audit skips, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.model import GROUP, GROUP_KEY, PRINCIPAL_KEY
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.ranking import top_n_per_group
from grantlens.operators.staging import run_concurrently, stage
from grantlens.plans.membership import entries, records
from grantlens.sources import Sources


def count_member_entries(sources: Sources) -> DataFrame:
    """Count the member entries of each non-empty group."""
    return (
        sources["dir_group_members"]
        .groupBy(*GROUP_KEY)
        .agg(F.expr("count(*) AS entry_count"))
    )


def find_truncated_groups(sources: Sources, member_limit: int | None) -> DataFrame:
    """Return groups with more than ``member_limit`` entries, with the ordinal of the first dropped entry."""
    if member_limit is None:
        string_cols = [*GROUP_KEY, "display_name"]
        bigint_cols = ["entry_count", "dropped_count", "first_dropped_ordinal"]
        ddl_fields = [
            *(f"{name} string" for name in string_cols),
            *(f"{name} bigint" for name in bigint_cols),
        ]
        return sources.spark.createDataFrame([], ", ".join(ddl_fields)).limit(0)
    return (
        sources["dir_groups"]
        .withColumnRenamed("id", "group_id")
        .join(
            count_member_entries(sources).filter(f"entry_count > {member_limit}"),
            GROUP_KEY,
        )
        .join(_first_dropped_ordinals(sources, member_limit), GROUP_KEY)
        .selectExpr(
            *GROUP_KEY,
            "display_name",
            "entry_count",
            f"entry_count - {member_limit} AS dropped_count",
            "first_dropped_ordinal",
        )
    )


def resolve_entry_statuses(sources: Sources, member_limit: int) -> DataFrame:
    """Return every member entry with its matching record, if any, its status and whether it is within the limit."""
    lookup_df = records(sources).selectExpr(
        *PRINCIPAL_KEY, "principal", "true AS found"
    )
    staged_lookup, staged_cutoffs = run_concurrently(
        sources.spark,
        lambda: stage(lookup_df),
        lambda: stage(_first_dropped_ordinals(sources, member_limit)),
    )
    with_cutoff_df = skew_aware_join(
        entries(sources), staged_cutoffs, GROUP_KEY, "left"
    )
    return skew_aware_join(
        with_cutoff_df, staged_lookup, PRINCIPAL_KEY, "left"
    ).selectExpr(
        *GROUP_KEY,
        "ordinal",
        "principal_id AS member_value",
        "principal_type AS member_type",
        "principal AS member_name",
        f"""CASE WHEN principal_type IS NULL THEN 'ignored'
                 WHEN found IS NULL THEN 'missing'
                 WHEN principal IS NULL AND principal_type != '{GROUP}' THEN 'unnamed'
                 ELSE 'resolved' END AS status""",
        "coalesce(ordinal < first_dropped_ordinal, true) AS within_limit",
    )


def _first_dropped_ordinals(sources: Sources, member_limit: int) -> DataFrame:
    ranked_df = top_n_per_group(
        sources["dir_group_members"], GROUP_KEY, ["ordinal"], member_limit + 1, "place"
    )
    return ranked_df.filter(f"place > {member_limit}").selectExpr(
        *GROUP_KEY, "ordinal AS first_dropped_ordinal"
    )
