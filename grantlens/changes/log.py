"""Validation and ordering rules for grants and their changes. Also supports streaming DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.model import GRANT_KEY

GRANT = "GRANT"
REVOKE = "REVOKE"

_HAS_COMPLETE_GRANT_KEY = " AND ".join(f"{name} IS NOT NULL" for name in GRANT_KEY)
_HAS_VALID_CHANGE_TYPE = f"change_type IN ('{GRANT}', '{REVOKE}')"


def filter_complete_grants(table_privileges: DataFrame) -> DataFrame:
    """Return the rows with no nulls in the grant key, keeping duplicates."""
    return table_privileges.filter(_HAS_COMPLETE_GRANT_KEY)


def deduplicate_grants(table_privileges: DataFrame) -> DataFrame:
    """Return the distinct grant keys, excluding any that contain a null."""
    return filter_complete_grants(table_privileges).select(*GRANT_KEY).distinct()


def filter_incomplete_grants(table_privileges: DataFrame) -> DataFrame:
    """Return the rows with a null in the grant key, adding a rejection ``reason``."""
    return table_privileges.filter(f"NOT ({_HAS_COMPLETE_GRANT_KEY})").selectExpr(
        "*", "'names_no_grant' AS reason"
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return GRANT and REVOKE changes with a complete grant key, adding ``is_grant`` and keeping duplicates."""
    return changes.filter(
        f"{_HAS_VALID_CHANGE_TYPE} AND {_HAS_COMPLETE_GRANT_KEY}"
    ).selectExpr(
        "change_id",
        "changed_at",
        "actor",
        *GRANT_KEY,
        f"change_type = '{GRANT}' AS is_grant",
    )


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with an unknown type or an incomplete grant key, adding a rejection ``reason``."""
    return changes.filter(
        f"({_HAS_VALID_CHANGE_TYPE} AND {_HAS_COMPLETE_GRANT_KEY}) IS NOT TRUE"
    ).selectExpr(
        "*",
        f"IF({_HAS_COMPLETE_GRANT_KEY}, 'unknown_change_type', 'names_no_grant') AS reason",
    )


def get_latest_changes(valid_changes: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the state of each changed grant after its latest change, regardless of arrival order."""
    latest_change = F.expr("max(struct(changed_at, change_id, is_grant)) AS last")
    return (
        valid_changes.groupBy(*GRANT_KEY)
        .agg(
            latest_change,
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .selectExpr(
            *GRANT_KEY,
            "last.is_grant AS is_held",
            "last.change_id AS last_change_id",
            "last.changed_at AS last_changed_at",
            *aggregations,
        )
    )


def replay_changes(table_privileges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the grants held after applying ``changes``, without persisting a state table."""
    latest_changes = get_latest_changes(filter_valid_changes(changes))
    unchanged_grants = deduplicate_grants(table_privileges).join(
        latest_changes, GRANT_KEY, "anti"
    )
    return unchanged_grants.unionByName(
        latest_changes.filter("is_held").select(*GRANT_KEY)
    )


def split_log_into_batches(
    changes: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split the log by ``logged_at`` into one batch per cutoff, plus a final batch for the remaining changes."""
    batch_id_col = sum(
        ((F.col("logged_at") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    return [
        changes.filter(batch_id_col == batch_id) for batch_id in range(len(cutoffs) + 1)
    ]
