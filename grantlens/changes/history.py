"""Build the validity periods of table grants from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.changes import log
from grantlens.model import GRANT_KEY
from grantlens.operators.ranking import add_global_row_number
from grantlens.operators.sieve import bloom_filtered_join
from grantlens.operators.staging import checkpoint, run_concurrently, stage

_CHANGE_SORT_COLUMNS = [*GRANT_KEY, "changed_at", "change_id"]


def with_previous_state(table_privileges: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate the valid changes and add ``was_held``, the state of the grant before each change.

    A window partitioned by grant would be skewed by grants that automation toggles frequently. Instead,
    the log is range-partitioned and numbered globally, and each change is joined to the previous row.
    A grant's first change has no predecessor, so it is joined to the initial state using step 0.
    """
    valid_changes = log.filter_valid_changes(changes)
    numbered_changes, changed_keys = run_concurrently(
        changes.sparkSession,
        lambda: add_global_row_number(
            valid_changes.distinct(), _CHANGE_SORT_COLUMNS, "step"
        ),
        lambda: stage(valid_changes.select(*GRANT_KEY).distinct()),
    )
    initial_grants = log.deduplicate_grants(
        bloom_filtered_join(table_privileges, changed_keys, GRANT_KEY, "semi")
    )
    previous_changes = numbered_changes.selectExpr(
        "step + 1 AS step", *GRANT_KEY, "is_grant AS left_held"
    )
    return (
        numbered_changes.join(previous_changes, ["step", *GRANT_KEY], "left")
        .withColumn("step", F.expr("IF(left_held IS NULL, 0, step)"))
        .join(
            initial_grants.selectExpr("*", "0L AS step", "true AS held_at_start"),
            [*GRANT_KEY, "step"],
            "left",
        )
        .withColumn("was_held", F.expr("coalesce(left_held, held_at_start, false)"))
        .drop("step", "left_held", "held_at_start")
    )


def build_grant_periods(table_privileges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per grant and validity period (SCD Type 2).

    ``valid_from`` is null for grants in the initial snapshot, and ``valid_to`` is null for grants still held.
    State transitions alternate between GRANT and REVOKE, so in sort order each REVOKE closes the period
    opened by the previous row, or otherwise the period from the initial snapshot.
    """
    initial_grants = log.deduplicate_grants(table_privileges)
    transitions = with_previous_state(table_privileges, changes).filter(
        "is_grant != was_held"
    )
    numbered_transitions = add_global_row_number(
        checkpoint(transitions.select(*_CHANGE_SORT_COLUMNS, "is_grant")),
        _CHANGE_SORT_COLUMNS,
        "turn",
    )
    changed_periods = checkpoint(
        numbered_transitions.groupBy(
            F.expr("IF(is_grant, turn, turn - 1) AS period"), *GRANT_KEY
        )
        .agg(
            F.expr("max(IF(is_grant, changed_at, NULL)) AS valid_from"),
            F.expr("max(IF(is_grant, change_id, NULL)) AS opened_by"),
            F.expr("max(IF(is_grant, NULL, changed_at)) AS valid_to"),
            F.expr("max(IF(is_grant, NULL, change_id)) AS closed_by"),
        )
        .drop("period")
    )
    never_revoked = initial_grants.join(
        changed_periods.filter("opened_by IS NULL"), GRANT_KEY, "anti"
    )
    return changed_periods.unionByName(never_revoked, allowMissingColumns=True)


def find_ineffective_changes(
    table_privileges: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the no-op changes, which indicate scripts or users acting on stale state."""
    noop_changes = with_previous_state(table_privileges, changes).filter(
        "is_grant = was_held"
    )
    return noop_changes.selectExpr(
        "change_id",
        "changed_at",
        "actor",
        *GRANT_KEY,
        "IF(is_grant, 'already_held', 'not_held') AS reason"
    )
