"""Tests for access history, checked against an independent point-in-time audit at each change timestamp."""

import random
from functools import cache
from itertools import groupby

import pytest
from grantlens.usage.queries import unexplained_use
from tests.moments import access_at, is_audited, principal_names
from tests.support import frame, sorted_rows
from tests.tangled_account import generate_random_account

CHANGE_LOG_TABLES = ["privilege_changes", "object_changes", "dir_member_changes"]
OUTSET, FOREVER = -(2**63), 2**63 - 1


def state_intervals(timestamps, states, end):
    """Collapse consecutive equal states into (state, valid_from, valid_to) intervals, dropping empty states."""
    transitions = [
        (state, next(group)[0])
        for state, group in groupby(zip(timestamps, states), key=lambda pair: pair[1])
    ]
    end_times = [valid_from for _, valid_from in transitions[1:]] + [end]
    return [
        (state, valid_from, valid_to)
        for (state, valid_from), valid_to in zip(transitions, end_times)
        if state
    ]


def test_access_events_are_checked_against_point_in_time_access(spark, tangled_dir):
    rows = generate_random_account(1).rows
    expected = set()
    cached_access_at = cache(
        lambda timestamp: access_at(rows, timestamp, member_limit=None)
    )
    for event_id, used_at, name, action, *table, outcome in map(
        dict.values, rows["table_access_log"]
    ):
        if (
            outcome == "OK"
            and action in ("READ", "WRITE")
            and name is not None
            and is_audited(rows, table)
        ):
            access_levels = [
                cached_access_at(used_at).get((principal, tuple(table)))
                for principal, principal_name in principal_names(rows).items()
                if principal_name == name
            ]
            if "write" not in access_levels and action.lower() not in access_levels:
                expected.add(
                    (
                        event_id,
                        (
                            "read_only"
                            if "read" in access_levels
                            else "no_access" if access_levels else "unknown_principal"
                        ),
                    )
                )
    assert len({reason for _, reason in expected}) == 3
    assert sorted(
        sorted_rows(unexplained_use(spark, tangled_dir), "event_id", "reason")
    ) == sorted(expected)
