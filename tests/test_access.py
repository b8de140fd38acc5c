"""Tests for effective access and audit findings, using a hand-built account fixture."""

import pytest

from grantlens import AuditOptions
from grantlens.reports import estimates, exposure, findings, provenance
from tests.support import WORKSPACE_ID, Account, sorted_rows


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    account = Account()
    names = [
        "boss",
        "combined",
        "modifier",
        "no catalog",
        "no schema",
        "owner",
        "reader",
        "shouter",
    ]
    for user_id, name in enumerate(names):
        account.user(str(user_id), name, active=name != "reader")
    account.group("1", "readers", "Users/1", "Users/6")
    account.group("2", "editors", "Users/1", "Users/2")
    account.group("3", "staff", "Groups/1", "Groups/2", "Users/5", "Users/7")

    for path, owner in {
        "c": "boss",
        "c.s": "boss",
        "c.s.t": "owner",
        "c.s.lonely": "reader",
        "system": None,
    }.items():
        account.own(owner, path)
    account.let_in("staff", "c.s")
    account.grant("staff", "c", "BROWSE")
    account.grant("no schema", "c", "ALL_PRIVILEGES")
    account.grant("no catalog", "c.s", "ALL_PRIVILEGES")
    account.grant("readers", "c.s.t", "SELECT", "SELECT")
    account.grant("editors", "c.s.t", "MODIFY")
    account.grant("reader", "c.s.t", "SELECT", "MODIFY ", "APPLY_TAG", None)
    account.grant("shouter", "c.s.t", "select")
    account.grant("boss", "c.s.t", None)
    account.add("table_privileges", "boss", "c", None, "t", "SELECT")
    for blocked_user in ("no catalog", "no schema"):
        account.grant(blocked_user, "c.s.t", "SELECT")
    for excluded_schema in ("system.s", "unlisted.s", "c.information_schema"):
        account.let_in("boss", excluded_schema)
        account.grant("boss", f"{excluded_schema}.t", "SELECT")
    return account.audit(spark, tmp_path_factory.mktemp("account"))


def test_read_access_requires_all_three_levels_without_inheritance(audit):
    columns = [
        "principal",
        "table_name",
        "catalog_privilege",
        "schema_privilege",
        "table_privilege",
    ]
    assert sorted_rows(audit.read_access(), *columns) == [
        ("combined", "t", ["USE_CATALOG"], ["USE_SCHEMA"], ["MODIFY", "SELECT"]),
        ("owner", "t", ["USE_CATALOG"], ["USE_SCHEMA"], ["OWNER"]),
        ("reader", "lonely", ["USE_CATALOG"], ["USE_SCHEMA"], ["OWNER"]),
        (
            "reader",
            "t",
            ["USE_CATALOG"],
            ["USE_SCHEMA"],
            ["APPLY_TAG", "MODIFY ", "SELECT"],
        ),
    ]


def test_write_access_requires_read_privilege(audit):
    writers = sorted_rows(audit.write_access(), "principal", "table_name")
    assert writers == [("combined", "t"), ("owner", "t"), ("reader", "lonely")]


def test_null_privileges_produce_empty_list(audit):
    assert sorted_rows(
        audit.table_privileges().filter("principal = 'boss'"), "privilege_type"
    ) == [([],)]


def test_empty_ignored_schemas_includes_null_schema_grants(audit):
    unfiltered_audit = audit.with_options(
        AuditOptions(WORKSPACE_ID, ignored_schemas=[])
    )
    readers_df = unfiltered_audit.table_readers().filter("principal = 'boss'")
    assert sorted_rows(readers_df, "schema_name") == [("information_schema",), (None,)]


def test_explicit_catalogs_override_defaults(audit):
    scoped_audit = audit.with_options(
        AuditOptions(WORKSPACE_ID, catalogs=["system", "unlisted", "unlisted", "C"])
    )
    assert sorted_rows(scoped_audit.read_access(), "principal", "catalog_name") == [
        ("boss", "system"),
        ("boss", "unlisted"),
    ]


def test_empty_catalog_list_returns_no_access_and_zero_totals(audit):
    empty_audit = audit.with_options(AuditOptions(WORKSPACE_ID, catalogs=[]))
    assert sorted_rows(empty_audit.read_access()) == []
    assert sorted_rows(exposure.rollup(empty_audit.access_blocks())) == [
        ("total", None, None, 0, 0, 0, 0)
    ]
    assert sorted_rows(estimates.estimate_reader_counts(empty_audit)) == [
        ("total", None, None, 0)
    ]


def test_custom_access_accepts_arbitrary_privilege_names(audit):
    labelled_df = audit.custom_access(
        {"typo": ["select", "it's"], "edit": ["MODIFY"], "none": []}
    )
    assert sorted_rows(labelled_df, "principal", "table_access_label") == [
        ("combined", "edit"),
        ("modifier", "edit"),
        ("shouter", "typo"),
    ]


def test_blocked_grants_report_missing_privileges(audit):
    assert sorted_rows(
        findings.find_blocked_grants(audit),
        "principal",
        "lacks_catalog",
        "lacks_schema",
        "lacks_read",
    ) == [
        ("modifier", False, False, True),
        ("no catalog", True, False, False),
        ("no schema", False, True, False),
    ]


def test_write_access_from_two_groups_is_reported(audit):
    combined = sorted_rows(
        findings.find_combined_write_access(audit),
        "principal",
        "select_via",
        "modify_via",
    )
    assert combined == [("combined", ["readers"], ["editors"])]


def test_direct_grant_covered_by_group_is_redundant(audit):
    redundant = sorted_rows(
        findings.redundant_grants(audit), "grantee", "privilege_type", "covered_by"
    )
    assert redundant == [("reader", "SELECT", ["readers"])]


def test_reports_inactive_user_access_and_orphaned_objects(audit):
    assert sorted_rows(findings.find_inactive_access(audit)) == [
        ("user", "6", "reader", "c", 2, 1, 2)
    ]
    assert sorted_rows(
        findings.find_orphaned_objects(audit), "table_name", "reason"
    ) == [("lonely", "inactive")]


def test_revocation_impact_counts_only_access_with_no_other_source(audit):
    assert sorted_rows(provenance.group_revocation_impact(audit)) == [
        ("editors", "2", 0, 0, 0),
        ("readers", "1", 1, 1, 1),
        ("staff", "3", 4, 3, 2),
    ]
