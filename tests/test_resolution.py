"""Tests for resolving grantee names to principals, using a hand-written directory."""

import pytest

from grantlens import AuditOptions
from grantlens.functions.names import default_group, fold
from tests.support import WORKSPACE_ID, Account, frame, sorted_rows

ADMINS = f"_workspace_admins_harbor_{WORKSPACE_ID}"
USERS = f"_workspace_users_harbor_{WORKSPACE_ID}"
SPOOFED_ADMINS = f"_workspace_admins_impostor_{WORKSPACE_ID}"


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    account = Account()
    for user_id, name in [
        ("1", "ann"),
        ("2", "bo"),
        ("9", "twin"),
        ("10", "twin"),
        ("3", None),
        ("4", SPOOFED_ADMINS),
    ]:
        account.user(user_id, name)
    account.service("1", "app", "Loader")
    account.service("5", "ann")
    account.group("1", "app", "Users/2")
    account.group("2", "empty")
    account.group("3", "loop", "Groups/4", "Users/1", "Users/1")
    account.group("4", None, "Groups/3", "ServicePrincipals/1", "Users/1")
    account.group(
        "5", "junk", "users/1", "Devices/1", None, "Users/3", "Users/404", "Groups/404"
    )
    account.group("6", "full", *[None] * 19, "Users/1", "Users/2")
    account.group("7", "admins", "Groups/7", scope="workspace")
    account.group("7", "same id, other scope", "Users/2")
    account.group("8", ADMINS, "Users/9")
    account.group("9", USERS, "Users/10")
    account.add("dir_group_members", "404", "account", 0, "Users/1", "1")
    account.own(None, "c")
    for grantee in [
        "ann",
        "app",
        "twin",
        "empty",
        "loop",
        "junk",
        "full",
        ADMINS,
        USERS,
        SPOOFED_ADMINS,
        "admins",
        " Ann",
    ]:
        account.grant(grantee, "c", "BROWSE")
    return account.audit(spark, tmp_path_factory.mktemp("account"))


def members(audit, grantee):
    return sorted_rows(
        audit.expanded.frame.filter(f"grantee_key = '{grantee}'"),
        "principal_type",
        "principal_id",
    )


def test_default_group_requires_full_name_match(spark):
    cases = [
        ("_workspace_admins_north_annex_42", "admins"),
        ("_workspace_users_høj2_42", "users"),
        ("_workspace_users_a_42\n", "users"),
        ("_workspace_users_a_42\r\n", None),
        ("_workspace_users_a_421", None),
        ("_workspace_users__42", None),
        ("_workspace_users_north-annex_42", None),
        ("_workspace_users_e\u0301_42", None),
        ("_workspace_Users_a_42", None),
        (" _workspace_users_a_42", None),
        ("analysts", None),
        (None, None),
    ]
    assert sorted_rows(
        frame(spark, "name group", cases), "name", default_group("name", 42)
    ) == sorted(cases, key=repr)


@pytest.mark.parametrize("workspace_id", [None, "", ".*"])
def test_audit_options_reject_invalid_workspace_id(workspace_id):
    with pytest.raises(ValueError, match="workspace id"):
        AuditOptions(workspace_id)


def test_name_normalization_preserves_accents_and_inner_whitespace(spark):
    cases = [
        ("  ZOE\u0308 ", "zoë"),
        ("a  B", "a  b"),
        ("\tA", "\ta"),
        ("ΟΔΟΣ", "οδος"),
        (None, None),
    ]
    assert sorted_rows(
        frame(spark, "name folded", cases), "name", fold("name")
    ) == sorted(cases, key=repr)


def test_names_resolve_by_precedence_then_lexicographic_id(audit):
    assert set(
        sorted_rows(audit.flat.frame, "grantee_key", "principal_type", "principal_id")
    ) == {
        ("ann", "user", "1"),
        ("app", "service_principal", "1"),
        ("twin", "user", "10"),
        ("empty", "group", "2"),
        ("loop", "group", "3"),
        ("junk", "group", "5"),
        ("full", "group", "6"),
        (ADMINS, "group", "7"),
        (USERS, "group", "9"),
        (SPOOFED_ADMINS, "user", "4"),
    }


def test_group_expansion_ignores_cycles_and_duplicates(audit):
    assert members(audit, "loop") == [("service_principal", "1"), ("user", "1")]


def test_unresolvable_member_entries_yield_no_members(audit):
    assert members(audit, "junk") == members(audit, "empty") == []


def test_workspace_group_expands_nested_account_groups(audit):
    assert members(audit, ADMINS) == [("user", "2")]


def test_invalid_entries_count_towards_member_limit(audit):
    assert members(audit, "full") == [("user", "1")]
    unlimited_audit = audit.with_options(AuditOptions(WORKSPACE_ID, member_limit=None))
    assert members(unlimited_audit, "full") == [("user", "1"), ("user", "2")]
