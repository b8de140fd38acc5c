"""Tests for merging and replaying the privilege change log."""

from grantlens.changes import history, queries
from grantlens.changes.incremental import AccessTables
from grantlens.changes.ledger import GrantStateTable
from grantlens.jobs.dashboard import refresh_datasets
from grantlens.jobs.refresh import RefreshRun, write_direct_table
from grantlens.model import LEVELS
from grantlens.sinks import SchemaDestination
from tests.support import Account, at, sorted_rows


def test_grant_state_ignores_stale_and_duplicate_changes(spark, tmp_path):
    account = Account()
    for grantee in ("ann", "ann", "bo", None):
        account.grant(grantee, "c.s.t", "SELECT")
    account.change(1, 10, "REVOKE", "ann")
    account.change(2, 10, "GRANT", "cy")
    account.change(3, 10, "grant", "di")
    account.change(4, 5, "GRANT", "ann", late=60)
    sources = account.sources(spark, tmp_path / "in")
    grant_state = GrantStateTable(spark, str(tmp_path / "ledger"))
    changes_df = sources["privilege_changes"]
    grant_state.load(sources["table_privileges"])

    assert grant_state.apply(0, changes_df.filter("change_id < 4")).count() == 2
    assert grant_state.apply(1, changes_df).isEmpty()

    assert sorted_rows(grant_state.held(), "grantee", "last_change_id") == [
        ("bo", None),
        ("cy", 2),
    ]
    assert sorted_rows(grant_state.rejected_changes.read(), "change_id", "reason") == [
        (3, "unknown_change_type")
    ]
    assert sorted_rows(grant_state.rejected_grants.read(), "grantee", "reason") == [
        (None, "names_no_grant")
    ]


def test_grant_periods_skip_no_op_changes(spark, tmp_path):
    account = Account()
    account.grant("ann", "c.s.t", "SELECT")
    account.grant("cy", "c.s.t", "SELECT")
    for change_id, change_type in enumerate(
        ["GRANT", "REVOKE", "REVOKE", "GRANT", "REVOKE", "GRANT"]
    ):
        account.change(change_id, 0, change_type, "ann")
    account.change(9, 0, "REVOKE", "bo")
    sources = account.sources(spark, tmp_path)
    tables = sources["table_privileges"], sources["privilege_changes"]

    assert sorted_rows(
        history.build_grant_periods(*tables), "grantee", "opened_by", "closed_by"
    ) == [
        ("ann", 3, 4),
        ("ann", 5, None),
        ("ann", None, 1),
        ("cy", None, None),
    ]
    no_op_changes = sorted_rows(
        history.find_ineffective_changes(*tables), "change_id", "reason"
    )
    assert no_op_changes == [(0, "already_held"), (2, "not_held"), (9, "not_held")]


def account_with_shared_table():
    account = Account()
    for user_id, name in enumerate(["ann", "bo", "cy"]):
        account.user(str(user_id), name)
    account.group("1", "staff", "Users/0", "Users/1", "Users/2")
    account.group("2", "pair", "Users/0", "Users/1")
    account.own(None, "c")
    account.let_in("staff", "c.s")
    account.grant("pair", "c.s.t", "SELECT", "MODIFY")
    account.grant("ann", "c.s.t", "SELECT")
    account.grant("bo", "c.s.quiet", "SELECT")
    account.change(1, 1, "REVOKE", "pair")
    return account


def test_batch_rewrites_only_affected_tables_and_is_idempotent(spark, tmp_path):
    account = account_with_shared_table()
    account.change(2, 2, "GRANT", "cy", "c.s.new")
    audit = account.audit(spark, tmp_path / "in")
    folder = str(tmp_path / "access")

    for _ in range(2):
        tables = AccessTables(audit, folder)
        tables.load()
        tables.apply(0, audit.sources["privilege_changes"])
        assert sorted_rows(
            tables.read(), "principal", "table_name", "table_access_label"
        ) == [
            ("ann", "t", "read"),
            ("ann", "t", "write"),
            ("bo", "quiet", "read"),
            ("cy", "new", "read"),
        ]
    assert (
        spark.read.parquet(f"{folder}/table_grants_read/batch-0")
        .filter("table_name = 'quiet'")
        .isEmpty()
    )


def test_incremental_refresh_resumes_and_dashboard_reads_result(spark, tmp_path):
    account = account_with_shared_table()
    folder = str(tmp_path / "access")
    destination = SchemaDestination.unnamed(spark)
    queries.incremental_access_refresh(
        spark, account.deliver(tmp_path / "in"), folder=folder, cuts=[at(0)]
    )
    first_run_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "access").rglob("part-*")
    }

    account.change(2, 2, "GRANT", "pair")
    audit = account.audit(spark, tmp_path / "in")
    access_df = queries.incremental_access_refresh(
        spark, audit.sources, folder=folder, cuts=[], destination=destination
    )

    assert first_run_mtimes == {
        file: file.stat().st_mtime_ns for file in first_run_mtimes
    }
    assert sorted_rows(destination.read("table_grants_write"), "principal") == [
        ("ann",),
        ("bo",),
    ]
    assert sorted_rows(destination.read("table_grants_read")) == sorted_rows(
        access_df.filter("table_access_label = 'read'")
    )
    for level in LEVELS:
        write_direct_table(audit, level, RefreshRun(destination))
    assert sorted_rows(
        refresh_datasets(destination), "readable_tables", "writer_count"
    ) == [(2, 2)]


def test_surviving_access_is_evaluated_at_revoke_time_per_ability(spark, tmp_path):
    account = account_with_shared_table()
    account.change(2, 5, "GRANT", "bo")
    account.change(3, 6, "REVOKE", "staff")
    account.change(4, 7, "REVOKE", "ann")
    account.grant("staff", "c.s.all", "ALL_PRIVILEGES")
    account.grant("pair", "c.s.all", "SELECT")
    account.grant("ann", "c.s.all", "MODIFY")
    account.grant("cy", "c.s.all", "MODIFY")
    account.change(5, 1, "REVOKE", "staff", "c.s.all", "ALL_PRIVILEGES")

    surviving_df = queries.access_surviving_revokes(spark, account.deliver(tmp_path))

    # After change 1, group "pair" has only MODIFY on c.s.t, so bo has no access until change 2. Change 3 is a no-op.
    assert sorted_rows(
        surviving_df, "change_id", "principal", "ability", "kept_via"
    ) == [
        (1, "ann", "read", ["ann"]),
        (5, "ann", "read", ["pair"]),
        (5, "ann", "write", ["ann"]),
        (5, "bo", "read", ["pair"]),
    ]
