"""Tests for shuffle behavior when broadcast joins are disabled. All names and records are synthetic."""

import re
from collections import namedtuple

import pytest

from grantlens import AuditOptions
from grantlens.changes import impact
from grantlens.changes.incremental import IncrementalAudit
from grantlens.jobs import refresh
from grantlens.learning import roles
from grantlens.model import DIRECT_TABLE_NAMES
from grantlens.operators import sieve
from grantlens.operators.staging import checkpoint, stage
from grantlens.plans.comparison import between_directories
from grantlens.plans.resolution import SuppliedMaps
from grantlens.reports import exposure, provenance, recertification
from grantlens.reports.findings import redundant_grants
from grantlens.sinks import KeyedTable
from grantlens.sinks.destinations import FolderDestination
from grantlens.sources import validation
from grantlens.usage.findings import dormant, unexplained
from grantlens.usage.log import Review
from tests.support import WORKSPACE_ID, Account, simulate_large_cluster, at, sorted_rows

USERS, TABLES = 20, 1280
OPTIONS = AuditOptions(WORKSPACE_ID)

Shuffle = namedtuple("Shuffle", "keys columns rows")


def iter_shuffles(plan):
    node_name = plan.nodeName()
    if node_name == "Exchange":
        keys, columns = (
            set(re.findall(r"(\w+)#", str(part)))
            for part in (plan.outputPartitioning(), plan.output())
        )
        yield Shuffle(
            keys, columns, plan.metrics().apply("shuffleRecordsWritten").value()
        )
    if node_name == "AdaptiveSparkPlan":
        yield from iter_shuffles(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        yield from iter_shuffles(plan.plan())
    for i in range(plan.children().size()):
        yield from iter_shuffles(plan.children().apply(i))


def max_shuffled_rows(shuffles, column):
    return max(
        (shuffle.rows for shuffle in shuffles if column in shuffle.columns), default=0
    )


@pytest.fixture
def large(spark):
    return simulate_large_cluster(spark)


@pytest.fixture
def watch(large, monkeypatch):
    """Provide a function that runs a job and returns its rows and shuffles, including those of its checkpoints."""
    df_class, captured_dfs = type(large.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )

    def run(job, *args):
        captured_dfs.clear()
        captured_dfs.append(job(*args))
        rows = sorted_rows(captured_dfs[-1])
        return rows, [
            shuffle
            for df in captured_dfs
            for shuffle in iter_shuffles(df._jdf.queryExecution().executedPlan())
        ]

    return run


@pytest.fixture
def team():
    """Build an account in which one group gives all users read access to all tables."""
    account = Account()
    account.own(None, "c")
    for user in range(USERS):
        account.user(str(user), f"u{user}")
    account.group("1", "team", *(f"Users/{user}" for user in range(USERS)))
    account.let_in("team", "c.s")
    for table in range(TABLES):
        account.grant("team", f"c.s.t{table}", "SELECT")
    return account


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
@pytest.mark.parametrize("most_words", [1, 4, 1000])
def test_bloom_filtered_join_is_exact_at_any_filter_saturation(
    large, monkeypatch, how, most_words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = large.range(900).selectExpr("nullif(id % 400, 3) AS key", "id")
    keys = stage(
        large.range(200).selectExpr(
            "int(nullif(id % 150 * 3, 6)) AS key", "id AS value"
        )
    )
    assert sorted_rows(
        sieve.bloom_filtered_join(df, keys, ["key"], how)
    ) == sorted_rows(df.join(keys.frame, "key", how))


def test_checking_few_access_events_does_not_expand_all_grants(
    large, watch, team, tmp_path
):
    team.change(1, 5, "REVOKE", "team", "c.s.t0")
    team.change(2, 7, "GRANT", "team", "c.s.t0")
    for minute in (4, 6, 8):
        team.use(minute, minute, "u0", path="c.s.t0")
        team.use(minute + 1, minute, "u0", path="c.s.t1")
    rows, shuffles = watch(unexplained, team.sources(large, tmp_path), OPTIONS)
    assert [(row[0], row[-1]) for row in rows] == [
        (6, "no_access")
    ] and max_shuffled_rows(shuffles, "principal_id") < TABLES


@pytest.mark.parametrize(("most_words", "most_moved"), [(1000, 4000), (1, 40_000)])
def test_keyed_table_read_limits_shuffled_rows(
    large, watch, monkeypatch, tmp_path, most_words, most_moved
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    initial_df = large.range(20_000).selectExpr("id DIV 20 AS key", "0 AS version")
    table = KeyedTable(large, str(tmp_path), initial_df.schema, ["key"])
    table.load(initial_df)
    table.merge(0, initial_df.filter("key < 300").selectExpr("key", "1 AS version"))
    table.merge(
        1,
        initial_df.filter("key < 200").selectExpr("key", "2 AS version"),
        large.range(250).toDF("key"),
    )
    rows, shuffles = watch(table.read)
    assert sorted(rows) == sorted(
        [(key, (key < 300) + (key < 200)) for key in [*range(200), *range(250, 1000)]]
        * 20
    )
    assert max_shuffled_rows(shuffles, "version") < most_moved


def test_incremental_batch_does_not_shuffle_grants_of_unaffected_tables(
    large, watch, team, tmp_path
):
    audit = team.audit(large, tmp_path)
    incremental_audit = IncrementalAudit(audit)
    grants_df = audit.sources["table_privileges"]
    tables = incremental_audit.tables_named_in(
        grants_df.filter("table_name LIKE 't__'")
    )
    rows, shuffles = watch(incremental_audit.access_to, tables, grants_df, "read")
    assert (
        len(rows) == 90 * USERS
        and max_shuffled_rows(shuffles, "table_name") < TABLES / 4
    )


def count_principal_object_shuffles(shuffles):
    return sum({"principal_id", "catalog_name"} <= shuffle.keys for shuffle in shuffles)


def test_read_access_combines_all_three_levels_in_one_shuffle(
    large, watch, team, tmp_path
):
    team.grant("team", "c.closed.t", "SELECT")
    rows, shuffles = watch(team.audit(large, tmp_path).read_access)
    assert (
        len(rows) == USERS * TABLES and count_principal_object_shuffles(shuffles) == 1
    )


def test_rollup_aggregates_principals_in_one_pass(large, watch, team, tmp_path):
    rows, shuffles = watch(exposure.rollup, team.audit(large, tmp_path).access_blocks())
    assert [row[3:] for row in rows] == [(USERS * TABLES, TABLES, USERS, 0)] * 3
    assert count_principal_object_shuffles(shuffles) == 2


def test_validation_shuffles_valid_grants_once(large, watch, team, tmp_path):
    for table in range(1, TABLES):
        team.own("u0", f"c.s.t{table}")
    rows, shuffles = watch(validation.findings, team.sources(large, tmp_path))
    assert [(row[4], row[-1]) for row in rows if row[0] == "table_privileges"] == [
        ("t0", ["dangling"])
    ]
    assert (
        sum(shuffle.rows for shuffle in shuffles if "privilege_type" in shuffle.columns)
        < 1.2 * TABLES
    )


def test_revoke_impact_does_not_expand_all_grants(large, watch, team, tmp_path):
    team.grant("u0", "c.s.t0", "SELECT")
    team.change(1, 5, "REVOKE", "u0", "c.s.t0")
    rows, shuffles = watch(
        impact.surviving_access, team.sources(large, tmp_path), OPTIONS
    )
    assert [row[-3:] for row in rows] == [
        ("u0", "read", ["team"])
    ] and max_shuffled_rows(shuffles, "table_name") < TABLES / 4


def test_catalog_schema_access_shuffles_each_level_once(large, watch, team, tmp_path):
    rows, shuffles = watch(team.audit(large, tmp_path).catalog_schema_access)
    assert len(rows) == USERS and count_principal_object_shuffles(shuffles) == 2


def test_role_mining_shuffles_all_grants_once(large, watch, team, tmp_path):
    team.grant("u0", "c.s.t0", "MODIFY", "MODIFY")
    for user in ("u0", "u1"):
        team.grant(user, "c.s.t1", "MODIFY")
    rows, shuffles = watch(roles._get_shared_permissions, team.audit(large, tmp_path))
    assert rows == [("user", user, "c", "s", "t1", "MODIFY", True) for user in "01"]
    assert sum(shuffle.rows >= TABLES for shuffle in shuffles) == 1


def test_unused_access_is_not_shuffled_for_access_log_join(
    large, watch, team, tmp_path
):
    team.use(1, 1, "u0", path="c.s.t0")
    rows, shuffles = watch(dormant, team.audit(large, tmp_path), Review(at(2)))
    assert (
        len(rows) == USERS * TABLES - 1
        and max_shuffled_rows(shuffles, "principal_id") < len(rows) / 10
    )


def test_redundant_grants_are_compared_while_packed(large, watch, team, tmp_path):
    team.let_in("u0", "c.s")
    for table in range(TABLES):
        team.grant("u0", f"c.s.t{table}", "SELECT")
    rows, shuffles = watch(redundant_grants, team.audit(large, tmp_path))
    assert [row[-1] for row in rows] == [["team"]] * (TABLES + 2) and max_shuffled_rows(
        shuffles, "principal_id"
    ) < 2 * TABLES


def test_access_diff_does_not_shuffle_grants_of_unchanged_tables(
    large, watch, team, tmp_path
):
    team.change(1, 5, "REVOKE", "team", "c.s.t0")
    sources = team.sources(large, tmp_path)
    rows, shuffles = watch(
        impact.access_diff, sources, OPTIONS, sources["privilege_changes"]
    )
    assert [row[-3:] for row in rows] == [("t0", "read", "none")] * USERS
    assert max_shuffled_rows(shuffles, "table_name") < TABLES / 4


def test_two_directories_are_compared_in_one_shuffle(large, watch, team, tmp_path):
    audits = (
        team.audit(large, tmp_path, member_limit=limit) for limit in (USERS - 1, None)
    )
    rows, shuffles = watch(between_directories, *audits)
    assert len(rows) == TABLES and count_principal_object_shuffles(shuffles) == 1


def test_sole_writer_aggregation_shuffles_only_writers(large, watch):
    column_exprs = [
        "'c' AS catalog_name",
        "'s' AS schema_name",
        "'user' AS principal_type",
        "'u' || id AS principal",
    ]
    access_df = large.range(TABLES).selectExpr(
        *column_exprs, "'t' || id AS table_name", "id = 0 AS can_write"
    )
    rows, shuffles = watch(exposure.audiences, access_df)
    assert rows[:2] == [
        ("t0", "c", "s", 1, 1, 1, "u0"),
        ("t1", "c", "s", 1, 0, 0, None),
    ]
    assert max_shuffled_rows(shuffles, "max") == 1


def test_read_provenance_is_computed_in_one_shuffle(large, watch, team, tmp_path):
    rows, shuffles = watch(provenance.explain_reads, team.audit(large, tmp_path))
    assert [row[-3:] for row in rows] == [
        (["team"],) * 3
    ] * USERS * TABLES and count_principal_object_shuffles(shuffles) == 1


def test_replay_finds_revokes_and_checks_catalog_schema_access_only_for_remaining_grants(
    large, watch, team, tmp_path
):
    revoke_count = 200
    team.grant("u0", "c.s.t0", "SELECT")
    for table in range(revoke_count):
        team.change(table, 5, "REVOKE", "team", f"c.s.t{table}")
    rows, shuffles = watch(
        impact.surviving_access, team.sources(large, tmp_path), OPTIONS
    )
    assert [row[-3:] for row in rows] == [("u0", "read", ["u0"])]
    assert (
        max_shuffled_rows(shuffles, "table_catalog") == 0
        and max_shuffled_rows(shuffles, "change_id") < revoke_count * USERS / 4
    )


@pytest.mark.parametrize(("arguments", "suffix"), [((), ".gz"), (("none",), ".csv")])
def test_reviewers_are_resolved_per_table_block(
    large, watch, team, tmp_path, arguments, suffix
):
    team.own("u1", "c.s")
    for table in range(1, TABLES):
        team.own("u0" if table % 2 else "ghost", f"c.s.t{table}")
    team.grant("u2", "c.s.t0", "OWNER")
    audit = team.audit(large, tmp_path / "sources")
    rows, shuffles = watch(
        recertification.export_sheets, audit, str(tmp_path), *arguments
    )
    assert len(rows) == USERS * TABLES
    assert {row[2:4] for row in rows} == {
        (f"t{table}", "u0" if table % 2 else "u1") for table in range(TABLES)
    }
    assert (
        max_shuffled_rows(shuffles, "reviewer")
        == 0
        < max_shuffled_rows(shuffles, "owners")
        < TABLES / 4
    )
    assert {
        part_file.suffix
        for part_file in tmp_path.glob("owner_reviews/catalog=c/part-*")
    } == {suffix}


class CheckpointingFolder(FolderDestination):
    def write(self, name, df, *args):
        return super().write(name, checkpoint(df), *args)


def test_append_refresh_resolves_table_grants_while_packed(
    large, watch, team, tmp_path
):
    audit = team.audit(large, tmp_path / "sources")
    destination = CheckpointingFolder(large, tmp_path / "audit")

    def run_append():
        refresh.refresh(audit, destination, "append")
        return destination.read("table_direct_grants")

    rows, shuffles = watch(run_append)
    grantee_shuffles = [
        shuffle for shuffle in shuffles if shuffle.keys - {"_salt"} == {"grantee"}
    ]
    assert (
        len(rows) == TABLES
        and 0 < max_shuffled_rows(grantee_shuffles, "grantee") < TABLES / 4
    )


@pytest.mark.parametrize("repeats", [2, TABLES])
def test_unpacking_grants_preserves_duplicates_and_nulls(
    large, team, tmp_path, repeats
):
    team.grant(
        "u0",
        "c.s.t0",
        *["SELECT"] * repeats,
        "MODIFY",
        None,
        None,
        "RARE",
        "RARE",
        "OWNER",
    )
    team.own("u0", "c.s.t0")
    team.grant("ghost", "c.s.t1", "SELECT")
    team.add("table_privileges", "u1", "c", None, "t", "SELECT")
    team.add("table_privileges", "u1", "c", "s", None, "SELECT")
    audit = team.audit(large, tmp_path, ignored_schemas=())
    unpacked_rows = sorted_rows(audit.direct_grants("table", packed=True))
    assert (
        unpacked_rows == sorted_rows(audit.direct_grants("table"))
        and len(unpacked_rows) == TABLES + repeats + 9
    )


def test_only_principals_with_multiple_names_are_canonicalized(large, watch):
    principal_exprs = [
        "'user' AS principal_type",
        "string(id DIV 20) AS principal_id",
        "IF(id = 7, 'a', 'b') AS principal",
    ]
    mapping_df = large.range(4000).selectExpr(
        *principal_exprs,
        "string(NULL) AS principal_display_name",
        "'g' || id grantee_key",
    )
    grantees_df = mapping_df.selectExpr("grantee_key", "1L AS grant_count")
    rows, shuffles = watch(
        SuppliedMaps(mapping_df, mapping_df.union(mapping_df)).expand, grantees_df
    )
    assert sorted(rows) == sorted(
        ("user", str(n // 20), "ab"[n >= 20], None, f"g{n}", 1) for n in range(4000)
    )
    principal_shuffles = [
        shuffle
        for shuffle in shuffles
        if shuffle.keys - {"_salt"} == {"principal_type", "principal_id"}
    ]
    assert max_shuffled_rows(principal_shuffles, "grantee_key") < 400


def test_summary_does_not_shuffle_audit_table_name_with_principals(
    large, watch, tmp_path
):
    principal_exprs = [
        "'c' AS catalog_name",
        "'user' AS principal_type",
        "string(nullif(id % 3, 0)) AS principal_id",
    ]
    privileges_df = large.range(6).selectExpr(
        *principal_exprs,
        "IF(id > 0, 'A', NULL) privilege_type",
        "array(1, 2) table_privilege",
    )
    destination = FolderDestination(large, tmp_path)
    privilege_counts = dict.fromkeys(DIRECT_TABLE_NAMES.values(), 5) | dict.fromkeys(
        refresh.ACCESS_TABLE_NAMES, 12
    )
    for name in privilege_counts:
        destination.write(name, privileges_df)
    rows, shuffles = watch(refresh.summary, destination)
    assert rows == sorted(
        (name, "c", 6, 2, count) for name, count in privilege_counts.items()
    )
    assert not any(
        {"audit_table", "principal_id"} <= shuffle.columns for shuffle in shuffles
    )
