"""Tests for query plan properties that matter at cluster scale but are not visible in results."""

from collections import Counter
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from grantlens import Audit, AuditOptions, Sources
from grantlens.changes.ledger import GrantStateTable
from grantlens.groups import nesting
from grantlens.model import SOURCE_TABLE_KEY
from grantlens.operators.clustering import collect_cluster_ids
from grantlens.plans.resolution import filter_granted_groups
from grantlens.session import prepare_shared_folder
from tests.support import WORKSPACE_ID, Account, simulate_large_cluster, sorted_rows


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    audit = Audit.of_folder(
        spark, f"{data_dir}/sf0.001", AuditOptions(WORKSPACE_ID, catalogs=["main"])
    )
    audit.grants.stacked.explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    pushed_filters = [line for line in plan if line.startswith("PushedFilters")]
    assert len(pushed_filters) == 6 and all(",main)" in line for line in pushed_filters)
    assert not [line for line in plan if "description" in line or "grantor" in line]


def test_grants_skewed_to_one_group_and_schema_are_spread_across_partitions(
    spark, tmp_path
):
    session = simulate_large_cluster(spark)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    account = Account()
    for user in range(20):
        account.user(str(user), f"u{user}")
    account.group("1", "everyone", *(f"Users/{user}" for user in range(20)))
    for table in range(5000):
        account.grant("everyone", f"c.s.t{table}", "SELECT")
    sources = Sources.from_folder(session, account.deliver(tmp_path))
    audit = Audit(sources, AuditOptions(WORKSPACE_ID, catalogs=["c"]))

    for df in (audit.direct_grants("table"), audit.tables.supplied(audit.expanded)):
        partition_counts = Counter(sorted_rows(df, F.spark_partition_id()))
        assert max(partition_counts.values()) < partition_counts.total() / 3
    assert audit.table_readers().count() == 20 * 5000


@pytest.mark.parametrize(
    ("grantees", "tables"),
    [(["everyone"], 60), ([f"u{user}" for user in range(3000)], 1)],
)
def test_readers_of_one_table_block_are_spread_across_partitions(
    spark, tmp_path, grantees, tables
):
    session = simulate_large_cluster(spark)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    account = Account()
    account.own(None, "c")
    for user in range(3000):
        account.user(str(user), f"u{user}")
    account.group("1", "everyone", *(f"Users/{user}" for user in range(3000)))
    account.let_in("everyone", "c.s")
    for grantee, table in product(grantees, range(tables)):
        account.grant(grantee, f"c.s.t{table}", "SELECT")

    readers_df = account.audit(session, tmp_path, member_limit=None).read_access()

    partition_counts = dict(
        sorted_rows(readers_df.groupBy(F.spark_partition_id()).count())
    )
    assert (
        sum(partition_counts.values()) == 3000 * tables
        and max(partition_counts.values()) < 1000 * tables
    )


def test_group_cycle_is_traversed_only_when_reachable_from_a_grant(spark, tmp_path):
    account = Account()
    account.group("team", "team", "Groups/core")
    account.group("core", "core")
    for i in range(600):
        account.group(str(i), f"ring{i}", f"Groups/{(i + 1) % 600}")
    account.own("team", "quiet")
    account.own("ring7", "tangled")
    for catalog, expected_count in (("quiet", 2), ("tangled", 600)):
        audit = account.audit(spark, tmp_path, catalogs=[catalog])
        assert (
            audit.membership.groups_below(
                filter_granted_groups(audit.flat.frame)
            ).count()
            == expected_count
        )


def test_membership_paths_in_a_cycle_start_only_from_the_granted_group(spark, tmp_path):
    account = Account()
    account.user("1", "ann")
    for i in range(1499):
        account.group(str(i), f"ring{i}", f"Groups/{i + 1}")
    account.group("1499", "ring1499", "Groups/0", "Users/1")
    account.own("ring7", "c")
    paths_df = nesting.find_membership_paths(account.audit(spark, tmp_path))
    assert sorted_rows(paths_df, "grantee_key", "group_path", "depth") == [
        ("ring7", list(map(str, range(7, 1500))), 1493)
    ]


def test_single_table_lookup_avoids_full_scan_of_grant_state(spark, tmp_path):
    grants_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "'ann' AS grantee",
        "'c' AS table_catalog",
        "'s' AS table_schema",
        "'t' || id AS table_name",
        "'SELECT' AS privilege_type",
    )
    state_table = GrantStateTable(spark, str(tmp_path))
    state_table.load(grants_df)
    cluster_df = state_table.held(
        clusters=grants_df.filter("table_name = 't7'")
        .agg(collect_cluster_ids(SOURCE_TABLE_KEY))
        .first()[0]
    )
    assert "t7" in [row.table_name for row in cluster_df.collect()]
    scan = cluster_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 5_000


def test_cluster_mode_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        prepare_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
