"""Tests for the ML models on held-out data and on synthetic accounts with known ground truth."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens import Audit, Sources
from grantlens.learning import memberships, personas, queries, revocations, roles
from grantlens.model import GRANT_KEY, PRINCIPAL_KEY, TABLE_KEY
from grantlens.operators.cooccurrence import VOTE_SCALE, find_frequent_items
from grantlens.options import EXAMPLE_OPTIONS
from grantlens.sinks import FolderDestination
from tests.support import Account, frame, sorted_rows, run_sql

COUNT_COLUMNS = ["catalog_count", "schema_count", "read_tables", "write_tables"]
PERMISSION_KEY = [*TABLE_KEY, "privilege_type"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(params=["folder", "tangled_dir"])
def any_folder(request):
    return request.getfixturevalue(request.param)


def test_persona_clusters_are_compact_and_ordered_by_access_counts(spark, any_folder):
    clusters_pdf = queries.cluster_principals(spark, any_folder).toPandas()
    readers_pdf = (
        run_sql("principal_access_counts", any_folder)
        .to_pandas()
        .query("read_tables > 0")
    )
    assert (
        len(clusters_pdf.merge(readers_pdf, on=[*PRINCIPAL_KEY, *COUNT_COLUMNS]))
        == len(clusters_pdf)
        == len(readers_pdf)
    )

    features = np.log1p(clusters_pdf[COUNT_COLUMNS].to_numpy(float))
    centroids = np.array(
        [
            features[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(8)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.97
    assert distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ].sum() <= 0.25 * features.var(axis=0).sum() * len(clusters_pdf)
    assert centroids[0].sum() < centroids[4].sum() < centroids[7].sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_assign_personas_with_fewer_distinct_points_than_clusters(spark, kinds):
    counts_df = frame(
        spark,
        " ".join(COUNT_COLUMNS),
        [(1, 1, 10**kind, 0) for kind in range(kinds)] * 2,
    )
    assignments = set(
        sorted_rows(personas.assign_personas(counts_df), "read_tables", "cluster_id")
    )
    assert assignments == {(10**kind, kind) for kind in range(kinds)}


def test_predicts_revocations_without_label_leakage(spark, folder, tmp_path):
    destination = FolderDestination(spark, tmp_path)
    scored_pdf = queries.predict_revocations(
        spark, folder, destination=destination
    ).toPandas()
    n_pos = scored_pdf.revoked.sum()
    n_neg = (~scored_pdf.revoked).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.revoked].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.7
    assert (
        scored_pdf.score.between(0, 1).all()
        and not scored_pdf.duplicated(GRANT_KEY).any()
    )
    assert destination.read(
        revocations.QUALITY_TABLE
    ).first().area_under_roc == pytest.approx(auc)

    is_held_out = F.expr("length(table_name) % 4 = 0")
    sources = Sources.from_folder(spark, folder)
    masked_sources = sources.replacing(
        privilege_changes=sources["privilege_changes"].where(~is_held_out)
    )
    comparison_pdf = (
        revocations.backtest(masked_sources, EXAMPLE_OPTIONS, is_held_out, destination)
        .toPandas()
        .merge(scored_pdf, on=GRANT_KEY)
    )
    assert len(comparison_pdf) == len(scored_pdf) and not comparison_pdf.revoked_x.any()
    assert comparison_pdf.score_x.to_numpy() == pytest.approx(
        comparison_pdf.score_y.to_numpy()
    )


def test_all_held_out_grants_are_labelled_and_scored_on_edge_case_data(
    spark, tangled_dir
):
    events_pdf = run_sql("grant_events", tangled_dir).to_pandas()
    initial_grants = events_pdf[events_pdf.change_id.isna()][GRANT_KEY].itertuples(
        index=False
    )
    revoked_grants = set(
        events_pdf.query("change_type == 'REVOKE'")[GRANT_KEY].itertuples(index=False)
    )
    scored = sorted_rows(queries.predict_revocations(spark, tangled_dir))
    expected = [
        (*grant, grant in revoked_grants)
        for grant in initial_grants
        if len(grant.table_name) % 4 == 0
    ]
    assert sorted(row[:-1] for row in scored) == sorted(expected)
    assert all(0 <= row[-1] <= 1 for row in scored)


@pytest.mark.parametrize("min_share", [0.05, 0.3])
def test_suggestions_match_brute_force_ranking(spark, tangled_dir, min_share):
    memberships_df = memberships.get_direct_memberships(
        Sources.from_folder(spark, tangled_dir)
    )
    groups_by_user = defaultdict(set)
    for user, group in sorted_rows(memberships_df, "user_id", "group_id"):
        groups_by_user[user].add(group)
    group_sizes = Counter(
        group for groups in groups_by_user.values() for group in groups
    )
    weights = {
        user: VOTE_SCALE // len(groups) for user, groups in groups_by_user.items()
    }

    def support(*groups):
        return sum(
            weight
            for user, weight in weights.items()
            if groups_by_user[user].issuperset(groups)
        )

    def score(user, group):
        pseudocount = 2 * (support() // len(weights))
        confidences = [
            support(user_group, group) / (support(user_group) + pseudocount)
            for user_group in groups_by_user[user]
        ]
        return max([group_sizes[group] / (len(weights) + 2), *confidences])

    expected = [
        (user, group, rank, score(user, group))
        for user, groups in groups_by_user.items()
        for rank, group in enumerate(
            sorted(set(group_sizes) - groups, key=lambda g: (-score(user, g), g))[:5],
            start=1,
        )
    ]
    assert sorted(
        sorted_rows(memberships.suggest_groups(memberships_df, min_share=min_share))
    ) == sorted(expected)


def account_with_signal_in_fifth_smallest_group():
    """Return (user, group) rows that put ann in four two-member groups and one five-member team."""
    rows = [(user, f"tiny{i}") for i in range(4) for user in ("ann", f"stranger{i}")]
    return rows + [(user, "team") for user in ("ann", "bo", "cy", "di", "ed")]


def test_suggestions_consider_all_of_a_users_groups(spark):
    rows = account_with_signal_in_fifth_smallest_group() + [
        (user, "tools") for user in ("bo", "cy", "di", "ed")
    ]
    rows += [(f"other{i}", "popular") for i in range(9)]
    suggestions_df = memberships.suggest_groups(frame(spark, "user_id group_id", rows))
    assert sorted_rows(
        suggestions_df.where("user_id = 'ann' AND suggestion_rank = 1"), "group_id"
    ) == [("tools",)]


def test_weak_cooccurrence_outranks_lower_global_popularity(spark):
    rows = [(f"u{i}", "team") for i in range(30)] + [("u1", "tools"), ("u2", "tools")]
    rows += [(f"other{i}", f"trio{i // 3}") for i in range(300)]
    suggestions_df = memberships.suggest_groups(frame(spark, "user_id group_id", rows))
    assert sorted_rows(
        suggestions_df.where("user_id = 'u0' AND suggestion_rank = 1"), "group_id"
    ) == [("tools",)]


def test_users_in_many_groups_do_not_cause_pair_explosion(spark):
    rows = [
        (user, group)
        for group in range(2000)
        for user in ("admin", "robot", f"own{group}")[: 2 + group % 2]
    ]
    items_df = frame(spark, "user_id group_id", rows)
    _, votes_df = find_frequent_items(
        items_df.withColumnRenamed("group_id", "circle"), items_df, ["user_id"], 2, 0.05
    )
    assert votes_df.count() <= len(rows)


def test_learns_rare_category_in_high_cardinality_feature(spark, tmp_path):
    account = Account()
    for i in range(600 * 25):
        account.grant("ann", f"common{i % 600}.s.t{i}", "SELECT")
    for i in range(20):
        account.grant("ann", f"rare.s.t{i}", "SELECT")
        account.change(i, 0, "REVOKE", "ann", f"rare.s.t{i}")
    is_held_out = F.expr("table_name = 't0'")
    destination = FolderDestination(spark, tmp_path / "out")
    scored_df = revocations.backtest(
        account.sources(spark, tmp_path / "in"),
        EXAMPLE_OPTIONS,
        is_held_out,
        destination,
    )
    scores = dict(sorted_rows(scored_df, "table_catalog", "score"))
    assert scores["rare"] > 100 * scores["common0"]


def test_suggestions_outperform_popularity_baseline(spark, folder, tmp_path):
    destination = FolderDestination(spark, tmp_path)
    suggestions = queries.suggest_group_memberships(
        spark, folder, destination
    ).collect()
    all_pairs = set(
        sorted_rows(
            memberships.get_direct_memberships(Sources.from_folder(spark, folder)),
            "user_id",
            "group_id",
        )
    )
    held_out_pairs = {
        (user, group) for user, group in all_pairs if user[-1] == group[-1]
    }
    train_pairs = all_pairs - held_out_pairs

    group_sizes = Counter(group for _, group in train_pairs)
    popular_groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))
    users = {user for user, _ in train_pairs}
    baseline_pairs = {
        (user, group)
        for user in users
        for group in [g for g in popular_groups if (user, g) not in train_pairs][:5]
    }
    suggested_pairs = {(row.user_id, row.group_id) for row in suggestions}
    assert not suggested_pairs & train_pairs and {
        group for _, group in suggested_pairs
    } <= set(group_sizes)
    assert len(suggested_pairs & held_out_pairs) >= 1.25 * len(
        baseline_pairs & held_out_pairs
    )
    assert sorted_rows(destination.read(memberships.QUALITY_TABLE)) == [
        (len(held_out_pairs), len(suggested_pairs & held_out_pairs))
    ]

    ranks_by_user = defaultdict(list)
    for row in sorted(suggestions, key=lambda row: (-row.score, row.suggestion_rank)):
        ranks_by_user[row.user_id].append(row.suggestion_rank)
    assert ranks_by_user == dict.fromkeys(users, [1, 2, 3, 4, 5])


def test_mine_roles_recovers_known_role_despite_missing_grant(spark, tmp_path):
    account = Account()
    account.own(None, "c")
    for user in range(12):
        account.user(str(user), f"u{user}")
        account.grant(f"u{user}", f"c.s.private{user}", "SELECT")
        for table in range(6):
            if (user, table) != (0, 0):
                account.grant(
                    f"u{user}", f"c.{'s' if table < 4 else 'other'}.t{table}", "SELECT"
                )
    for grantee, privilege in [
        ("u1", "SELECT"),
        ("u1", None),
        ("u2", None),
        (None, "SELECT"),
        ("U0", "SELECT"),
    ]:
        account.grant(grantee, "c.s.t0", privilege)
    roles_df = queries.mine_roles(spark, account.deliver(tmp_path))
    metrics = sorted_rows(
        roles_df,
        "entry_type",
        "member_count",
        "grant_count",
        "replaced_grants",
        "added_privileges",
    )
    assert Counter(metrics) == {
        ("member", 12, 6, 71, 1): 12,
        ("grant", 12, 6, 71, 1): 6,
    }


def test_mine_roles_finds_one_role_per_team_in_shared_schema(spark, tmp_path):
    account = Account()
    account.own(None, "c")
    for user in range(50):
        account.user(str(user), f"u{user}")
    # Five disjoint teams, and two more that overlap them and each other.
    teams = [range(start, start + 10) for start in (0, 10, 20, 30, 40, 3, 6)]
    for team_index, team in enumerate(teams):
        for user, table in product(team, range(6)):
            account.grant(f"u{user}", f"c.s.t{team_index}_{table}", "SELECT")
    members_df = queries.mine_roles(spark, account.deliver(tmp_path)).where(
        "entry_type = 'member'"
    )
    role_members = sorted_rows(
        members_df.groupBy("role_name").agg(
            F.sort_array(F.collect_list(F.expr("int(principal_id)")))
        )
    )
    assert sorted(members for _, members in role_members) == sorted(map(list, teams))


def test_role_metrics_are_consistent_with_existing_grants(spark, folder):
    roles_pdf = roles.propose_roles(
        Audit.of_folder(spark, folder, EXAMPLE_OPTIONS)
    ).toPandas()
    members_pdf = roles_pdf.query("entry_type == 'member'")[
        ["role_name", *PRINCIPAL_KEY]
    ]
    role_grants_pdf = members_pdf.merge(
        roles_pdf.query("entry_type == 'grant'")[["role_name", *PERMISSION_KEY]]
    )
    existing_pdf = (
        run_sql("held_grants", folder)
        .to_pandas()
        .eval("personal = grantee == principal")
    )
    role_grants_pdf = role_grants_pdf.merge(
        existing_pdf.groupby(
            [*PRINCIPAL_KEY, *PERMISSION_KEY], as_index=False
        ).personal.any(),
        how="left",
    )

    metrics_pdf = roles_pdf.drop_duplicates("role_name")
    assert (
        role_grants_pdf.personal.isna().sum()
        == metrics_pdf.added_privileges.sum()
        <= 0.1 * len(role_grants_pdf)
    )
    assert (
        len(roles_pdf)
        < metrics_pdf.replaced_grants.sum()
        <= role_grants_pdf.personal.sum()
    )
