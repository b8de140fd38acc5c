"""Tests for raw page parsing, the directory store and search. The malformed page bodies are synthetic."""

import pytest
from pyspark.sql import functions as F

from grantlens.directory import search
from grantlens.directory.ingest import USERS, DirectoryListing
from grantlens.directory.pages import check_listing_completeness, parse_pages
from grantlens.directory.store import DirectoryStore
from grantlens.sinks import FolderDestination
from tests.support import Account, frame, sorted_rows


def test_page_body_must_be_single_json_object(spark):
    valid = {
        "{}": 0,
        ' {"Resources": [{}, null, 5]}\n': 3,
        '{"Resources": null}': 0,
        '{"Resources": 5, "_end": []}': 0,
    }
    invalid = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"Resources": [{}',
    ]
    pages_df = parse_pages(frame(spark, "body", zip([*valid, *invalid])))
    assert dict(
        sorted_rows(pages_df, "body", F.array_size("resources"))
    ) == valid | dict.fromkeys(invalid)


def test_ingest_keeps_first_occurrence_and_quarantines_invalid_records(spark, tmp_path):
    account = Account()
    account.page(
        5,
        "account/Users",
        [
            {"id": "1", "userName": "late"},
            {"id": "2", "active": "no", "userName": "bo"},
        ],
    )
    for _ in range(2):
        account.page(
            3,
            "account/Users",
            [{"userName": "no id"}, {"id": "1"}, {"id": "1", "userName": "second"}],
        )
        account.page(4, "account/Users", "<html>")
    listing = DirectoryListing(
        account.sources(spark, tmp_path / "in")["dir_pages"], (USERS,)
    )

    outputs = listing.write(
        FolderDestination(spark, tmp_path / "out"), {"users": listing.users()}
    )

    assert sorted_rows(outputs["users"], "id", "user_name", "emails", "page_id") == [
        ("1", None, [], 3),
        ("2", "bo", [], 5),
    ]
    assert sorted_rows(
        outputs[USERS.quarantine], "page_id", "position", "reason", "raw"
    ) == [
        (3, 0, "record_without_id", '{"userName":"no id"}'),
        (4, None, "not_a_json_object", "<html>"),
    ]


def test_listing_is_complete_only_without_missing_pages(spark, tmp_path):
    two_records, account = [{}, {}], Account()
    listings = {
        "retried": [(1, two_records), (3, None), (3, [])],
        "no end": [(1, two_records)],
        "no start": [(3, [])],
        "gap": [(1, two_records), (5, [])],
    }
    for listing_id, pages in enumerate(listings.values()):
        for page_index, (start_index, body) in enumerate(pages):
            account.page(
                10 * listing_id + page_index,
                "account/Users",
                body,
                listing_id,
                start_index,
            )
    destination = FolderDestination(spark, tmp_path / "out")

    completeness_df = check_listing_completeness(
        account.sources(spark, tmp_path / "in")["dir_pages"], destination
    )

    assert sorted_rows(completeness_df, "listing_id", "is_complete") == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]
    assert sorted_rows(destination.read("rejected_pages"), "page_id", "reason") == [
        (1, "no_body")
    ]


def test_sync_upserts_listed_records_and_keeps_unlisted(spark, tmp_path):
    account = Account()
    account.user("1", "ann", "Ann")
    account.user("2", "bo")
    for group_id in "123":
        account.group(group_id, f"g{group_id}", "Users/1", "Users/2")
    account.page(
        1,
        "account/Users",
        [{"id": "1", "userName": "ann", "active": True}, {"id": "3"}],
    )
    updated_group = {
        "id": "1",
        "displayName": "g1",
        "members": [{"value": "3", "$ref": "Users/3"}],
    }
    account.page(2, "account/Groups", [updated_group, {"id": "2", "displayName": "g2"}])
    sources = account.sources(spark, tmp_path / "in")
    store = DirectoryStore(spark, str(tmp_path / "store"))
    store.load(sources)

    user_outcomes = sorted_rows(
        store.sync(sources["dir_pages"]).filter("record_type = 'user'"), "id", "outcome"
    )
    snapshot = {name: sorted_rows(table) for name, table in store.tables().items()}

    assert user_outcomes == [("1", "updated"), ("2", "unlisted"), ("3", "inserted")]
    assert snapshot["dir_users"] == [
        ("1", "ann", None, True),
        ("2", "bo", None, True),
        ("3", None, None, None),
    ]
    assert [(row[0], row[-1]) for row in snapshot["dir_group_members"]] == [
        ("1", "3"),
        ("3", "1"),
        ("3", "2"),
    ]

    store.load(sources)
    assert set(sorted_rows(store.sync(sources["dir_pages"]), "outcome")) == {
        ("unchanged",),
        ("unlisted",),
    }
    assert {
        name: sorted_rows(table) for name, table in store.tables().items()
    } == snapshot


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    account = Account()
    for user_id, name in [
        ("9", "a%"),
        ("10", "a%"),
        ("3", None),
        ("4", "Z"),
        ("5", "é"),
    ]:
        account.user(user_id, name)
    account.group("1", "of the account")
    account.group("1", "of the workspace", scope="workspace")
    return account.sources(spark, tmp_path_factory.mktemp("account"))


def test_search_matches_literally_and_respects_scope(sources):
    name_col = F.col("user_name")
    matches_df = search.search_directory(
        sources,
        [
            search.SearchFilter("user", name_col.contains("%")),
            search.SearchFilter("user", name_col != "a%"),
        ],
    )
    assert sorted_rows(matches_df, "filter_no", "id") == [
        (1, "10"),
        (1, "9"),
        (2, "4"),
        (2, "5"),
    ]
    assert sorted_rows(
        search.get(sources, "group", "1", "workspace"), "display_name"
    ) == [("of the workspace",)]


def test_paginate_sorts_by_code_point_with_nulls_last(sources):
    paginated_df = search.paginate(
        sources["dir_users"],
        "user_name",
        page_size=2,
        excluded_attributes=["user_name", "active"],
    )
    assert paginated_df.columns == [
        "id",
        "display_name",
        "list_position",
        "start_index",
    ]
    assert sorted_rows(paginated_df, "list_position", "id", "start_index") == [
        (1, "4", 1),
        (2, "10", 1),
        (3, "9", 3),
        (4, "5", 3),
        (5, "3", 5),
    ]
