"""End-to-end CLI tests, from argument parsing to output tables."""

import logging

import pytest
from pyspark.errors import AnalysisException
from grantlens.jobs.cli import main
from grantlens.jobs.refresh import ACCESS_TABLE_NAMES, iter_refresh_steps
from grantlens.model import DIRECT_TABLE_NAMES
from grantlens.sinks import SchemaDestination
from grantlens.sources.schemas import CATALOG_TABLES
from grantlens.sources.tables import catalog_table_name
from tests.support import Account, frame, sorted_rows

AUDIT_TABLES = [*DIRECT_TABLE_NAMES.values(), *ACCESS_TABLE_NAMES]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    account = Account()
    account.user("1", "ann")
    account.group("1", "crowd", *["Users/1"] * 21)
    account.page(1, "account/Users", [{"id": "1", "userName": "ann"}])
    account.grant("ghost", "a", "BROWSE")
    for path in ("a", "a.s", "a.s.t", "b", "b.s", "b.s.t"):
        account.own("ann", path)
    return account.deliver(tmp_path_factory.mktemp("account"))


def output(schema):
    return ["--output-catalog=spark_catalog", f"--output-schema={schema}"]


def refresh(schema, folder, catalogs):
    return [
        "refresh",
        *output(schema),
        f"--audit-catalogs={catalogs}",
        f"--source-folder={folder}",
        "--workspace-id=1",
    ]


@pytest.mark.parametrize("left_out", range(1, 6))
def test_missing_argument_exits_before_writing(spark, folder, left_out):
    args = refresh("never_made", folder, "a")
    del args[left_out]
    with pytest.raises(SystemExit):
        main(args, spark)
    assert not spark.catalog.databaseExists("never_made")


def test_refresh_logs_writes_and_overwrites_previous_output(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "grantlens"):
        main(refresh("nightly", folder, "*"), spark)
    for name in AUDIT_TABLES:
        assert sorted_rows(spark.table(f"nightly.{name}"), "catalog_name") == [
            ("a",),
            ("b",),
        ]
        assert f"wrote spark_catalog.nightly.{name}" in caplog.text
    assert sorted_rows(spark.table("nightly.unresolved_grantees"), "grantee") == [
        ("ghost",)
    ]
    assert sorted_rows(
        spark.table("nightly.truncated_groups"), "display_name", "dropped_count"
    ) == [("crowd", 1)]
    assert sum(record.levelno == logging.WARNING for record in caplog.records) == 2

    main(["dashboard", *output("nightly")], spark)
    dashboard_df = spark.table("nightly.dashboard_tables")
    assert sorted_rows(dashboard_df, "catalog_name", "sole_writer") == [
        ("a", "ann"),
        ("b", "ann"),
    ]

    main(refresh("nightly", folder, " a,B"), spark)
    assert all(spark.table(f"nightly.{name}").isEmpty() for name in AUDIT_TABLES)


def test_query_reads_catalog_views_and_writes_nothing_if_source_is_missing(
    spark, folder
):
    source_schema = SchemaDestination.unnamed(spark)
    for name in CATALOG_TABLES:
        source_schema.define_view(
            catalog_table_name(name), f"SELECT * FROM parquet.`{folder}/{name}.parquet`"
        )
    args = [
        *output("from_views"),
        f"--source-schema={source_schema}",
        "--workspace-id=1",
    ]

    with pytest.raises(AnalysisException, match="dir_"):
        main(["query", "access_rollup", "--validate", *args], spark)
    with pytest.raises(SystemExit):
        main(["query", "stream_last_use", *args], spark)
    assert spark.sql("SHOW TABLES IN from_views").isEmpty()

    main(["query", "validate_grant_sources", *args], spark)
    assert ("info_tables", 2) in sorted_rows(
        spark.table("from_views.validate_grant_sources_result"),
        "source_table",
        "row_count",
    )
