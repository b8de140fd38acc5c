"""Tests for loading and validating source tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantlens import Audit, Sources
from grantlens.options import EXAMPLE_OPTIONS
from grantlens.registry import all_queries
from grantlens.sinks import FolderDestination
from grantlens.sources import SourceSchemaError
from grantlens.sources.schemas import CATALOG_TABLES, DIRECTORY_TABLES
from grantlens.sources.validation import FINDINGS_TABLE, validate
from tests.support import Account, assert_matches_sql, frame, sorted_rows


def test_loads_sources_from_catalog_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for schema, table_names in (
        ("views", CATALOG_TABLES),
        ("people", DIRECTORY_TABLES),
    ):
        spark.sql(f"CREATE SCHEMA {schema}")
        for name in table_names:
            spark.catalog.createTable(
                f"{schema}.{name.removeprefix('info_')}", f"{folder}/{name}.parquet"
            )
    audit = Audit(
        Sources.from_catalog(spark, "people", information_schema="views"),
        EXAMPLE_OPTIONS,
    )
    assert_matches_sql(audit.direct_grants(), "direct_grants", folder)


def test_allows_missing_optional_columns_and_drops_extra_columns(spark):
    input_df = frame(spark, "extra catalog_owner catalog_name", [(1, "ann", "c")])
    assert sorted_rows(
        Sources.from_frames(spark, info_catalogs=input_df)["info_catalogs"]
    ) == [("c", "ann", None, None)]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"catalog_name": ["c"]}, "catalog_owner is missing"),
        (
            {"catalog_name": ["c"], "catalog_owner": [7]},
            "catalog_owner is bigint, not string",
        ),
    ],
)
def test_rejects_stored_table_with_schema_mismatch(spark, tmp_path, columns, complaint):
    sources = Account().sources(spark, tmp_path / "in")
    pq.write_table(
        pa.table(columns), tmp_path / "in" / "info_catalogs.parquet" / "part-0.parquet"
    )
    with pytest.raises(SourceSchemaError, match=complaint):
        validate(sources, FolderDestination(spark, tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("query", "output"),
    [("table_read_access", "destination"), ("stream_write_access", "folder")],
)
def test_missing_column_fails_job_before_writing(spark, tmp_path, query, output):
    folder = Account().deliver(tmp_path / "in a%20b")
    without_grantee = pa.table(
        dict.fromkeys(
            ["table_catalog", "table_schema", "table_name", "privilege_type"], ["x"]
        )
    )
    pq.write_table(without_grantee, f"{folder}/table_privileges.parquet/part-1.parquet")
    outputs = {
        "destination": FolderDestination(spark, tmp_path / "out"),
        "folder": str(tmp_path / "out"),
    }
    with pytest.raises(SourceSchemaError, match="grantee is missing"):
        all_queries()[query](spark, folder, **{output: outputs[output]})
    assert not (tmp_path / "out").exists()


def test_invalid_rows_are_written_with_all_failure_reasons(spark, tmp_path):
    account = Account()
    account.own("ann", "c")
    account.own(None, "gone.s")
    account.grant("ann", "c", "BROWSE", grantor="bo")
    account.grant("ann", "c", "BROWSE", "USE_CATALOG", grantor="cy")
    account.add("schema_privileges", "ann", "c", None, None)
    destination = FolderDestination(spark, tmp_path / "out")

    counts_df = validate(account.sources(spark, tmp_path / "in"), destination)

    assert sorted_rows(
        destination.read(FINDINGS_TABLE), "source_table", "copies", "reasons"
    ) == [
        ("catalog_privileges", 2, ["repeated"]),
        ("info_schemata", 1, ["null_grantee", "dangling"]),
        ("schema_privileges", 1, ["null_schema", "null_privilege", "dangling"]),
    ]
    assert ("table_privileges", 0, 0, 0, 0, 0, 0) in sorted_rows(counts_df)
