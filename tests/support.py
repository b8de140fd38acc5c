"""Helpers for building small test accounts and comparing results. All names and records are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from grantlens import Audit, AuditOptions, Sources
from grantlens.model import LEVELS
from grantlens.operators.joins import MIN_SLICE_SETTING
from grantlens.options import EXAMPLE_OPTIONS
from grantlens.registry import build_statement
from grantlens.sources import SCHEMAS

WORKSPACE_ID = EXAMPLE_OPTIONS.workspace_id
START = datetime(2025, 3, 1, tzinfo=UTC)


def at(minute):
    return START + timedelta(minutes=minute)


class Account:
    """Test data builder for all source tables. Object paths are dotted: ``catalog``, ``catalog.schema`` and so on."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table, *values):
        columns = SCHEMAS[table].names
        self.rows[table].append(
            dict(zip(columns, [*values, *[None] * (len(columns) - len(values))]))
        )

    def user(self, user_id, name, display_name=None, active=True):
        self.add("dir_users", user_id, name, display_name, active)

    def service(self, service_id, name, display_name=None, active=True):
        self.add("dir_service_principals", service_id, name, display_name, active)

    def group(self, group_id, name, *members, scope="account"):
        self.add("dir_groups", group_id, scope, name)
        for index, ref in enumerate(members):
            self.add(
                "dir_group_members",
                group_id,
                scope,
                10 * index,
                ref,
                ref and ref.partition("/")[2],
            )

    def own(self, owner, path):
        parts = path.split(".")
        self.add(
            ["info_catalogs", "info_schemata", "info_tables"][len(parts) - 1],
            *parts,
            owner,
        )

    def grant(self, grantee, path, *privileges, grantor=None):
        parts = path.split(".")
        table = ["catalog_privileges", "schema_privileges", "table_privileges"][
            len(parts) - 1
        ]
        for privilege in privileges:
            self.add(table, grantee, *parts, privilege, grantor)

    def let_in(self, grantee, schema_path):
        self.grant(grantee, schema_path.split(".")[0], "USE_CATALOG")
        self.grant(grantee, schema_path, "USE_SCHEMA")

    def change(
        self,
        change_id,
        minute,
        change_type,
        grantee,
        path="c.s.t",
        privilege="SELECT",
        actor=None,
        late=0,
    ):
        changed_at = START + timedelta(minutes=minute)
        logged_at = changed_at + timedelta(minutes=late)
        grant = [grantee, *path.split("."), privilege]
        self.add(
            "privilege_changes",
            change_id,
            changed_at,
            logged_at,
            actor,
            change_type,
            *grant,
        )

    def alter(self, change_id, minute, change_type, grantee, path, privilege=None):
        parts = path.split(".")
        target = [
            LEVELS[len(parts) - 1],
            grantee,
            *parts,
            *[None] * (3 - len(parts)),
            privilege,
        ]
        self.add(
            "object_changes",
            change_id,
            at(minute),
            at(minute),
            None,
            change_type,
            *target,
        )

    def relist(self, change_id, minute, change_type, group_id, ordinal, ref=None):
        membership = [group_id, "account", ordinal, ref, ref and ref.partition("/")[2]]
        self.add(
            "dir_member_changes",
            change_id,
            at(minute),
            at(minute),
            None,
            change_type,
            *membership,
        )

    def use(self, event_id, minute, name, action="READ", path="c.s.t", outcome="OK"):
        self.add(
            "table_access_log",
            event_id,
            at(minute),
            name,
            action,
            *path.split("."),
            outcome,
        )

    def page(self, page_id, endpoint, body, listing_id=1, start_index=1):
        text = json.dumps({"Resources": body}) if isinstance(body, list) else body
        self.add("dir_pages", page_id, listing_id, endpoint, start_index, START, text)

    def deliver(self, folder):
        """Append each table's buffered rows as a new Parquet part file, then clear the buffer."""
        for name, rows in self.rows.items():
            table_dir = Path(folder) / f"{name}.parquet"
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
                pq.write_table(
                    pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
                    part_file,
                )
                rows.clear()
        return str(folder)

    def sources(self, spark, folder):
        return Sources.from_folder(spark, self.deliver(folder))

    def audit(self, spark, folder, **options):
        return Audit(self.sources(spark, folder), AuditOptions(WORKSPACE_ID, **options))


def simulate_large_cluster(spark):
    """Return a session that disables auto-broadcast and salts even tiny keys, to exercise large-cluster code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_SLICE_SETTING, "1")
    return session


def frame(spark, columns, rows):
    """Create a DataFrame from space-separated column names and row tuples."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, keeping duplicates."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=repr,
    )


def run_sql(name, folder):
    """Run the named SQL statement in DuckDB over a folder of source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(build_statement(name)))


def assert_matches_sql(result, name, folder):
    """Assert that a DataFrame or Arrow table has the same schema and rows as the result of SQL statement ``name``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(name, folder)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    assert (
        not actual_rows - expected_rows
    ), f"unexpected rows, such as {list(actual_rows - expected_rows)[:3]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing rows, such as {list(expected_rows - actual_rows)[:3]}"


def _normalize_type(arrow_type):
    """Strip engine-specific details from an Arrow type: list element names and a timestamp's specific time zone."""
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    return (
        "instant"
        if pa.types.is_timestamp(arrow_type) and arrow_type.tz
        else str(arrow_type)
    )


def _row_multiset(table):
    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    )
