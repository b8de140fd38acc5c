"""Tests for streaming jobs across multiple input batches, restarts and crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from grantlens import Audit, Sources
from grantlens.options import EXAMPLE_OPTIONS
from grantlens.streaming import alerts, audit_tables, directory, monitoring
from grantlens.streaming.runtime import read_source_stream
from tests.support import Account, sorted_rows
from tests.tangled_account import generate_random_account


def adapt_standalone_job(build_job):
    return lambda stream, sources, options, folder: build_job(stream, folder)


def access_tables(stream, sources, options, folder):
    return audit_tables.access_tables(
        stream, Audit(sources, options), folder, compact_every=1
    )


JOBS = {
    "stream_direct_table_grants": ("table_privileges", audit_tables.direct_grants),
    "stream_write_access": (
        "table_privileges",
        partial(audit_tables.write_access, compact_every=1),
    ),
    "stream_access_tables": ("privilege_changes", access_tables),
    "stream_self_grants": ("privilege_changes", alerts.self_grants),
    "stream_short_lived_grants": (
        "privilege_changes",
        adapt_standalone_job(alerts.short_lived_grants),
    ),
    "stream_current_grants": (
        "privilege_changes",
        adapt_standalone_job(monitoring.current_grants),
    ),
    "stream_grant_activity": (
        "privilege_changes",
        adapt_standalone_job(monitoring.hourly_activity),
    ),
    "stream_change_bursts": (
        "privilege_changes",
        adapt_standalone_job(monitoring.bursts),
    ),
    "stream_directory_pages": (
        "dir_pages",
        adapt_standalone_job(directory.first_sightings),
    ),
    "stream_last_use": ("table_access_log", adapt_standalone_job(monitoring.last_uses)),
}


def with_crash_after_write(job):
    """Return a copy of the job that fails after writing its table but before Spark commits the batch."""
    flow, *other_flows = job.flows

    def write_then_fail(batch_id, batch_df):
        flow.write(batch_id, batch_df)
        raise RuntimeError("crash made up for the test")

    return replace(job, flows=[replace(flow, write=write_then_fail), *other_flows])


def interrupted_run(spark, name, scratch):
    """Write the input in two interleaved halves, crash on the second, and restart from on-disk state alone."""
    source_table, build_job = JOBS[name]
    account = generate_random_account(2)
    input_dir = str(scratch / "in")
    rows = account.rows[source_table]

    def create_job():
        stream = read_source_stream(
            spark, input_dir, source_table, maxFilesPerTrigger=1
        )
        return build_job(
            stream,
            Sources.from_folder(spark, input_dir),
            EXAMPLE_OPTIONS,
            str(scratch / "job"),
        )

    account.rows[source_table] = rows[::2]
    account.deliver(input_dir)
    initial_job = create_job()
    initial_job.catch_up()
    account.rows[source_table] = rows[1::2]
    account.deliver(input_dir)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        with_crash_after_write(initial_job).catch_up()
    return create_job().catch_up().toArrow(), input_dir


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    scratch = tmp_path_factory.mktemp("jobs")
    yield {
        name: pool.submit(interrupted_run, spark.newSession(), name, scratch / name)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def test_late_change_merges_two_session_windows(spark, tmp_path):
    account = Account()

    def get_bursts_after_changes(*minutes):
        for minute in minutes:
            account.change(minute, minute, "GRANT", "ann", actor="bo")
        stream = read_source_stream(
            spark, account.deliver(tmp_path / "in"), "privilege_changes"
        )
        return sorted_rows(
            monitoring.bursts(stream, str(tmp_path / "job"), at_least=2).catch_up(),
            "change_count",
        )

    assert get_bursts_after_changes(0, 30, 61, 62, 63, 200) == [(2,), (3,)]
    assert get_bursts_after_changes(45) == [(6,)]


def test_revoke_matches_grant_within_one_hour_inclusive(spark, tmp_path):
    account = Account()
    changes = [
        (5, 59, "GRANT"),
        (4, 59, "REVOKE"),
        (6, 59, "REVOKE"),
        (1, 119, "REVOKE"),
        (7, 119.001, "REVOKE"),
    ]
    for change in random.Random(0).sample(changes * 2, 10):
        account.change(*change, "ann")
    stream = read_source_stream(
        spark, account.deliver(tmp_path / "in"), "privilege_changes"
    )
    pairs_df = alerts.short_lived_grants(stream, str(tmp_path / "job")).catch_up()
    assert sorted_rows(pairs_df, "grant_change_id", "revoke_change_id") == [
        (5, 1),
        (5, 6),
    ]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("stream_direct_table_grants", "grantee", ["ghost", None]),
        ("stream_current_grants", "reason", ["names_no_grant", "unknown_change_type"]),
        ("stream_directory_pages", "reason", ["no_body", "record_without_id"]),
    ],
)
def test_invalid_rows_are_quarantined(spark, tmp_path, name, column, expected):
    account = Account()
    account.own(None, "c")
    for grantee, path in [
        ("ghost", "c.s.t"),
        (None, "c.s.t"),
        ("ghost", "unaudited.s.t"),
    ]:
        account.grant(grantee, path, "SELECT")
    for _ in range(2):
        account.change(1, 0, "DENY", "ann")
        account.change(2, 0, "GRANT", None)
        account.page(1, "account/Users", None)
        account.page(2, "account/Users", [{"displayName": "Ann"}])
    sources, (source_table, build_job) = (
        account.sources(spark, tmp_path / "in"),
        JOBS[name],
    )

    job = build_job(
        read_source_stream(spark, tmp_path / "in", source_table),
        sources,
        EXAMPLE_OPTIONS,
        str(tmp_path / "job"),
    )

    assert job.catch_up().isEmpty()
    assert [value for (value,) in sorted_rows(job.rejected.read(), column)] == expected
