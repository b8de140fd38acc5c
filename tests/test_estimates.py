"""Tests that compare sketch estimates and samples with exact counts."""

import math

import pandas as pd
import pytest

from grantlens.model import ACCESS_KEY
from grantlens.reports import estimates, queries
from tests.support import sorted_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "tangled"])
def folder(request, data_dir, tangled_dir):
    return {"sample": f"{data_dir}/sf0.01", "tangled": tangled_dir}[request.param]


@pytest.fixture(scope="module")
def access(folder):
    return run_sql("access_levels", folder).to_pandas()


def test_reader_estimates_are_within_five_percent(spark, folder):
    exact = {
        tuple(row.values())[:3]: row["reader_count"]
        for row in run_sql("access_rollup", folder).to_pylist()
    }
    estimated = {
        row[:3]: row[3]
        for row in sorted_rows(queries.approx_reader_counts(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_percentiles_are_within_rank_error_bound(spark, folder, access):
    counts = access.groupby(["catalog_name", "principal_type", "principal_id"]).size()
    percentile_rows = queries.approx_access_percentiles(spark, folder).collect()
    assert sum(row.principal_count for row in percentile_rows) == len(counts)
    for row in percentile_rows:
        sorted_counts = sorted(counts[row.catalog_name, row.principal_type])
        size = len(sorted_counts)
        assert row.max_tables == sorted_counts[-1]
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in [
                n
                for rank, n in enumerate(sorted_counts, 1)
                if abs(rank - quantile * size) <= size / 1000 + 1
            ]


def test_heavy_grantees_satisfy_frequency_and_error_bounds(spark, folder):
    grants_pdf = pd.read_parquet(f"{folder}/table_privileges.parquet").dropna(
        subset="grantee"
    )
    totals = grants_pdf.table_catalog.value_counts()
    heavy_hitters = {
        row[:2]: row[2:]
        for row in sorted_rows(queries.approx_heavy_grantees(spark, folder))
    }
    for (catalog, grantee), row_count in (
        grants_pdf.groupby(["table_catalog", "grantee"]).size().items()
    ):
        if row_count >= totals[catalog] / 100 or (catalog, grantee) in heavy_hitters:
            estimate, total = heavy_hitters.pop((catalog, grantee))
            assert (
                total == totals[catalog]
                and abs(estimate - row_count) <= total / 200 <= row_count
            )
    assert not heavy_hitters


def test_finds_heavy_grantees_when_cardinality_exceeds_sketch_capacity(spark):
    grants_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "'c' AS table_catalog",
        """CASE WHEN id % 1000 < 330 THEN 'a third' WHEN id % 1000 < 340 THEN 'one percent'
                WHEN id % 1000 < 344 THEN 'too light' ELSE string(id) END AS grantee""",
    )
    heavy_hitters = dict(
        sorted_rows(
            estimates.find_heavy_grantees(grants_df, 0.01), "grantee", "row_estimate"
        )
    )
    assert heavy_hitters == pytest.approx(
        {"a third": 66_000, "one percent": 2_000}, abs=200
    )


def test_review_sample_meets_stratum_quotas_with_valid_access_rows(
    spark, folder, access
):
    sample_pdf = (
        queries.sample_access_for_review(spark, folder)
        .toPandas()
        .merge(access, on=ACCESS_KEY)
    )
    assert not sample_pdf.duplicated(ACCESS_KEY).any()
    stratum_cols = ["catalog_name", "principal_type"]
    expected_writes = 0
    variance = 0
    sample_sizes = sample_pdf.groupby([*stratum_cols, "stratum_rows"]).size()
    for key, rows in access.groupby(stratum_cols):
        quota = min(len(rows), max(25, math.ceil(len(rows) / 100)))
        write_rate = (rows.access_level == "write").mean()
        assert sample_sizes[*key, len(rows)] == quota
        expected_writes = expected_writes + quota * write_rate
        variance = variance + quota * write_rate * (1 - write_rate)
    assert abs(
        (sample_pdf.access_level == "write").sum() - expected_writes
    ) < 5 * math.sqrt(variance)
