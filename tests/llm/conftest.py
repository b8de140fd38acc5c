"""Fixtures for the sample corpus (as a directory and as Python rows) and for forcing shuffle joins."""

import pyarrow.parquet as pq
import pytest

from grantlens.operators.joins import MIN_SLICE_SETTING


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


@pytest.fixture
def shuffled_joins(spark):
    """Disable adaptive broadcast joins and salt even small hot keys, to simulate a large corpus."""
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_SETTING: "5",
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
