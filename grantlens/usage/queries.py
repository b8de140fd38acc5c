"""Entry points for access reviews based on the access log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.sources import Data, Sources
from grantlens.usage import findings
from grantlens.usage.log import Review

# Snapshot time of the example account's tables.
EXAMPLE_REVIEW_MOMENT = datetime(2025, 3, 1, tzinfo=UTC)


def dormant_access(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    moment: datetime = EXAMPLE_REVIEW_MOMENT,
    days: int = 90,
) -> DataFrame:
    """Return effective read and write access that was not used in the ``days`` before ``moment``."""
    return findings.dormant(
        Audit(Sources.of(spark, data), options), Review(moment, days)
    )


def plan_least_privilege(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    moment: datetime = EXAMPLE_REVIEW_MOMENT,
    days: int = 90,
) -> DataFrame:
    """Return table grants to revoke or reduce, preserving all access used in the ``days`` before ``moment``."""
    return findings.find_excess_grants(
        Sources.of(spark, data), options, Review(moment, days)
    )


def unexplained_use(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Return successful reads and writes not covered by access held at event time."""
    return findings.unexplained(Sources.of(spark, data), options)
