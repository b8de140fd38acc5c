"""Filter the access log to table usage events, and define the lookback window for access reviews."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.plans.grants import object_columns


def uses(access_log: DataFrame) -> DataFrame:
    """Return successful reads and writes with a principal name and schema, adding ``is_write``. Duplicates are kept."""
    return access_log.filter(
        "outcome = 'OK' AND action IN ('READ', 'WRITE') AND principal_name IS NOT NULL AND table_schema IS NOT NULL"
    ).selectExpr("* EXCEPT (outcome)", "action = 'WRITE' AS is_write")


@dataclass(frozen=True)
class Review:
    """An access review with a lookback window of ``days`` 24-hour periods, ending at ``moment`` (exclusive)."""

    moment: datetime
    days: int = 90

    def __post_init__(self) -> None:
        if self.moment.tzinfo is None or self.days < 0:
            raise ValueError(
                "a review needs a moment with a time zone, and a number of days that is not negative"
            )

    def is_recent(self, used_at: Column | str) -> Column:
        """Return whether a timestamp from ``last_uses`` is at or after the window start; false for null."""
        return F.nvl(
            F.coalesce(used_at)
            >= self.moment.astimezone(UTC) - timedelta(days=self.days),
            F.lit(False),
        )

    def last_uses(self, access_log: DataFrame) -> DataFrame:
        """Return ``last_use`` and ``last_write`` before ``moment`` for each ``principal`` name and table."""
        return (
            uses(access_log)
            .filter(F.col("used_at") < self.moment)
            .groupBy(
                F.col("principal_name").alias("principal"),
                *map(F.expr, object_columns("table"))
            )
            .agg(
                F.expr("max(used_at) AS last_use"),
                F.expr("max(IF(is_write, used_at, NULL)) AS last_write"),
            )
        )
