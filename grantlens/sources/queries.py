"""Built-in data quality checks for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from grantlens.sinks.destinations import Destination, destination_or_default
from grantlens.sources.tables import Data, Sources
from grantlens.sources.validation import validate


def validate_grant_sources(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Write out and count source rows that have null keys, are duplicated or reference missing objects."""
    return validate(Sources.of(spark, data), destination_or_default(destination, spark))
