"""Entry points for the machine learning jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.learning import memberships, personas, revocations, roles
from grantlens.options import EXAMPLE_OPTIONS, AuditOptions
from grantlens.plans.audit import Audit
from grantlens.reports.exposure import count_accessible_objects
from grantlens.sinks.destinations import Destination, destination_or_default
from grantlens.sources import Data, Sources


def cluster_principals(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Cluster the principals that have any access into eight personas, so that reviews can be tiered."""
    return personas.assign_personas(
        count_accessible_objects(
            Audit(Sources.of(spark, data), options).access_blocks()
        )
    )


def predict_revocations(
    spark: SparkSession,
    data: Data,
    options: AuditOptions = EXAMPLE_OPTIONS,
    destination: Destination | None = None,
    held_out: str = "length(table_name) % 4 = 0",
) -> DataFrame:
    """Predict the revocation probability of each held-out grant, using a model trained on all other grants."""
    sources = Sources.of(spark, data)
    return revocations.backtest(
        sources, options, F.expr(held_out), destination_or_default(destination, spark)
    )


def suggest_group_memberships(
    spark: SparkSession,
    data: Data,
    destination: Destination | None = None,
    hidden: str = "right(user_id, 1) = right(group_id, 1)",
) -> DataFrame:
    """Suggest up to five groups per user, holding out the memberships that match ``hidden``."""
    sources = Sources.of(spark, data)
    return memberships.backtest(
        sources, F.expr(hidden), destination_or_default(destination, spark)
    )


def mine_roles(
    spark: SparkSession, data: Data, options: AuditOptions = EXAMPLE_OPTIONS
) -> DataFrame:
    """Propose new groups, with their members and grants, that could replace direct table grants."""
    return roles.propose_roles(Audit(Sources.of(spark, data), options))
