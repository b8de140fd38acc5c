"""Predict which table grants are likely to be revoked, based on past revocations."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.changes import log as change_log
from grantlens.groups.entries import count_member_entries
from grantlens.model import (
    GRANT_KEY,
    GROUP,
    GROUP_KEY,
    PRINCIPAL_KEY,
    SOURCE_TABLE_KEY,
    USER,
)
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import Staged, checkpoint, run_concurrently, stage
from grantlens.options import AuditOptions
from grantlens.plans.membership import get_users_and_service_principals
from grantlens.plans.resolution import GranteeMap, resolve_names
from grantlens.session import new_output_path
from grantlens.sinks import Destination
from grantlens.sources import Sources

log = logging.getLogger(__name__)

QUALITY_TABLE = "revocation_model_quality"

# All features are categorical, so grants with identical features aggregate into one weighted example.
_FEATURES = {
    "standing": "coalesce(standing, 'unresolved')",
    "name_style": "name_style",
    "privilege": "privilege_type",
    "catalog": "table_catalog",
    "kind_of_table": "coalesce(table_type, 'unlisted')",
    "owns_table": "grantee <=> table_owner",
    "granted_twice": "copies > 1",
    "grantor_left": "grantor_left",
}

_MAX_CATEGORIES = 2**31 - 1
_STACK_BY_LABEL_EXPR = "stack(2, 1D, revokes, 0D, grants - revokes) AS (label, weight)"


def build_grant_features(sources: Sources, options: AuditOptions) -> DataFrame:
    """Return each distinct table grant with its features. Does not read the change log."""
    complete_grants = change_log.filter_complete_grants(sources["table_privileges"])
    inactive_principals = (
        get_users_and_service_principals(sources)
        .filter("NOT active")
        .selectExpr("principal AS grantor", "true AS departed")
    )
    inactive_grantors, grantees = run_concurrently(
        sources.spark,
        lambda: stage(inactive_principals.distinct()),
        lambda: GranteeMap(_build_grantee_features(complete_grants, sources, options)),
    )
    grants = (
        skew_aware_join(complete_grants, inactive_grantors, ["grantor"], "left")
        .groupBy(*GRANT_KEY)
        .agg(
            F.expr("count(*) AS copies"), F.expr("count(departed) > 0 AS grantor_left")
        )
    )
    enriched = grantees.attach(grants, "left").join(
        sources["info_tables"], SOURCE_TABLE_KEY, "left"
    )
    return enriched.selectExpr(
        *GRANT_KEY, *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )


def label(grants: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``revoked`` label that is true if the change log revokes the grant at any time."""
    revokes = (
        change_log.filter_valid_changes(changes)
        .filter("NOT is_grant")
        .selectExpr(*GRANT_KEY, "true AS revoked")
    )
    return grants.join(revokes.distinct(), GRANT_KEY, "left").fillna({"revoked": False})


def aggregate_examples(labelled: DataFrame, *extra_keys: str) -> DataFrame:
    """Build training examples by counting ``grants`` and ``revokes`` per combination of features."""
    return labelled.groupBy(*_FEATURES, *extra_keys).agg(
        F.expr("count(*) AS grants"), F.expr("count_if(revoked) AS revokes")
    )


def train_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of ``aggregate_examples``.

    Every category gets a coefficient; regularisation keeps those of rare categories small.
    """
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_CATEGORIES
        ),
        LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            tol=1e-4,
        ),
    ]
    training_data = (
        _with_feature_array(examples)
        .selectExpr("traits", _STACK_BY_LABEL_EXPR)
        .filter("weight > 0")
    )
    vectorizer, classifier = Pipeline(stages=stages).fit(training_data).stages
    # Save and reload the model: a freshly fitted one references the session, which cannot be serialised to executors.
    model_path = new_output_path(examples.sparkSession, "model")
    classifier.save(model_path)
    return PipelineModel([vectorizer, LogisticRegressionModel.load(model_path)])


def score(model: PipelineModel, grants: DataFrame) -> DataFrame:
    """Add ``score``, the predicted revocation probability, to rows that have the feature columns."""
    # Round because the last digits depend on Spark's non-deterministic summation order during training.
    probability = F.round(vector_to_array("probability")[1], 8)
    return model.transform(_with_feature_array(grants)).select(
        *grants.columns, probability.alias("score")
    )


def backtest(
    sources: Sources, options: AuditOptions, held_out: Column, destination: Destination
) -> DataFrame:
    """Score the grants matching ``held_out`` with a model trained on the rest, and write its quality metrics."""
    labelled = label(
        build_grant_features(sources, options), sources["privilege_changes"]
    )
    grants = checkpoint(labelled.withColumn("held_out", held_out))
    examples = stage(
        aggregate_examples(grants, "held_out"),
        training_grants=F.expr("coalesce(sum(IF(held_out, 0, grants)), 0)"),
        held_out_grants=F.expr("coalesce(sum(IF(held_out, grants, 0)), 0)"),
        held_out_revokes=F.expr("coalesce(sum(IF(held_out, revokes, 0)), 0)"),
    )
    model = (
        train_model(examples.frame.filter("NOT held_out"))
        if examples.metrics["training_grants"]
        else None
    )
    _write_quality_metrics(model, examples, destination)
    test_grants = grants.filter("held_out")
    scored = (
        score(model, test_grants)
        if model
        else test_grants.withColumn("score", F.lit(0.5))
    )
    return scored.select(*GRANT_KEY, "revoked", "score")


def _with_feature_array(df: DataFrame) -> DataFrame:
    feature_exprs = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in _FEATURES
    )
    return df.selectExpr("*", f"array({feature_exprs}) AS traits")


def _build_grantee_features(
    grants: DataFrame, sources: Sources, options: AuditOptions
) -> DataFrame:
    return (
        resolve_names(grants, sources, options)
        .join(
            get_users_and_service_principals(sources).select(*PRINCIPAL_KEY, "active"),
            PRINCIPAL_KEY,
            "left",
        )
        .withColumn("group_id", F.col("principal_id"))
        .join(count_member_entries(sources), GROUP_KEY, "left")
        .selectExpr(
            "grantee_key",
            "grant_count",
            f"""CASE WHEN principal_type = '{GROUP}' THEN concat('group ', ceil(log(4, nvl(entry_count, 0) + 1)))
                     WHEN NOT active THEN concat('inactive ', principal_type)
                     ELSE principal_type END AS standing""",
            rf"""CASE principal_type WHEN '{USER}' THEN regexp_extract(grantee_key, '@[^@]*$', 0)
                                     WHEN '{GROUP}' THEN regexp_extract(grantee_key, r'(?<!\pL)\pL+$', 0)
                                     ELSE '' END AS name_style""",
        )
    )


def _write_quality_metrics(
    model: PipelineModel | None, examples: Staged, destination: Destination
) -> None:
    counts, auc = examples.metrics, None
    if model and 0 < counts["held_out_revokes"] < counts["held_out_grants"]:
        scored = score(model, examples.frame.filter("held_out")).selectExpr(
            "score", _STACK_BY_LABEL_EXPR
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="weight", numBins=0
        ).evaluate(scored)
    log.info("revocation model: area under the ROC curve %s on %s", auc, counts)
    metric_columns = [
        F.lit(value).cast("long").alias(name) for name, value in counts.items()
    ]
    single_row = examples.frame.sparkSession.range(0, 1, 1, 1)
    destination.write(
        QUALITY_TABLE,
        single_row.select(
            *metric_columns, F.lit(auc).cast("double").alias("area_under_roc")
        ),
    )
