"""Cluster principals into access personas, from narrow read access to broad write access."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.staging import checkpoint, stage

_COUNT_COLUMNS = ["catalog_count", "schema_count", "read_tables", "write_tables"]


def assign_personas(
    access_counts: DataFrame, num_personas: int = 8, seed: int = 42
) -> DataFrame:
    """Add a ``cluster_id`` to the output of ``reports.exposure.count_accessible_objects``.

    Higher ids mean broader access. K-means runs on the four log-transformed counts. Principals with
    identical counts are aggregated into one weighted point, so training cost scales with the number
    of distinct access profiles rather than the number of principals.
    """
    access_counts = checkpoint(access_counts)
    features = array_to_vector(
        F.array(*(F.log1p(name) for name in _COUNT_COLUMNS))
    ).alias("features")
    points = stage(
        access_counts.groupBy(*_COUNT_COLUMNS)
        .agg(F.expr("double(count(*)) AS weight"))
        .sortWithinPartitions(*_COUNT_COLUMNS)
    )
    k = min(points.rows, num_personas)
    if k < 2:
        return access_counts.withColumn("cluster_id", F.lit(0))
    # The default of two initialisation steps may find fewer than k centroids, which would make training fail.
    kmeans = KMeans(
        k=k,
        seed=seed,
        weightCol="weight",
        initSteps=num_personas,
        maxIter=100,
        tol=0.01,
    )
    model = kmeans.fit(points.frame.select(features, "weight"))

    sort_keys = [
        (centroid.sum(), index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    predictions = model.transform(access_counts.select("*", features))
    return predictions.select(
        *access_counts.columns, F.get(cluster_ranks, "prediction").alias("cluster_id")
    )
