"""Customer clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.storage import materialize_with_metrics

log = logging.getLogger(__name__)

# Frequency and spend span orders of magnitude, so they are log-transformed.
_FEATURES = ("double(recency)", "ln(frequency)", "ln(monetary)")


def rfm_clusters(rfm: DataFrame, num_clusters: int = 6, seed: int = 0) -> DataFrame:
    """Add each customer's k-means `cluster`, standardizing the features to weight them equally."""
    stat_exprs = [
        f"if(min({feature}) < max({feature}), array(avg({feature}), stddev_pop({feature})), NULL)"
        for feature in _FEATURES
    ]
    rfm, *feature_stats = materialize_with_metrics(rfm, *stat_exprs)
    scaled_features = [
        (F.expr(feature) - stats[0]) / stats[1]
        for feature, stats in zip(_FEATURES, feature_stats)
        if stats
    ]
    if not scaled_features:
        return rfm.withColumn("cluster", F.lit(0))

    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled_features)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter == kmeans.getMaxIter():
        log.warning(
            "the clusters were still moving after %d steps", model.summary.numIter
        )
    return model.transform(features_df).drop("features")
