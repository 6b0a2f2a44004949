"""K-means clustering of devices into soil profiles."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import map_values
from tilth.functions.numeric import exact_mean
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.kmeans import k_means, nearest_centre_index, squared_distances
from tilth.operators.rows import summarise_columns
from tilth.sources.files import read_json, write_json
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table

FEATURE_SOURCE_COLUMNS = {
    "mean_moisture": "soil_moisture_pct",
    "mean_ph": "soil_ph",
    "mean_temp": "soil_temp_c",
}

_Z_SCORE_COLUMNS = [f"{feature}_score" for feature in FEATURE_SOURCE_COLUMNS]


def compute_device_features(readings_df: DataFrame) -> DataFrame:
    """Compute mean moisture, pH and temperature per device from deduplicated readings. Drop devices missing any."""
    valid_df = readings_df.filter(F.col("device_id").isNotNull()).select(
        "reading_id", "device_id", *FEATURE_SOURCE_COLUMNS.values()
    )
    means = [
        exact_mean(sensor).alias(feature)
        for feature, sensor in FEATURE_SOURCE_COLUMNS.items()
    ]
    return (
        drop_duplicate_rows(valid_df, "reading_id")
        .groupBy("device_id")
        .agg(*means)
        .dropna()
    )


def _standardize_features(features_df: DataFrame, scaling: dict[str, Any]) -> DataFrame:
    """Add a z-score column for each feature. Features with zero variance get a z-score of 0."""
    z_scores = {
        f"{feature}_score": (
            (F.col(feature) - stats["mean"]) / stats["spread"]
            if stats["spread"]
            else F.lit(0.0)
        )
        for feature, stats in scaling.items()
    }
    return features_df.withColumns(z_scores)


def soil_profile_clusters(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    clusters: int = 5,
    tries: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Cluster devices with k-means on standardised soil features. Cluster IDs are ordered by ascending centroid pH.

    The scaling parameters and centroids are saved to ``out/model.json``, which ``assign_soil_profiles`` uses to assign
    new devices.
    """
    features_df = materialize(
        compute_device_features(read_table(spark, source, "fact_iot_readings"))
    )
    stat_exprs = {
        "mean": "avg({cell})",
        "spread": "if(min({cell}) < max({cell}), stddev_pop({cell}), 0)",
    }
    summary = summarise_columns(
        features_df, list(FEATURE_SOURCE_COLUMNS), **stat_exprs
    ).collect()
    scaling = {
        feature: {"mean": mean, "spread": stddev} for feature, mean, stddev in summary
    }
    scaled_df = _standardize_features(features_df, scaling)

    clustering = k_means(scaled_df, _Z_SCORE_COLUMNS, clusters, tries, seed)
    ph_index = _Z_SCORE_COLUMNS.index("mean_ph_score")
    order = sorted(
        range(len(clustering.centres)),
        key=lambda i: (clustering.centres[i][ph_index], clustering.centres[i]),
    )
    model = {"scaling": scaling, "centres": [clustering.centres[i] for i in order]}
    write_json(
        spark, f"{out or new_scratch_path(spark, 'soil-profiles')}/model.json", model
    )

    cluster_id = map_values(
        "_cluster", {old_id: new_id for new_id, old_id in enumerate(order)}
    ).cast("int")
    distance = F.sqrt(
        F.get(squared_distances(_Z_SCORE_COLUMNS, clustering.centres), "_cluster")
    )
    clustered_df = scaled_df.withColumn("_cluster", clustering.cluster)
    return clustered_df.select(
        *features_df.columns, cluster_id.alias("cluster_id"), distance.alias("distance")
    )


def assign_soil_profiles(readings_df: DataFrame, model_path: str) -> DataFrame:
    """Assign each device in the readings to the nearest centroid of the model saved in ``model_path``."""
    model = read_json(readings_df.sparkSession, f"{model_path}/model.json")
    features_df = compute_device_features(readings_df)
    distances = squared_distances(_Z_SCORE_COLUMNS, model["centres"])
    return _standardize_features(features_df, model["scaling"]).select(
        *features_df.columns,
        nearest_centre_index(distances).alias("cluster_id"),
        F.sqrt(F.array_min(distances)).alias("distance"),
    )
