"""Cluster drives into driving styles by average speed and stopped, speeding and high-rpm shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH, is_moving
from sensorlake.functions.numeric import alias_columns, fraction_where
from sensorlake.functions.readings import is_above, all_present
from sensorlake.parameters import HIGH_RPM, SPEEDING_KMH
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint_and_aggregate


def driving_style_clusters(
    samples: DataFrame, num_clusters: int = 4, min_samples: int = 20, num_runs: int = 3
) -> DataFrame:
    """Return each drive's four features and cluster ``style_no``, numbered by ascending speed.

    The features are standardised, and the lowest-cost model of ``num_runs`` k-means runs is used.
    """
    speed = F.col("speed_kmh")
    features = {
        "avg_speed": F.avg(speed),
        "stopped_share": fraction_where(speed == 0),
        "speeding_share": fraction_where(speed > SPEEDING_KMH),
        "high_rpm_share": fraction_where(
            is_above("engine_rpm", HIGH_RPM) & is_moving()
        ),
    }
    drives, has_variance = checkpoint_and_aggregate(
        samples.where(all_present(*DRIVE_KEY) & speed.between(0, MAX_PLAUSIBLE_KMH))
        .groupBy(*DRIVE_KEY)
        .agg(F.count("*").alias("samples"), *alias_columns(**features))
        .where(F.col("samples") >= min_samples)
        .drop("samples"),
        F.min(F.struct(*features)) < F.max(F.struct(*features)),
    )
    if not has_variance:
        return drives.withColumn("style_no", F.lit(0))

    assembled_df = VectorAssembler(inputCols=list(features), outputCol="raw").transform(
        drives
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    models = (
        KMeans(k=num_clusters, seed=seed, tol=0.02).fit(scaled_df)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    style_no = F.get(
        F.lit([sorted(centroids).index(centroid) for centroid in centroids]),
        "prediction",
    )
    return best_model.transform(scaled_df).select(
        *drives.columns, style_no.alias("style_no")
    )
