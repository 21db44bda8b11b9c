"""Clustering of cities with similar weather, so that they can be compared or share a model."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.forecasting.models import SEED, num_training_partitions
from skyledger.operators.cleaning import readings
from skyledger.schemas import MEASURE_COLUMNS
from skyledger.sources.scratch import materialize

PROFILE_COLUMNS = ("mean_temp_c", "sd_temp_c", "mean_humidity_pct", "mean_wind_kmh")
# A standard deviation across cities at or below this value is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12
_NUM_INITIALIZATIONS = 8


def cluster_cities_by_climate(
    raw_df: DataFrame, num_clusters: int = 5, min_readings: int = 24
) -> DataFrame:
    """Return each city's weather profile and its ``cluster``, from k-means on standardised values."""
    profiles_df = materialize(
        readings(raw_df)
        .rows.dropna(subset=MEASURE_COLUMNS)
        .groupBy("city")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature_c").alias("mean_temp_c"),
            F.stddev_samp("temperature_c").alias("sd_temp_c"),
            F.avg("humidity_pct").alias("mean_humidity_pct"),
            F.avg("wind_speed_kmh").alias("mean_wind_kmh"),
        )
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )
    distinct_count = profiles_df.select(*PROFILE_COLUMNS).distinct().count()
    if distinct_count < 2:
        return profiles_df.withColumn("cluster", F.lit(0))

    num_partitions = num_training_partitions(profiles_df.count())
    features_df = (
        _standardise_profiles(profiles_df)
        .repartition(num_partitions, "city")
        .sortWithinPartitions("city")
    )
    k = min(num_clusters, distinct_count)
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=100)
    # K-means can leave a cluster empty, so retry with a new seed and more initialisation steps.
    for attempt in range(_NUM_INITIALIZATIONS):
        model = (
            kmeans.setSeed(SEED + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(features_df).select("city", *PROFILE_COLUMNS, "cluster")


def _standardise_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add a ``features`` vector of z-scored profile columns. Constant columns are set to 0."""
    stats = profiles_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_COLUMNS)
    ).first()
    scaled_cols = {
        f"scaled_{name}": (
            (F.col(name) - mean) / stddev if stddev > _NOISE_TOLERANCE else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(PROFILE_COLUMNS, stats, strict=True)
    }
    assembler = VectorAssembler(inputCols=list(scaled_cols), outputCol="features")
    return assembler.transform(profiles_df.withColumns(scaled_cols))
