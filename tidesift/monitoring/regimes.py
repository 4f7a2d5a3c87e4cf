"""Cluster loader metrics into operating regimes to distinguish efficient operation from bottlenecks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from tidesift import storage
from tidesift.functions.missing import is_finite
from tidesift.monitoring.charts import filter_positive_throughput
from tidesift.scratch import checkpoint

FEATURE_COLUMNS = ("cpu_usage", "rows_per_second", "memory_mb")
N_REGIMES = 4

_MAX_INIT_ATTEMPTS = 10


def cluster_load_regimes(
    log: DataFrame, summary_dir: str, n_regimes: int = N_REGIMES, seed: int = 0
) -> DataFrame:
    """Assign a ``regime`` to rows with finite features and positive throughput, using k-means on standardised features.

    Regimes are numbered from 0 by ascending mean throughput. There are fewer than ``n_regimes`` only if the log has
    fewer distinct points. Each regime's row count and unscaled feature means are written to ``summary_dir``.
    """
    points = filter_positive_throughput(log).select("seq", *FEATURE_COLUMNS)
    for name in FEATURE_COLUMNS:
        points = points.where(is_finite(col(name)))

    clustered, summary = _run_kmeans(points, n_regimes, seed)
    sorted_ids = [
        row.cluster
        for row in sorted(
            summary.collect(), key=lambda row: (row.rows_per_second, row.cluster)
        )
    ]
    regime = (
        (array_position(lit(sorted_ids).cast("array<int>"), col("cluster")) - 1)
        .cast("int")
        .alias("regime")
    )
    means = [col(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS]
    storage.write_table(summary.select(regime, "n_batches", *means), summary_dir)
    return clustered.select("seq", *FEATURE_COLUMNS, regime)


def _summarise_clusters(clustered: DataFrame) -> DataFrame:
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    return checkpoint(
        clustered.groupBy("cluster").agg(count("*").alias("n_batches"), *means)
    )


def _run_kmeans(points: DataFrame, k: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``cluster`` and a cluster summary. Retry with a new seed if a cluster is empty."""
    stats = points.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(FEATURE_COLUMNS, stats)
        if varies
    ]
    if not scaled or k == 1:
        clustered = points.withColumn("cluster", lit(0))
        return clustered, _summarise_clusters(clustered)

    features = points.withColumn("features", array_to_vector(array(*scaled)))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            predictionCol="cluster",
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=1e-3,
        )
        clustered = kmeans.fit(features).transform(features)
        summary = _summarise_clusters(clustered)
        n_clusters = summary.count()
        if (
            n_clusters == k
            or n_clusters == points.select(*FEATURE_COLUMNS).distinct().count()
        ):
            return clustered, summary
    raise RuntimeError(
        f"k-means left a regime empty in each of {_MAX_INIT_ATTEMPTS} starts."
    )
