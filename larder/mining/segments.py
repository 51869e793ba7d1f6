"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, isnotnull, lit, log1p

from larder.functions.amounts import MONEY_TYPE
from larder.models.calendar import Calendar
from larder.session import materialize

RFM_FEATURES = ("recency_days", "orders", "spend")


def segment_customers(
    order_fact: DataFrame, calendar: Calendar, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means. Segments are numbered in ascending order of spend.

    Features are log-transformed, since a few customers order far more than the rest, and
    standardised to give them equal weight. Recency is relative to the calendar's last day.
    """
    customers = materialize(
        order_fact.filter(isnotnull("customer_id") & calendar.holds("order_date"))
        .groupBy("customer_id")
        .agg(
            expr(
                f"datediff(DATE '{calendar.last_day}', max(order_date)) AS recency_days"
            ),
            expr("count(*) AS orders"),
            expr(
                f"CAST(greatest(sum(total_basket_value), 0) AS {MONEY_TYPE}) AS spend"
            ),
        )
    )
    feature_stats = customers.selectExpr(
        *[
            f"struct(avg(log1p({feature})), stddev_pop(log1p({feature})))"
            for feature in RFM_FEATURES
        ]
    ).first()
    standardised = {
        f"{feature}_z": (log1p(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(RFM_FEATURES, feature_stats)
        if stddev and stddev > 1e-12
    }
    if not standardised:
        return customers.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    with_features = assembler.transform(customers.withColumns(standardised))
    # Spark's default solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01, solver="row").fit(
        with_features
    )
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_by_cluster = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = get(lit(segment_by_cluster), "prediction").alias("segment")
    return model.transform(with_features).select(*customers.columns, segment)
