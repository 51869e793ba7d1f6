"""Repeat purchase prediction with logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, expr, lit

from larder.reports.customers import HAS_CUSTOMER_AND_DATE
from larder.session import materialize

# Each feature is log1p-transformed. The last is the expected number of orders since the
# customer's latest one, at their historical order rate.
FEATURES = (
    "past_orders",
    "recent_orders",
    "silent_days",
    "known_days",
    "silent_days * past_orders / (known_days - silent_days + 30)",
)


def repeat_purchase(
    order_fact: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's `probability` of ordering in the horizon from `as_of`.

    The model is trained on the preceding horizon, with features as of its start and labels for
    whether the customer ordered during it. `returned` is the actual outcome, for evaluation, and
    is the only column affected by orders on or after `as_of`.
    """
    training_cutoff = as_of - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_customer_snapshots(order_fact, [training_cutoff, as_of], horizon_days)
    )
    log_features = array(*[expr(f"log1p({feature})") for feature in FEATURES])
    with_features = snapshots.withColumn("features", array_to_vector(log_features))
    training = with_features.filter(col("as_of") == training_cutoff).selectExpr(
        "features", "double(returned) AS label"
    )
    scored = with_features.filter(col("as_of") == as_of)

    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4).fit(training)
        scored = model.transform(scored)
        probability = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((num_positives + 1) / (num_examples + 2))
    return scored.select(
        "customer_id",
        "past_orders",
        "returned",
        F.round(probability, 6).alias("probability"),
    )


def _build_customer_snapshots(
    order_fact: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the `returned` label per date and existing customer."""
    return (
        order_fact.filter(HAS_CUSTOMER_AND_DATE)
        .withColumn("as_of", explode(lit(as_of_dates)))
        .withColumn("age", datediff("as_of", "order_date"))
        .groupBy("as_of", "customer_id")
        .agg(
            expr("count_if(age > 0) AS past_orders"),
            expr(f"count_if(age BETWEEN 1 AND {horizon_days}) AS recent_orders"),
            expr("min(age) FILTER (WHERE age > 0) AS silent_days"),
            expr("max(age) AS known_days"),
            expr(f"any(-age BETWEEN 0 AND {horizon_days - 1}) AS returned"),
        )
        .filter("past_orders > 0")
    )
