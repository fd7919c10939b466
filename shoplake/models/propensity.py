"""Purchase propensity: the probability that a known customer orders in the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit

from shoplake.models.holdout import (
    HOLDOUT_DAYS,
    customer_activity,
    active_day_ages,
    with_age,
)
from shoplake.session import checkpoint_with_aggregates

# Daily exponential decay factor for the "recent" features.
_DAILY_DECAY = 0.8
# Only active customers are observed, so a short history overstates their rate; smooth it with extra idle days.
_PRIOR_DAYS = 2
_PRIOR_EVENTS = 3


def purchase_propensity(orders: DataFrame, views: DataFrame, cutoff: date) -> DataFrame:
    """Score every customer seen before ``cutoff`` and flag whether they ``bought`` in the week starting at it.

    Trains a logistic regression on a snapshot from one week earlier, whose labels are already known.
    Features are normalized to rates, so they are comparable between the training and scoring histories.
    With under two weeks of history, the later half is the label window and predictions are scaled to a week.
    If there is no usable training data, the score falls back to each customer's smoothed order rate.
    """
    activity = with_age(customer_activity(orders, views), cutoff)
    ages = active_day_ages(activity) or [1]
    history_days = len(ages)
    label_days = min(HOLDOUT_DAYS, max(1, len(ages) // 2))
    offset_days = ages[label_days - 1]
    snapshots = activity.selectExpr(
        "customer_id", "is_order", "age", "explode(array(true, false)) AS rehearsal"
    )
    snapshots = snapshots.withColumn(
        "age", expr(f"age - IF(rehearsal, {offset_days}, 0)")
    )
    weight = f"pow({_DAILY_DECAY}, age - 1)"
    per_customer = snapshots.groupBy("customer_id", "rehearsal").agg(
        expr("count_if(age > 0 AND is_order) AS past_orders"),
        expr("count_if(age > 0 AND NOT is_order) AS past_views"),
        expr(f"sum(IF(age > 0 AND is_order, {weight}, 0)) AS recent_orders"),
        expr(f"sum(IF(age > 0 AND NOT is_order, {weight}, 0)) AS recent_views"),
        expr(
            f"bool_or(is_order AND age <= 0 AND age > -IF(rehearsal, {offset_days}, {HOLDOUT_DAYS})) AS bought"
        ),
        expr("max(age) AS known_for"),
    )
    customers, (example_count, buyer_count) = checkpoint_with_aggregates(
        per_customer.filter("known_for > 0"),
        count_if("rehearsal"),
        expr("count_if(rehearsal AND bought)"),
    )
    scoring_df = customers.filter("NOT rehearsal")
    if history_days > label_days and 0 < buyer_count < example_count:
        training_df = customers.filter("rehearsal").select(
            _feature_vector(history_days - label_days),
            col("bought").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training_df)
        scoring_df = model.transform(
            scoring_df.select("*", _feature_vector(history_days))
        )
        probability = vector_to_array("probability")[1]
        odds_per_day = probability / greatest(1 - probability, lit(1e-12)) / label_days
    else:
        # The smoothed conversion rate is below 1, so it only breaks ties between customers with equal order counts.
        conversion_rate = expr(
            f"(past_orders + 1) / (past_orders + past_views + {_PRIOR_EVENTS})"
        )
        odds_per_day = (col("past_orders") + conversion_rate) / (
            history_days + _PRIOR_DAYS
        )
    # Assuming exponentially distributed customer rates, the odds of an order grow in proportion to time.
    score = F.round(1 - 1 / (1 + odds_per_day * HOLDOUT_DAYS), 6)
    return scoring_df.select(
        "customer_id", "past_orders", "past_views", "bought", score.alias("score")
    )


def _feature_vector(history_days: int) -> Column:
    weeks = history_days / 7
    recent_weeks = (1 - _DAILY_DECAY**history_days) / (1 - _DAILY_DECAY) / 7
    features = expr(
        f"array(log1p(past_orders / {weeks}D), log1p(past_views / {weeks}D),"
        f" log1p(recent_orders / {recent_weeks}D), log1p(recent_views / {recent_weeks}D),"
        " double(past_orders = 0), IF(past_orders = 0, log1p(past_views), 0), double(past_views = 0))"
    )
    return array_to_vector(features).alias("features")
