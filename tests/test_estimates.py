"""Test that sketches stay within their error bounds and models beat simple baselines on a holdout week."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, minute

from shoplake.events import CATEGORIES
from shoplake.models import anomalies
from shoplake.models.forecast import order_volume_forecast
from shoplake.models.holdout import holdout_start, active_day_ages, with_age
from shoplake.models.propensity import purchase_propensity
from shoplake.models.recommendations import recommend
from shoplake.models.ship_delay import ship_delay_prediction
from shoplake.operators import health
from shoplake.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    at,
    frame,
    make_order,
    sample,
    shipment,
    view,
    write_tables,
)


def generate_shop_data(output_dir):
    """Write four weeks of synthetic data with learnable customer patterns plus duplicate, blank and invalid rows."""
    rng = random.Random(9)
    tables = defaultdict(list)
    for customer_idx in range(600):
        visit_rate = rng.lognormvariate(2.3, 0.9)
        category_idx = rng.randrange(len(CATEGORIES))
        for visit in range(int(visit_rate) + 1):
            ts = at(days=rng.randrange(28), hours=rng.triangular(-12, 11, 6))
            ids = {
                "customer_id": f"c{customer_idx}",
                "product_id": f"p{category_idx}-{int(rng.expovariate(0.1))}",
            }
            device = rng.choice(["mobile", "tablet"])
            tables["page_views"].append(
                view(
                    ts, session_id=f"{customer_idx}-{ts.day}", device_type=device, **ids
                )
            )
            if rng.random() < 0.4:
                order_id = f"o{customer_idx}-{visit}"
                delay = timedelta(hours=(category_idx + 1) ** 2 * rng.uniform(0.8, 1.2))
                tables["orders_placed"].append(
                    make_order(
                        ts, order_id=order_id, category=CATEGORIES[category_idx], **ids
                    )
                )
                tables["orders_shipped"].append(shipment(ts + delay, order_id=order_id))
    string_columns = (
        "customer_id",
        "product_id",
        "order_id",
        "session_id",
        "category",
        "device_type",
        "event_ts",
    )
    invalid_overrides = [
        {name: value} for name in string_columns for value in (None, "", " ")
    ]
    invalid_overrides += [
        {"price": -1.0},
        {"price": 1e9},
        {"price": None},
        {"quantity": None},
        {"event_ts": "1970-01-01T00:00:00"},
    ]
    for rows in tables.values():
        rows += rng.sample(rows, 50) + [
            rng.choice(rows) | override for override in invalid_overrides * 2
        ]
    durations = [None, 0.0, 0.25, 0.25, *(rng.expovariate(5) for _ in range(500))]
    writes = [
        ("a", rng.choice("tu"), at(minutes=rng.randrange(150)), rng.choice(durations))
        for _ in range(3000)
    ]
    return write_tables(
        output_dir,
        **tables,
        write_log=[*writes, ("a", "lone", at(), 1.0), ("a", "blank", at(), None)],
    )


@pytest.fixture(scope="module", params=["sample", "made-up"])
def data(request, data, tmp_path_factory):
    return (
        data
        if request.param == "sample"
        else generate_shop_data(tmp_path_factory.mktemp("shop"))
    )


def lake_table(data, name):
    pdf = pd.read_parquet(f"{data}/{name}.parquet")
    return pdf.assign(
        day=pd.to_datetime(pdf.land_year + pdf.land_month + pdf.land_day).dt.date
    )


def split(data):
    """Return the training orders, training views and holdout orders (the final week)."""
    orders_pdf = lake_table(data, "orders_placed")
    views_pdf = lake_table(data, "page_views")
    cutoff = orders_pdf.day.max() - timedelta(days=6)
    return (
        orders_pdf[orders_pdf.day < cutoff],
        views_pdf[views_pdf.day < cutoff],
        orders_pdf[orders_pdf.day >= cutoff],
    )


def approx_count(values):
    exact_count = values.nunique()
    return pytest.approx(exact_count, rel=0.05, abs=3 if exact_count else 0)


@pytest.mark.parametrize("history_days", [1, 3, 7])
def test_propensity_beats_baseline_with_short_history(spark, large_data, history_days):
    tables = read_tables(spark, large_data, "orders_placed", "page_views")
    cutoff = holdout_start(tables[0])
    orders_df, views_df = (
        with_age(df, cutoff).where(col("age") <= history_days).drop("age")
        for df in tables
    )
    outlier_df = frame(spark, "orders_placed", [make_order(at(days=-365))])
    scores_pdf = purchase_propensity(
        orders_df.union(outlier_df), views_df, cutoff
    ).toPandas()
    assert (
        scores_pdf.score.rank()[scores_pdf.bought].mean()
        > scores_pdf.past_orders.rank()[scores_pdf.bought].mean()
    )
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.bought.mean(), abs=0.1)


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    orders = [
        make_order(product_id=f"p{n}", category=CATEGORIES[n % 2])
        for n in range(40)
        for _ in range(2)
    ]
    views = [
        view(customer_id="other", product_id=product_id)
        for product_id in ("x", "y", None)
    ]
    result_df = recommend(
        frame(spark, "orders_placed", orders),
        frame(spark, "page_views", views),
        date(2026, 6, 11),
    )
    assert_same_rows(
        result_df.where("customer_id = 'cust_2'").select("rec_rank", "product_id"),
        [(1, "x"), (2, "y")],
    )
    assert result_df.where("customer_id = 'other'").count() == 10


def test_forecast_ignores_isolated_old_order(spark, large_data):
    (orders_df,) = read_tables(spark, large_data, "orders_placed")
    cutoff = holdout_start(orders_df)
    outlier_df = frame(spark, "orders_placed", [make_order(at(days=-365))])
    hourly_pdf = order_volume_forecast(orders_df.union(outlier_df), cutoff).toPandas()
    assert_same_rows(
        order_volume_forecast(orders_df, cutoff).select("forecast"),
        zip(hourly_pdf.forecast),
    )
    baseline = hourly_pdf.groupby("category").actual_orders.transform("mean")
    assert ((hourly_pdf.forecast - hourly_pdf.actual_orders) ** 2).sum() <= 0.7 * (
        (baseline - hourly_pdf.actual_orders) ** 2
    ).sum()


@pytest.mark.parametrize(
    "trading, strays",
    [
        ([1800] + [40] * 90, [1, 2]),
        ([800] + [40] * 20, [1]),
        ([40] * 5 + [100_000], [1]),
        ([2000] * 3 + [40] * 18, [1]),
        ([400] * 21, [2] * 200),
        ([400], [1, 2]),
        ([], []),
    ],
)
def test_active_day_detection_is_robust_to_volume_spikes(spark, trading, strays):
    daily_df = frame(spark, "age int, size int", enumerate(trading + strays, 1))
    assert active_day_ages(
        daily_df.selectExpr("age", "explode(sequence(1, size))")
    ) == list(range(1, len(trading) + 1))


def test_old_volume_spike_does_not_inflate_forecast(spark):
    ages = [*range(1, 71)] * 20 + [50] * 700
    orders_df = frame(
        spark, "orders_placed", [make_order(at(days=-age)) for age in ages]
    )
    (weekly_total,) = (
        order_volume_forecast(orders_df, at().date()).agg(F.sum("forecast")).first()
    )
    assert weekly_total == pytest.approx(7 * 20, rel=0.05)


def test_predicted_ship_delay_varies_with_bulk_order_quantity(spark):
    cases = [
        (f"o{n}", 30 if n % 2 else 90, at(days=0 if n < 2 else -20)) for n in range(100)
    ]
    orders_df = frame(
        spark,
        "orders_placed",
        [
            make_order(ts, order_id=order_id, quantity=qty)
            for order_id, qty, ts in cases
        ],
    )
    shipments = [
        shipment(ts + timedelta(hours=qty), order_id=order_id)
        for order_id, qty, ts in cases
    ]
    predictions_df = ship_delay_prediction(
        orders_df, frame(spark, "orders_shipped", shipments), at().date()
    )
    assert_same_rows(predictions_df, [("o0", 90.0, 90.0), ("o1", 30.0, 30.0)])


@pytest.mark.parametrize(
    "model",
    [
        pytest.param(
            lambda *inputs: purchase_propensity(*inputs).drop("bought"), id="propensity"
        ),
        pytest.param(recommend, id="recommendations"),
        pytest.param(
            lambda orders_df, _, cutoff: order_volume_forecast(orders_df, cutoff).drop(
                "actual_orders"
            ),
            id="forecast",
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, tiny_data, model):
    tables = read_tables(spark, tiny_data, "orders_placed", "page_views")
    cutoff = holdout_start(tables[0])
    train_tables = [with_age(df, cutoff).where("age > 0").drop("age") for df in tables]
    assert_same_rows(model(*tables, cutoff), model(*train_tables, cutoff).collect())


def test_detects_anomalies_below_static_thresholds(spark):
    rng = random.Random(8)
    ticks = range(480)
    produced = np.cumsum(
        [rng.randrange(550, 650) // (10 if 200 <= tick < 230 else 1) for tick in ticks]
    )
    samples = [
        sample(health.PRODUCED, 15 * tick, float(produced[tick])) for tick in ticks
    ]
    lag_by_group = {"quiet": 600, "loud": 20_000, "steady": 20}
    commits = [
        (
            group,
            "t",
            0,
            at(seconds=15 * tick),
            10**6 - (lag if 300 <= tick < 320 else rng.randrange(15, 25)),
        )
        for group, lag in lag_by_group.items()
        for tick in ticks
    ]
    anomalies_df = anomalies.detect_anomalies(
        frame(spark, "metric_samples", samples),
        frame(
            spark,
            "end_offsets",
            [("t", 0, at(seconds=15 * tick), 10**6) for tick in ticks],
        ),
        frame(spark, "committed_offsets", commits),
    )
    assert_same_rows(
        anomalies_df.select(
            "signal",
            "series",
            hour("started_at"),
            minute("started_at"),
            "missed_by_thresholds",
        ),
        [
            ("produced_per_s", "a", 12, 50, True),
            ("lag_messages", "quiet/t/0", 13, 15, True),
            ("lag_messages", "loud/t/0", 13, 15, False),
        ],
    )
