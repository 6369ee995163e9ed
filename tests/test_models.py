"""Test that the models beat their baselines on held-out data, avoid data leakage and handle sparse input."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc

from tests.support import make_df, price_line, product, values
from tradeloom.models import demand, late_delivery, prices
from tradeloom.sources.tables import Tables

JUNE_3 = date(2024, 6, 3)


def test_late_delivery_model_beats_base_rate_without_label_leakage(
    spark, data_root, folder, out
):
    run = late_delivery.predict_late_delivery(spark, str(data_root / "sf0.01"), out, 1)
    [(labelled_count, model_error, baseline_error)] = values(run.read("errors"))
    assert labelled_count >= 200 and model_error < baseline_error

    orders = Tables(spark, data_root / "sf0.01").existing_orders.toArrow().to_pylist()
    masked_orders = [
        (
            {**order, "delivered_at": None}
            if order["ordered_at"] >= datetime(2024, 4, 1)
            else order
        )
        for order in orders
    ]
    folder.add(existing_orders=masked_orders[::-2]).add(
        existing_orders=masked_orders[-2::-2]
    )
    masked_run = late_delivery.predict_late_delivery(spark, folder.path, out, 2)
    columns = ["order_id", "late_probability"]
    assert values(masked_run.read("predictions"), *columns) == values(
        run.read("predictions"), *columns
    )


def test_late_probability_defaults_to_half_without_history(spark, folder, out):
    folder.add(
        existing_orders=[
            {
                "order_id": 1,
                "partner_id": 1,
                "ordered_at": datetime(2024, 4, 1),
                "line_count": -1,
            }
        ]
    )
    run = late_delivery.predict_late_delivery(spark, folder.path, out, 1)
    assert values(run.read("predictions")) == [(1, None, 0.5)]


def test_demand_forecasts_match_or_beat_product_mean_baseline(spark, data_root, out):
    run = demand.forecast_product_demand(spark, str(data_root / "sf0.01"), out, 1)
    errors = run.read("errors").first()
    assert errors.actual_units / 3 < errors.forecast_units < errors.actual_units * 3

    forecasts = run.read("forecasts")
    best_sellers = forecasts.orderBy(desc("baseline_units"), "product_id").limit(20 * 4)
    long_tail_errors = demand.errors(
        forecasts.join(best_sellers, "product_id", "left_anti")
    ).first()
    assert long_tail_errors.model_error <= long_tail_errors.baseline_error


def test_future_order_lines_do_not_leak_into_forecast(spark):
    def run_forecast(*lines):
        rows = [
            (product_id, Decimal(quantity), received_at)
            for product_id, quantity, received_at in lines
        ]
        return demand.forecast(
            make_df(
                spark,
                "product_id bigint, quantity decimal(18,3), received_at timestamp_ntz",
                rows,
            ),
            JUNE_3,
            2,
        )

    training_lines = [(1, 8, datetime(2024, 5, 6)), (2, -1, datetime(2024, 5, 6))]
    holdout_lines = [
        (1, 999_999_999, datetime(2024, 6, 3)),
        (3, 5, datetime(2024, 6, 4)),
    ]
    with_holdout_df = run_forecast(*training_lines, *holdout_lines)
    without_holdout_df = run_forecast(*training_lines)
    assert values(with_holdout_df, "product_id", "actual_units") == [
        (1, 0),
        (1, 999_999_999),
    ]
    assert (
        values(with_holdout_df, "forecast_units")
        == values(without_holdout_df, "forecast_units")
        == [2.0, 2.0]
    )


def test_price_estimates_beat_product_medians_and_flag_outliers(spark, data_root, out):
    run = prices.estimate_cache_prices(spark, str(data_root / "sf0.01"), out, 1)
    estimates = prices.estimate_prices(
        Tables(spark, data_root / "sf0.01").price_cache, run.read("model")
    )
    lines = (
        estimates.withColumn("price", col("fixed_price").cast("double"))
        .toArrow()
        .to_pandas()
    )
    lines_by_key = lines.groupby(
        ["pricelist_id", "product_id", "carrier_id"], dropna=False
    )
    assert (lines_by_key.expected_price.nunique() == 1).all()
    assert values(run.read("review"), "line_id") == sorted(
        lines[lines.verdict != "plausible"].line_id
    )

    priced = lines[lines.price > 0]
    medians = priced.groupby("product_id").price.transform("median")
    baseline_error = (medians / priced.price - 1).abs().median()
    assert (
        priced.expected_price / priced.price - 1
    ).abs().median() < baseline_error / 2
    outliers = priced[
        (priced.price > 5 * medians)
        & (priced.groupby("product_id").price.transform("size") >= 5)
    ]
    assert (outliers.verdict == "suspect").mean() >= 0.9


def test_unseen_products_fall_back_to_category_or_global_price(spark, folder):
    catalogue = [
        product(1, "A"),
        product(2, "B"),
        *(product(number, "C", category="desk") for number in (3, 4)),
    ]
    lines = [
        price_line(1, 1, 10),
        price_line(2, 2, None),
        price_line(3, 3, 500),
        price_line(4, 4, 500),
    ]
    tables = Tables(
        spark,
        folder.add(
            products=catalogue,
            price_cache=[*lines, price_line(5, 9, 0, carrier_id=None)],
        ).path,
    )
    estimates = values(
        prices.estimate_prices(
            tables.price_cache, prices.fit(tables.price_cache, tables.products)
        )
    )
    assert [row[-2] for row in estimates] == pytest.approx(
        [10, 10, 500, 500, 500], rel=0.01
    )
    assert [row[-1] for row in estimates] == [
        "plausible",
        "missing",
        "plausible",
        "plausible",
        "suspect",
    ]

    unpriced = tables.price_cache.where("line_id = 2")
    [estimate] = values(
        prices.estimate_prices(unpriced, prices.fit(unpriced, tables.products)),
        "expected_price",
    )
    assert math.isfinite(estimate) and estimate > 0
