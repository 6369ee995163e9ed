"""Weekly demand forecasts per product: expected order line count times expected units per line.

Most products sell a few times a year, so their own history is sparse. Both factors are therefore shrunk
towards the catalogue mean, and a product's own history gets more weight the more lines it has (Buhlmann
credibility). The weights come from the between-product variance, estimated on the same history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from tradeloom.functions import dates
from tradeloom.functions.conditions import zero_if_null
from tradeloom.functions.numbers import QUANTITY_TOTAL_TYPE
from tradeloom.operators import orders
from tradeloom.plans.order_import import validate_inbox_orders
from tradeloom.scratch import checkpoint
from tradeloom.settings import Settings
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables

BASELINE_WEEKS = 22


def forecast_product_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: Settings = Settings(),
) -> Run:
    """Forecast weekly product demand from accepted orders, and write the ``forecasts`` and their ``errors`` to date."""
    accepted = orders.filter_accepted(
        validate_inbox_orders(Tables(spark, input_dir), settings.orders)
    )
    forecasts = forecast(
        orders.explode_order_lines(accepted, "received_at"),
        settings.models.first_week,
        settings.models.weeks,
    )
    with JobOutput(spark, output_dir, "demand").run(run_id) as run:
        run.write("errors", errors(run.write("forecasts", forecasts)))
    return run


def forecast(order_lines: DataFrame, first_week: date, num_weeks: int) -> DataFrame:
    """Return weekly forecast, baseline and actual units for each product sold before ``first_week`` (a Monday).

    Only lines received before that date are used for training. The baseline is the product's recent weekly mean.
    """
    quantity = col("quantity")
    weeks_ago = datediff(lit(first_week), "week_start") / 7
    weekly_sales = checkpoint(
        order_lines.where(quantity > 0)
        .groupBy("product_id", dates.week_start(col("received_at")).alias("week_start"))
        .agg(
            count("*").alias("lines"),
            F.sum(quantity).alias("units"),
            F.sum(quantity * quantity).alias("squares"),
        )
    )
    history = (
        weekly_sales.where(weeks_ago > 0)
        .groupBy("product_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "units", "squares")),
            F.max(weeks_ago).alias("weeks"),
            F.sum(when(weeks_ago <= BASELINE_WEEKS, col("units"))).alias(
                "recent_units"
            ),
        )
    )
    horizon = transform(
        sequence(lit(0), lit(num_weeks - 1)),
        lambda week: date_add(lit(first_week), week * 7),
    )
    forecasts = history.withColumn(
        "pool", _compute_pooled_stats(history).scalar()
    ).select(
        "product_id",
        explode(horizon).alias("week_start"),
        _expected_weekly_units().alias("forecast_units"),
        (zero_if_null("recent_units").cast("double") / BASELINE_WEEKS).alias(
            "baseline_units"
        ),
    )
    actual = zero_if_null("units").cast(QUANTITY_TOTAL_TYPE).alias("actual_units")
    with_actuals = forecasts.join(weekly_sales, ["product_id", "week_start"], "left")
    return with_actuals.select(
        "product_id", "week_start", actual, "forecast_units", "baseline_units"
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Compute total units and the mean squared error of the forecasts and the baseline."""
    actual = col("actual_units").cast("double")
    return forecasts.agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
        avg((col("forecast_units") - actual) ** 2).alias("model_error"),
        avg((col("baseline_units") - actual) ** 2).alias("baseline_error"),
    )


def _compute_pooled_stats(history: DataFrame) -> DataFrame:
    """Compute catalogue-wide means and variance components. Exact decimal sums keep the result deterministic."""

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(38,6)")).cast("double")

    lines = col("lines").cast("double")
    units = col("units").cast("double")
    num_products = count("*")
    total_lines = exact_sum(lines)
    total_units = exact_sum(units)
    mean_lines = try_divide(total_lines, num_products)
    mean_size = try_divide(total_units, total_lines)
    between_sum_squares = exact_sum(units * units / lines)
    within_var = zero_if_null(
        try_divide(
            exact_sum(col("squares")) - between_sum_squares, total_lines - num_products
        )
    )
    excess_sum_squares = (
        between_sum_squares - total_units * mean_size - (num_products - 1) * within_var
    )
    pooled_stats = struct(
        F.max("weeks").alias("weeks"),
        mean_lines.alias("lines"),
        (
            try_divide(exact_sum(lines * lines), num_products)
            - mean_lines * mean_lines
            - mean_lines
        ).alias("lines_spread"),
        mean_size.alias("size"),
        try_divide(
            excess_sum_squares,
            total_lines - try_divide(exact_sum(lines * lines), total_lines),
        ).alias("size_spread"),
        greatest(within_var, lit(0.0)).alias("size_noise"),
    )
    return history.agg(pooled_stats)


def _expected_weekly_units() -> Column:
    def shrink(
        observed: Column, pooled_mean: Column, between_var: Column, sampling_var: Column
    ) -> Column:
        credibility = when(
            between_var > 0, between_var / (between_var + sampling_var)
        ).otherwise(0.0)
        return pooled_mean + credibility * (observed - pooled_mean)

    pooled, lines = col("pool"), col("lines")
    expected_lines = shrink(
        lines, pooled["lines"], pooled["lines_spread"], pooled["lines"]
    )
    line_size = shrink(
        col("units").cast("double") / lines,
        pooled["size"],
        pooled["size_spread"],
        pooled["size_noise"] / lines,
    )
    return expected_lines * line_size / pooled["weeks"]
