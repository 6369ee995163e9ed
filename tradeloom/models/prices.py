"""Expected prices as product base price times carrier factor times price list factor, fitted by median polish.

Medians are robust to the misplaced decimal points that the model is meant to detect. Log prices are first quantized
to integer steps of 0.1 percent. A median then needs only a count per step, so its state is bounded however many
lines a price list or carrier has, and integer arithmetic makes the fit deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, floor, lit, log, median, rint

from tradeloom.functions.conditions import first_match, zero_if_null
from tradeloom.operators.joins import lookup, union_all
from tradeloom.scratch import stage_as_parquet
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables

SUSPECT_RATIO = 3
_STEPS_PER_LOG = 1000
_FACTORS = ("product_id", "carrier_id", "pricelist_id")
_FACTOR_UPDATE_ORDER = ("product_id", "carrier_id", "pricelist_id", "product_id")


def estimate_cache_prices(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: int
) -> Run:
    """Fit and write the ``model``, then write price cache lines with a missing or suspect price to ``review``."""
    tables = Tables(spark, input_dir)
    with JobOutput(spark, output_dir, "price_estimates").run(run_id) as run:
        model = run.produce("model", lambda: fit(tables.price_cache, tables.products))
        run.write(
            "review",
            estimate_prices(tables.price_cache, model).where(
                col("verdict") != "plausible"
            ),
        )
    return run


def fit(price_cache: DataFrame, products: DataFrame) -> DataFrame:
    """Fit the model, returning one ``effect`` in log-price steps per ``factor`` and ``id``.

    Products without a price are imputed with their category's median effect. The row with a null factor holds the
    global median, the fallback for products that have no category median either.
    """
    priced = price_cache.where(col("fixed_price") > 0)
    log_prices = priced.select(
        *_FACTORS, rint(log("fixed_price") * _STEPS_PER_LOG).cast("long").alias("level")
    )
    effects: dict[str, DataFrame] = {}
    for factor in _FACTOR_UPDATE_ORDER:
        other_effects = {
            name: table for name, table in effects.items() if name != factor
        }
        residual = col("level") - sum(
            zero_if_null(f"{name}_effect") for name in other_effects
        )
        effects[factor] = stage_as_parquet(
            _median_by(_with_effects(log_prices, other_effects), [factor], residual)
        )

    catalogue = products.select("product_id", "category").join(
        effects["product_id"], "product_id", "left"
    )
    category_medians = _median_by(catalogue, ["category"], col("effect"))
    imputed = lookup(
        catalogue.where(col("effect").isNull()).drop("effect"),
        category_medians,
        ["category"],
        "inner",
    )
    effect_tables = [*effects.items(), ("product_id", imputed)]
    effect_dfs = [
        table.select(lit(name).alias("factor"), col(name).alias("id"), "effect")
        for name, table in effect_tables
    ]
    global_median = _median_by(effects["product_id"], [], col("effect"))
    return union_all(*effect_dfs).unionByName(global_median, allowMissingColumns=True)


def estimate_prices(price_cache: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_price`` and a ``verdict``: missing, suspect (off by over a factor of three) or plausible."""
    effects = {
        name: model.where(col("factor") == name).drop("factor").toDF(name, "effect")
        for name in _FACTORS
    }
    fallback = model.where(col("factor").isNull()).select("effect").scalar()
    log_price = zero_if_null(coalesce("product_id_effect", fallback)) + sum(
        zero_if_null(f"{name}_effect") for name in _FACTORS[1:]
    )
    price = col("fixed_price")
    expected = col("expected_price")
    is_plausible = price.between(expected / SUSPECT_RATIO, expected * SUSPECT_RATIO)
    return (
        _with_effects(price_cache, effects)
        .select(
            *price_cache.columns,
            exp(log_price / _STEPS_PER_LOG).alias("expected_price"),
        )
        .withColumn(
            "verdict",
            first_match(
                (price.isNull(), "missing"),
                (is_plausible, "plausible"),
                default="suspect",
            ),
        )
    )


def _with_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    for name, table in effects.items():
        df = lookup(df, table.withColumnRenamed("effect", f"{name}_effect"), [name])
    return df


def _median_by(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    return df.groupBy(keys).agg(floor(median(value)).alias("effect"))
