"""Late delivery prediction, using logistic regression on features available when an order is placed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, log, weekday

from tradeloom.scratch import checkpoint
from tradeloom.settings import ModelSettings
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables

_FEATURE_COLUMNS = ["carrier", "destination", "weekday", "size"]
_NUM_HASHED_FEATURES = 1 << 12
_PRIOR_STRENGTH = 4.0


def predict_late_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: ModelSettings = ModelSettings(),
) -> Run:
    """Train on orders delivered before a cutoff date, and score orders placed on or after it.

    Saves the ``model``, scores with the saved copy, and writes ``predictions`` and their ``errors``.
    """
    orders = extract_features(Tables(spark, input_dir).existing_orders)
    cutoff = lit(settings.score_from).cast("timestamp_ntz")
    training = orders.where(
        (greatest("ordered_at", "delivered_at") < cutoff) & col("is_late").isNotNull()
    )
    with JobOutput(spark, output_dir, "late_delivery").run(run_id, replace=True) as run:
        path = run.output.path("model", run_id)
        writer = fit(training).write()
        (writer.overwrite() if run.restarted else writer).save(path)
        predictions = score_orders(
            orders.where(col("ordered_at") >= cutoff),
            LogisticRegressionModel.load(path),
        )
        run.write("errors", errors(run.write("predictions", predictions), training))
    return run


def extract_features(orders: DataFrame) -> DataFrame:
    """Return orders with their feature columns and the ``is_late`` label, which is null while unknown."""

    def to_category(value: Column) -> Column:
        return coalesce(value.cast("string"), lit("unknown"))

    return orders.select(
        "order_id",
        "ordered_at",
        "delivered_at",
        (col("delivered_at").cast("date") > col("commitment_date").cast("date")).alias(
            "is_late"
        ),
        to_category(col("carrier_id")).alias("carrier"),
        to_category(col("country")).alias("destination"),
        to_category(weekday("ordered_at")).alias("weekday"),
        F.round(log(greatest("line_count", lit(1))), 1).alias("size"),
    )


def fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit on distinct examples weighted by count, so the cost per iteration is independent of the number of orders.

    One late and one on-time pseudo-observation with null features are added, so the model is defined on empty input.
    """
    counts = training.groupBy(
        *_FEATURE_COLUMNS, col("is_late").cast("double").alias("label")
    ).count()
    prior = training.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    # Sorting fixes the order of the floating-point sums, which makes training deterministic.
    examples = checkpoint(
        counts.unionByName(prior, allowMissingColumns=True).orderBy(
            *_FEATURE_COLUMNS, "label"
        )
    )
    reg_param = _PRIOR_STRENGTH / examples.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    return estimator.fit(_with_feature_vector(examples))


def score_orders(orders: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return ``order_id``, ``is_late`` and ``late_probability``. Categories unseen in training have no effect."""
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(_with_feature_vector(orders)).select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a baseline that always predicts the training late rate."""
    label = col("is_late").cast("double")
    with_base_rate = predictions.withColumn("share", training.agg(avg(label)).scalar())
    return with_base_rate.agg(
        count(label).alias("labelled_orders"),
        avg((col("late_probability") - label) ** 2).alias("model_error"),
        avg((col("share") - label) ** 2).alias("baseline_error"),
    )


def _with_feature_vector(orders: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(orders)
