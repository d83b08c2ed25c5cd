"""Nowcast of each well's oil production for a month that hasn't been declared yet.

Last month's volume is a poor predictor when the well had downtime. The features therefore use
latest and rolling average production per effective day, split by whether the well is producing,
recently paused or shut in for longer. A single linear model is fitted across all wells, minimizing
absolute error so that unpredictable outages don't bias every estimate downward.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, greatest, lit, when

from wellbook.functions.calendar import days_in_month, month_index
from wellbook.functions.numbers import finite_or_null, is_finite, zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.operators.timeline import Timeline
from wellbook.settings import shift_month
from wellbook.storage import files
from wellbook.storage.scratch import materialize

FEATURES = [
    "carried",
    "running_last",
    "running_quarter",
    "running_half",
    "paused",
    "shut",
]

_IRLS_ITERATIONS = 4
# For IRLS weighting, residuals are floored at this fraction of a well's output plus 1 m3.
_RESIDUAL_FLOOR = 0.02


def aggregate_monthly_oil(fact: DataFrame) -> DataFrame:
    """Sum valid oil volumes and their effective days per well and period."""
    valid_df = fact.filter(col("oil_m3") >= 0)
    return valid_df.groupBy("well_id", "period").agg(
        F.sum("oil_m3").alias("oil_m3"), F.sum("effective_days").alias("effective_days")
    )


def build_examples(history: DataFrame) -> DataFrame:
    """Build features per well-month, scaled to next month's m3, with next month's oil as label."""
    oil = col("oil_m3")
    timeline = Timeline("well_id")
    days = days_in_month("period")
    next_month_days = days_in_month(add_months("period", 1))
    on_stream_days = when(col("effective_days").between(1, days), col("effective_days"))
    daily_rate = when(oil > 0, oil / on_stream_days.otherwise(days))
    well_window = Window.partitionBy("well_id").orderBy(month_index("period"))
    avg_3m, avg_6m = (
        avg(daily_rate).over(well_window.rangeBetween(1 - n, 0)) for n in (3, 6)
    )
    produced_prev_month = zero_if_null(timeline.earlier(oil, 1)) > 0
    daily_features = {
        "carried": oil / days,
        "running_last": daily_rate,
        "running_quarter": when(oil > 0, avg_3m),
        "running_half": when(oil > 0, avg_6m),
        "paused": when((oil == 0) & produced_prev_month, avg_6m),
        "shut": when((oil == 0) & ~produced_prev_month, avg_6m),
    }
    features = {
        name: zero_if_null(daily_features[name]) * next_month_days for name in FEATURES
    }
    label = timeline.earlier(oil, -1).alias("label")
    return history.select(
        "well_id", "period", "oil_m3", *alias_columns(features), label
    )


def train_model(examples_df: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit by iteratively reweighted least squares; return None if labels are absent or constant."""
    scale = greatest(*FEATURES)
    train_df = examples_df.filter(
        is_finite(col("label")) & is_finite(scale) & (scale > 0)
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    regression = GeneralizedLinearRegression(
        fitIntercept=False, regParam=1e-3, weightCol="weight"
    )
    model, residual = None, scale
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / greatest(residual, scale * _RESIDUAL_FLOOR + 1)
        model = regression.fit(assembled_df.withColumn("weight", weight))
        residual = F.abs(col("label") - predict(model))
    return model


def predict(model: GeneralizedLinearRegressionModel | None) -> Column:
    """Predict next month's oil for :func:`build_examples` rows; with no model, carry forward."""
    if model is None:
        return col("oil_m3")
    prediction = sum(
        col(name) * weight for name, weight in _get_feature_weights(model).items()
    )
    return greatest(finite_or_null(prediction), lit(0.0))


def run_nowcast(fact: DataFrame, month: date, output_dir: str) -> DataFrame:
    """Predict ``month`` using only earlier months, and save the model and evaluation report."""
    spark = fact.sparkSession
    files.raise_if_exists(spark, output_dir)
    monthly_df = materialize(aggregate_monthly_oil(fact))
    examples_df = materialize(build_examples(monthly_df.filter(col("period") < month)))
    model = train_model(examples_df)

    actuals_df = monthly_df.filter(col("period") == month).select(
        "well_id", col("oil_m3").alias("actual_oil_m3")
    )
    predictions_df = examples_df.filter(col("period") == shift_month(month, -1)).select(
        "well_id",
        col("oil_m3").alias("last_oil_m3"),
        predict(model).alias("predicted_oil_m3"),
    )
    result_df = predictions_df.join(actuals_df, "well_id", "left")
    metrics_df = result_df.agg(
        count("actual_oil_m3").alias("tested_wells"),
        avg(F.abs(col("predicted_oil_m3") - col("actual_oil_m3"))).alias(
            "model_mae_m3"
        ),
        avg(F.abs(col("last_oil_m3") - col("actual_oil_m3"))).alias(
            "carry_forward_mae_m3"
        ),
    )
    report = {"month": month, **metrics_df.first().asDict()}
    if model is not None:
        model.save(f"{output_dir}/model")
        report["weights"] = _get_feature_weights(model)
    files.write_json(spark, f"{output_dir}/report.json", report)
    return result_df


def _get_feature_weights(model: GeneralizedLinearRegressionModel) -> dict[str, float]:
    return dict(zip(FEATURES, map(float, model.coefficients)))
