"""Jobs that fit models to the cleaned sales and evaluate them on a holdout period."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.baskets.encoding import Baskets, item_sets
from tillsight.customers.rfm import clean_rfm
from tillsight.defaults import MODEL_CUTOFF, RUN_DATE
from tillsight.models import clusters, dropout, forecast, recommendations
from tillsight.models.outlook import CustomerForecaster
from tillsight.quality.cleaning import (
    get_clean_amounts,
    summarize_clean_sales,
    purchase_days,
    filter_valid_lines,
)
from tillsight.sources.star import Star
from tillsight.storage import materialize_with_metrics

log = logging.getLogger(__name__)


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Cluster customers into six groups, as an alternative to the rule-based segments.

    One row per customer. Cluster IDs are unordered labels.
    """
    return clusters.rfm_clusters(clean_rfm(Star.from_folder(spark, data_dir), as_of))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days after the cutoff.

    One row per customer known at the cutoff, with the actual outcome. Later sales are used only for
    evaluation.
    """
    forecaster = CustomerForecaster(
        purchase_days(Star.from_folder(spark, data_dir)), cutoff
    )
    return _evaluate_predictions(
        forecaster.churn(), "churn_probability", "double(churned)"
    )


def future_spend_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each customer's spend over the 90 days after the cutoff.

    One row per customer known at the cutoff, with their actual spend. Later sales are used only for
    evaluation.
    """
    forecaster = CustomerForecaster(
        purchase_days(Star.from_folder(spark, data_dir)), cutoff
    )
    return _evaluate_predictions(
        forecaster.spend(), "predicted_spend", "double(actual_spend)"
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fit a BG/NBD model and estimate each customer's probability of still being active.

    One row per customer who bought before the run date, with the fitted parameters.
    """
    star = Star.from_folder(spark, data_dir)
    histories = summarize_clean_sales(
        star, lambda lines: dropout.purchase_histories(lines, as_of)
    )
    return dropout.with_probability_alive(histories)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer hadn't bought by the cutoff.

    One row per customer and product, ranked by score and flagged if purchased after the cutoff.
    """
    star = Star.from_folder(spark, data_dir)
    is_train = F.col("order_date") <= cutoff
    train_star = star.with_sales(star.sales.filter(is_train))
    purchases = summarize_clean_sales(
        train_star, lambda lines: item_sets(lines, "customer_id")
    )
    recommended = recommendations.recommend_products(
        purchases, Baskets.of_orders(train_star)
    )
    return recommendations.with_outcomes(
        recommended, filter_valid_lines(star, star.sales.filter(~is_train))
    )


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = 28
) -> DataFrame:
    """Backtest each store's daily revenue forecast on the last weeks before the run date.

    One row per store and day, with the actual revenue. Those days are held out from training.
    """
    lines = get_clean_amounts(
        Star.from_folder(spark, data_dir), "store_id", "order_date"
    )
    predictions = forecast.forecast_revenue(lines, as_of - timedelta(days=days), days)
    return _evaluate_predictions(
        predictions, "predicted_revenue", "double(actual_revenue)"
    )


def _evaluate_predictions(
    predictions: DataFrame, predicted: str, actual: str
) -> DataFrame:
    """Materialize the predictions and log their error metrics for the test period."""
    materialized, mae, mse, variance = materialize_with_metrics(
        predictions,
        f"avg(abs({predicted} - {actual}))",
        f"avg(pow({predicted} - {actual}, 2))",
        f"var_pop({actual})",
    )
    log.info(
        "%s on the test period: mean absolute error %s, mean squared error %s (%s for a constant)",
        predicted,
        mae,
        mse,
        variance,
    )
    return materialized
