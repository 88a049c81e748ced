"""Daily revenue forecasts: a smoothed level per store times chain-wide weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import date_sql, days_since
from tillsight.functions.numbers import money_or_zero, money_sum
from tillsight.storage import materialize


def forecast_revenue(
    lines: DataFrame, start_date: date, days: int = 28, half_life: float = 56
) -> DataFrame:
    """Return each store's predicted and actual revenue for `days` days from `start_date`.

    The forecast uses only order lines before `start_date`. The level is an exponentially weighted
    average with a half-life of `half_life` days; days without sales after a store's first sale
    count as zero. Weekday seasonality is estimated chain-wide because single stores are too noisy.
    """
    daily_revenue = materialize(
        lines.groupBy("store_id", "order_date").agg(
            money_sum("total_amount").alias("revenue")
        )
    )
    history = daily_revenue.filter(F.col("order_date") < start_date).withColumn(
        "age", days_since("order_date", start_date) - 1
    )

    weekday_factors_sql = ", ".join(
        f"7 * double(sum(if(weekday(order_date) = {day}, revenue, 0))) / double(sum(revenue))"
        for day in range(7)
    )
    factors = history.selectExpr(f"array({weekday_factors_sql})").scalar()

    decay = 0.5 ** (1 / half_life)
    weighted_sum = F.sum(F.col("revenue").cast("double") * F.pow(F.lit(decay), "age"))
    total_weight = (1 - F.pow(F.lit(decay), F.max("age") + 1)) / (1 - decay)
    predictions = (
        history.groupBy("store_id")
        .agg((weighted_sum / total_weight).alias("level"))
        .selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS ahead")
        .withColumns(
            {
                "order_date": F.expr(f"{date_sql(start_date)} + ahead"),
                "factors": factors,
            }
        )
    )
    return predictions.join(daily_revenue, ["store_id", "order_date"], "left").select(
        "store_id",
        F.col("order_date").alias("forecast_date"),
        money_or_zero("revenue").alias("actual_revenue"),
        F.expr("level * factors[weekday(order_date)] AS predicted_revenue"),
    )
