"""Next-quarter churn and spend predictions for each customer.

The models train on point-in-time snapshots: features are computed at earlier cutoffs, and labels
come from the following period, which always ends by the prediction cutoff. Four quarterly
snapshots cover a full year to avoid seasonal bias.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import date_sql
from tillsight.functions.numbers import money_or_zero
from tillsight.storage import materialize_with_metrics

_NUM_TRAINING_SNAPSHOTS = 4

_FEATURES = (
    "log1p(recency)",
    "log1p(tenure)",
    "log1p(visits)",
    "log1p(quarter_visits)",
    "log1p(year_visits)",
    # Recency relative to the customer's average interval between purchases.
    "log1p(recency * (visits - 1) / (tenure + 1))",
    "double(visits = 1)",
)

# Minimal regularization to keep weights finite when a feature is constant or separates the classes.
_REG_PARAM = 1e-4


class CustomerForecaster:
    """Predict churn and spend as of a cutoff, given one row per customer and purchase day."""

    def __init__(self, days: DataFrame, cutoff: date, horizon: int = 90):
        self._horizon = horizon
        snapshots, self._usual_visit = materialize_with_metrics(
            _build_snapshots(days, cutoff, horizon),
            "exp(avg(if(replay = 0, ln(past_spend / visits), NULL)))",
        )
        self._history = snapshots.filter("replay > 0")
        self._present = snapshots.filter("replay = 0")

    def churn(self) -> DataFrame:
        """Return each customer's probability of no purchase in the horizon, with the outcome."""
        return self._present.select(
            "customer_id",
            "recency",
            F.expr("next_visits = 0 AS churned"),
            self._learn_rate("double(next_visits = 0)").alias("churn_probability"),
        )

    def spend(self) -> DataFrame:
        """Return each customer's predicted and actual spend within the horizon.

        The prediction is expected visits (purchase days) times spend per visit. To limit the effect
        of a single outlier, spend per visit is shrunk towards the geometric mean across customers,
        with a prior weight of one visit.
        """
        expected_visits = (
            self._learn_rate(f"next_visits / {self._horizon}") * self._horizon
        )
        spend_per_visit = (F.col("past_spend") + (self._usual_visit or 0.0)) / (
            F.col("visits") + 1
        )
        return self._present.select(
            "customer_id",
            "past_spend",
            F.col("next_spend").alias("actual_spend"),
            (expected_visits * spend_per_visit).alias("predicted_spend"),
        )

    def _learn_rate(self, label_expr: str) -> Column:
        """Fit a logistic model to a label in [0, 1] and return a column that scores snapshots."""
        train_df = self._history.select(
            F.expr(label_expr).alias("label"),
            array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        )
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return F.lit(min_label or 0.0)
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-3
        ).fit(train_df)
        terms = [
            f"{weight}D * {feature}"
            for weight, feature in zip(model.coefficients, _FEATURES)
        ]
        return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def _build_snapshots(days: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build customer features and labels at the cutoff (`replay` 0) and at earlier cutoffs."""
    past_filter = "FILTER (WHERE age >= 0)"
    future_filter = "FILTER (WHERE age < 0)"
    return (
        days.filter(F.col("order_date") <= cutoff + timedelta(days=horizon))
        # Repartition before exploding so the per-snapshot copies of each row aren't shuffled.
        .repartition("customer_id")
        .selectExpr("*", f"explode(sequence(0, {_NUM_TRAINING_SNAPSHOTS})) AS replay")
        .selectExpr(
            "*",
            f"datediff({date_sql(cutoff)}, order_date) - replay * {horizon:d} AS age",
        )
        .filter(F.col("age") >= -horizon)
        .groupBy("customer_id", "replay")
        .agg(
            F.expr(f"min(age) {past_filter} AS recency"),
            F.expr("max(age) AS tenure"),
            F.expr(f"count(*) {past_filter} AS visits"),
            F.expr("count_if(age BETWEEN 0 AND 89) AS quarter_visits"),
            F.expr("count_if(age BETWEEN 0 AND 364) AS year_visits"),
            money_or_zero(F.expr(f"sum(total_amount) {past_filter}")).alias(
                "past_spend"
            ),
            F.expr(f"count(*) {future_filter} AS next_visits"),
            money_or_zero(F.expr(f"sum(total_amount) {future_filter}")).alias(
                "next_spend"
            ),
        )
        .filter("visits > 0")
    )
