"""Test that models beat simple baselines on the holdout period without data leakage."""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.odd_shop import odd_shop
from tests.support import (
    assert_same_rows,
    data_folder,
    run_sql_definition,
    create_df,
    write_simple_dataset,
    write_tables,
)
from tillsight.defaults import MODEL_CUTOFF, RUN_DATE
from tillsight.models import dropout, jobs

FORECAST_START = date(2024, 3, 4)


@pytest.fixture(params=["generated", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder("sf0.01")


def split_spend_at_cutoff(folder):
    """Return each existing customer's daily spend up to the cutoff and in the 90 days after it."""
    history = defaultdict(dict)
    holdout = defaultdict(dict)
    for row in run_sql_definition(folder, "purchase_days"):
        day_offset = (row["order_date"] - MODEL_CUTOFF).days
        if day_offset <= 90:
            (holdout if day_offset > 0 else history)[row["customer_id"]][day_offset] = (
                row["amount"]
            )
    return {
        customer_id: (spend, holdout[customer_id])
        for customer_id, spend in history.items()
    }


def test_churn_prediction(spark, folder):
    result_df = jobs.churn_prediction(spark, folder)
    expected = [
        (key, -max(history), not holdout)
        for key, (history, holdout) in split_spend_at_cutoff(folder).items()
    ]
    assert_same_rows(result_df.drop("churn_probability").collect(), expected)
    result_pdf = result_df.toPandas()
    assert result_pdf.churn_probability.between(0, 1).all()
    if len(result_pdf) >= 1000:
        brier_score = ((result_pdf.churn_probability - result_pdf.churned) ** 2).mean()
        assert brier_score <= 0.85 * result_pdf.churned.var(ddof=0)


def test_spend_prediction(spark, folder):
    result_df = jobs.future_spend_prediction(spark, folder)
    expected = [
        (key, sum(history.values()), sum(holdout.values()))
        for key, (history, holdout) in split_spend_at_cutoff(folder).items()
    ]
    assert_same_rows(result_df.drop("predicted_spend").collect(), expected)
    result_pdf = result_df.toPandas().astype(float)
    actual = result_pdf.actual_spend
    predicted = result_pdf.predicted_spend
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(result_pdf) >= 1000:
        assert predicted.rank().corr(actual.rank()) >= 0.3
        assert (predicted - actual).abs().mean() < (actual.mean() - actual).abs().mean()
        assert 0.5 < predicted.sum() / actual.sum() < 2


def test_store_forecast(spark, folder):
    lines = run_sql_definition(folder, "clean_lines")
    revenue = Counter()
    for line in lines:
        revenue[line["store_id"], line["order_date"]] += line["total_amount"]
    stores = {store for store, day in revenue if day < FORECAST_START}
    store_days = product(
        stores, [FORECAST_START + timedelta(days=n) for n in range(28)]
    )

    result = jobs.store_revenue_forecast(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*key, revenue[key]) for key in store_days]
    )
    actual, predicted = np.array([row[2:] for row in result], float).T
    lagged_revenue = [
        revenue[store, day - timedelta(days=28)] for store, day, *_ in result
    ]
    baseline = np.array(lagged_revenue, float)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(lines) >= 50_000:
        assert ((predicted - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()
        assert 0.5 < predicted.sum() / actual.sum() < 2


@pytest.mark.parametrize(
    ("job", "predicted", "actual"),
    [
        (jobs.churn_prediction, "churn_probability", "churned"),
        (jobs.future_spend_prediction, "predicted_spend", "actual_spend"),
        (jobs.store_revenue_forecast, "predicted_revenue", "actual_revenue"),
    ],
)
def test_logs_holdout_error_metrics(spark, odd_folder, caplog, job, predicted, actual):
    with caplog.at_level(logging.INFO, "tillsight"):
        y_pred, y_true = np.array(
            job(spark, odd_folder).select(predicted, actual).collect(), float
        ).T
    (log_record,) = [record for record in caplog.records if "test period" in record.msg]
    metrics = (
        np.abs(y_pred - y_true).mean(),
        ((y_pred - y_true) ** 2).mean(),
        y_true.var(),
    )
    assert log_record.args == (predicted, *map(pytest.approx, metrics))


def test_optimizer_logs_non_convergence_at_max_steps(caplog):
    dropout._maximize(lambda points: points.sum(axis=1), np.zeros(2), max_steps=3)
    assert "had not settled after 3 steps" in caplog.text


def reference_probability_alive(history, r, alpha, a, b):
    x, t, age = history
    return (
        1 / (1 + a / (b + x - 1) * ((alpha + age) / (alpha + t)) ** (r + x)) if x else 1
    )


def mean_log_likelihood(histories, r, alpha, a, b):
    lgamma = math.lgamma
    return np.mean(
        [
            (
                lgamma(r + x)
                - lgamma(r)
                + lgamma(b + x)
                - lgamma(a + b + x)
                - lgamma(b)
                + lgamma(a + b)
            )
            + (r * math.log(alpha) - (r + x) * math.log(alpha + age))
            - math.log(reference_probability_alive((x, t, age), r, alpha, a, b))
            for x, t, age in histories
        ]
    )


def test_dropout_model_reaches_maximum_likelihood(spark, folder):
    purchase_ages = defaultdict(list)
    for row in run_sql_definition(folder, "purchase_days"):
        if row["order_date"] < RUN_DATE:
            purchase_ages[row["customer_id"]].append(
                (RUN_DATE - row["order_date"]).days
            )
    histories = {
        key: (len(ages) - 1, max(ages) - min(ages), max(ages))
        for key, ages in purchase_ages.items()
    }

    result = jobs.repeat_purchase_model(spark, folder).collect()
    params = result[0][4:8]
    expected = [
        (key, *h, *params, reference_probability_alive(h, *params))
        for key, h in histories.items()
    ]
    assert_same_rows(result, expected)

    # A random search from the fitted parameters must not noticeably improve the log-likelihood.
    rng = np.random.default_rng(0)
    best_params = np.array(params)
    fitted_loglik = mean_log_likelihood(histories.values(), *params)
    best_loglik = fitted_loglik
    for step_size in np.geomspace(1, 0.01, 200):
        candidate = best_params * np.exp(rng.normal(0, step_size, 4))
        if (
            loglik := mean_log_likelihood(histories.values(), *candidate)
        ) > best_loglik:
            best_params, best_loglik = candidate, loglik
    assert best_loglik - fitted_loglik < 0.001


def test_dropout_model_recovers_known_parameters(spark):
    rng = np.random.default_rng(1)
    r, alpha, a, b = 0.9, 12.0, 0.7, 4.0
    histories = []
    for age in rng.integers(100, 700, 20_000):
        arrival_times = np.sort(
            rng.uniform(0, age, rng.poisson(rng.gamma(r, 1 / alpha) * age))
        )
        purchases = arrival_times[: rng.geometric(max(rng.beta(a, b), 1e-9))]
        histories.append(
            (len(purchases), purchases[-1] if len(purchases) else 0.0, int(age))
        )
    df = create_df(spark, "repeat_days int, last_repeat_age double, age int", histories)
    assert dropout.fit(df) == pytest.approx([r, alpha, a, b], rel=0.1)


@pytest.mark.parametrize(
    ("job", "last_known", "outcome"),
    [
        (jobs.churn_prediction, MODEL_CUTOFF, "churned"),
        (jobs.future_spend_prediction, MODEL_CUTOFF, "actual_spend"),
        (jobs.product_recommendations, MODEL_CUTOFF, "bought_later"),
        (
            jobs.store_revenue_forecast,
            FORECAST_START - timedelta(days=1),
            "actual_revenue",
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, odd_folder, tmp_path, job, last_known, outcome
):
    dataset = odd_shop()
    dataset["fact_sales"] = [
        line for line in dataset["fact_sales"] if str(line[4]) <= str(last_known)
    ]
    expected_df = job(spark, write_tables(tmp_path, dataset)).drop(outcome)
    assert_same_rows(
        job(spark, odd_folder).drop(outcome).collect(), expected_df.collect()
    )


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [(1, 1, "a", "2023-12-01", 5)],
        [(n, n, "a", "2023-01-01", 5) for n in range(3)]
        + [(9, 0, "b", "2023-12-01", 5)],
    ],
    ids=["no sales", "one sale", "three alike"],
)
@pytest.mark.parametrize(
    "job",
    [
        jobs.rfm_clusters,
        jobs.churn_prediction,
        jobs.future_spend_prediction,
        jobs.repeat_purchase_model,
        jobs.product_recommendations,
        jobs.store_revenue_forecast,
    ],
)
def test_outputs_are_finite_with_insufficient_history(spark, tmp_path, job, lines):
    for row in job(spark, write_simple_dataset(tmp_path, lines)).collect():
        assert None not in row
        assert all(math.isfinite(value) for value in row if isinstance(value, float))
