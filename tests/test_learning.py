"""Test that models outperform their baselines on holdout data without data leakage."""

from __future__ import annotations

import hashlib
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_datetime,
    data_dir,
    create_df,
    run_query,
    read_output_table,
    tuples,
)
from trovemark.plans.learning.categories import category_from_name, predict_categories
from trovemark.plans.learning.estimates import estimate_prices, unpriced_item_estimates
from trovemark.plans.learning.forecast import forecast_prices, price_forecast
from trovemark.plans.learning.segments import (
    behaviour_segments,
    price_behaviour_clusters,
)
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.sources.tables import ASSETS_HISTORY, INVENTORY, PRICES_HISTORY
from trovemark.sql_definitions import load_sql_definition

HOLDOUT_FILTER = "substring(md5(item_id), 1, 1) <= '3'"


def is_held_out(name: str) -> bool:
    return hashlib.md5(name.encode()).hexdigest()[0] in "0123"


def absolute_log_errors(predicted, actual: pd.Series) -> pd.Series:
    return np.log(np.asarray(predicted, float) / actual.astype(float)).abs()


def make_constant_prices(spark, items: str, num_days: int):
    timestamps = [
        parse_datetime("2025-01-01 07:00") + timedelta(days=day)
        for day in range(num_days)
    ]
    return create_df(
        spark, PRICES_HISTORY, [(item, 2.5, ts) for item in items for ts in timestamps]
    )


def test_forecast_outperforms_naive_baseline(spark, out):
    forecasts_pdf = price_forecast(spark, data_dir("sf0.1"), out).toArrow().to_pandas()
    holdout_pdf = forecasts_pdf.dropna()
    model_error, baseline_error = (
        absolute_log_errors(holdout_pdf[column], holdout_pdf.actual_usd).mean()
        for column in ("predicted_usd", "previous_usd")
    )
    assert len(holdout_pdf) >= 10_000 and model_error <= 0.99 * baseline_error
    report_df = read_output_table(spark, out, "price_forecast_errors")
    assert tuples(report_df) == [
        pytest.approx((len(holdout_pdf), model_error, baseline_error))
    ]


def test_forecast_covers_holdout_period_without_lookahead(spark, rough):
    expected_sql = f"""
        WITH closes AS ({load_sql_definition("daily_closes")})
        SELECT eve.item_id, eve.price_day + 1 AS price_day,
            eve.close_usd AS previous_usd, own.close_usd AS actual_usd
        FROM closes eve
        LEFT JOIN closes own ON own.item_id = eve.item_id AND own.price_day = eve.price_day + 1
        WHERE eve.price_day >= (SELECT max(timestamp)::DATE - 14 FROM prices_history)"""
    prices_df = PRICES_HISTORY.read(spark, rough)
    forecasts_df = forecast_prices(prices_df)
    assert_same_rows(forecasts_df.drop("predicted_usd"), run_query(rough, expected_sql))
    assert all(0 < value < np.inf for (value,) in tuples(forecasts_df, "predicted_usd"))

    perturbed_price = F.expr(
        "if(to_date(timestamp) >= '2025-03-28', price_usd * 1.01, price_usd)"
    )
    perturbed_df = forecast_prices(prices_df.withColumn("price_usd", perturbed_price))
    cutoff_filter = "price_day <= '2025-03-28'"
    assert_same_rows(
        *(
            df.where(cutoff_filter).drop("actual_usd")
            for df in (perturbed_df, forecasts_df)
        )
    )


def test_forecast_without_training_data_predicts_no_change(spark):
    assert (
        tuples(forecast_prices(make_constant_prices(spark, "a", 3)), "predicted_usd")
        == [(2.5,)] * 3
    )


def test_price_estimates_halve_median_baseline_error(spark, sample, out):
    estimates_pdf = unpriced_item_estimates(spark, sample, out).toArrow().to_pandas()
    priced_pdf = estimates_pdf.dropna()
    holdout_mask = priced_pdf.item_id.map(is_held_out)
    assert list(priced_pdf.item_set) == list(np.where(holdout_mask, "holdout", "train"))
    assert estimates_pdf.estimated_usd.between(0, np.inf, inclusive="neither").all()

    holdout_pdf = priced_pdf[holdout_mask]
    train_median = priced_pdf[~holdout_mask].actual_usd.astype(float).median()
    model_error = absolute_log_errors(
        holdout_pdf.estimated_usd, holdout_pdf.actual_usd
    ).median()
    baseline_error = absolute_log_errors(train_median, holdout_pdf.actual_usd).median()
    assert len(holdout_pdf) >= 30 and model_error <= baseline_error / 2
    report_df = read_output_table(spark, out, "price_estimate_errors")
    assert tuples(report_df) == [
        pytest.approx((len(holdout_pdf), model_error, baseline_error), rel=0.1)
    ]


def test_price_estimates_do_not_depend_on_holdout_prices(spark, sample):
    dimension_df = asset_dimension(ASSETS_HISTORY.read(spark, sample))
    prices_df = PRICES_HISTORY.read(spark, sample)
    perturbed_df = prices_df.withColumn(
        "price_usd", F.expr(f"if({HOLDOUT_FILTER}, price_usd * 9, price_usd)")
    )
    assert_same_rows(
        *(
            estimate_prices(dimension_df, df).drop("actual_usd")
            for df in (perturbed_df, prices_df)
        )
    )


def test_category_predictions_halve_majority_class_baseline_error(spark, sample, out):
    predictions_pdf = category_from_name(spark, sample, out).toArrow().to_pandas()
    labelled_pdf = predictions_pdf.dropna()
    holdout_mask = labelled_pdf.item_id.map(is_held_out)
    holdout_pdf = labelled_pdf[holdout_mask]
    train_labels = labelled_pdf[~holdout_mask].known_category
    assert list(labelled_pdf.asset_set) == list(
        np.where(holdout_mask, "holdout", "train")
    )
    assert set(predictions_pdf.predicted_category) <= set(train_labels)
    assert predictions_pdf.groupby("item_id").predicted_category.nunique().max() == 1

    model_error = (holdout_pdf.predicted_category != holdout_pdf.known_category).mean()
    baseline_error = (holdout_pdf.known_category != train_labels.mode()[0]).mean()
    assert len(holdout_pdf) >= 100 and model_error <= baseline_error / 2
    report_df = read_output_table(spark, out, "category_guess_errors")
    assert tuples(report_df) == [
        pytest.approx((len(holdout_pdf), model_error, baseline_error))
    ]


def test_category_predictions_do_not_depend_on_holdout_labels(spark, folder):
    inventory_df = INVENTORY.read(spark, folder)
    perturbed_df = inventory_df.withColumn(
        "category", F.expr(f"if({HOLDOUT_FILTER}, 'leak', category)")
    )
    prediction_dfs = [predict_categories(df) for df in (perturbed_df, inventory_df)]
    assert_same_rows(
        *(df.select("asset_id", "predicted_category") for df in prediction_dfs)
    )


def test_cluster_inertia_does_not_exceed_quartile_baseline(spark, sample):
    features_sql = f"""
        SELECT item_id, exp(avg(log_return)) AS daily_growth, avg(abs(log_return)) AS daily_swing
        FROM ({load_sql_definition("daily_returns")}) GROUP BY item_id HAVING count(*) >= 20"""
    result = price_behaviour_clusters(spark, sample).toArrow()
    assert_same_rows(result.drop_columns("cluster_id"), run_query(sample, features_sql))

    clusters_pdf = result.to_pandas()
    points = clusters_pdf[["daily_growth", "daily_swing"]]
    points = (points - points.mean()) / points.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    quartiles = [pd.qcut(points[column], 4, labels=False) for column in points]
    assert len(clusters_pdf) >= 100 and set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    assert compute_inertia(clusters_pdf.cluster_id) <= min(
        map(compute_inertia, quartiles)
    )
    centroids = points.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == clusters_pdf.cluster_id).mean() >= 0.95


def test_items_with_identical_features_share_a_cluster(spark):
    segments_df = behaviour_segments(make_constant_prices(spark, "abc", 21))
    assert tuples(segments_df) == [(item, 1.0, 0.0, 0) for item in "abc"]
