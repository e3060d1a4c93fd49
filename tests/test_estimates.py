"""Tests for approximate plans: compare sketches with exact counts and evaluate models on holdout data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from curbside.orders.cancellations import CancellationModel, order_outcomes
from curbside.plans import orders, ride_analyses
from curbside.plans.shared_sql import MESSAGES, RIDES
from curbside.rides.prediction import RideModel, forecast_week
from curbside.rides.shaping import deduplicate_rides, add_partition_and_timestamp
from curbside.sources.datasets import RIDE_ORDERS
from tests.samples import create_dataset_df, messages, order, make_ride
from tests.support import run_sql, collect_sorted_rows

HOLDOUT_START = pd.Timestamp(ride_analyses.FIRST_PREDICTED_DAY)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rides(data_dir) -> pd.DataFrame:
    minutes_sql = "CASE WHEN regexp_full_match(normal_time, '[0-9]{1,4}') THEN normal_time::INT END AS minutes"
    return run_sql(
        f"WITH {RIDES} SELECT *, {minutes_sql} FROM rides", data_dir
    ).to_pandas()


@pytest.mark.parametrize(
    ("plan", "target", "estimate", "bound"),
    [
        (ride_analyses.ride_fare_model, "pre_total_fee", "predicted_fee", 0.6),
        (ride_analyses.ride_duration_model, "minutes", "predicted_minutes", 0.7),
    ],
)
def test_ride_models_outperform_linear_distance_baseline(
    spark, data_dir, rides, record_property, plan, target, estimate, bound
):
    valid_df = rides[rides.departed.notna() & (rides.start_dest_distance > 0)]
    train_df = valid_df[(valid_df.departed < HOLDOUT_START) & (valid_df[target] > 0)]
    predictions_df = plan(spark, data_dir).toArrow().to_pandas()
    holdout_df = valid_df[valid_df.departed >= HOLDOUT_START].merge(
        predictions_df, "outer", ["order_id", "partitionpath"]
    )
    assert (
        len(holdout_df)
        == len(predictions_df)
        == (valid_df.departed >= HOLDOUT_START).sum()
    )
    assert (np.isfinite(holdout_df[estimate]) & (holdout_df[estimate] > 0)).all()
    labeled_df = holdout_df[holdout_df[target] > 0]
    baseline = np.polyval(
        np.polyfit(train_df.start_dest_distance, train_df[target], 1),
        labeled_df.start_dest_distance,
    )
    error_ratio = (labeled_df[estimate] - labeled_df[target]).abs().mean() / (
        baseline - labeled_df[target]
    ).abs().mean()
    record_property("error_ratio", error_ratio)
    assert error_ratio <= bound


def test_saved_ride_model_scores_nulls_and_unseen_categories(spark, tmp_path):
    def create_rides_df(records):
        return add_partition_and_timestamp(
            create_dataset_df(spark, RIDE_ORDERS, records)
        )

    train_df = create_rides_df(
        make_ride(km, start_dest_distance=km * 1000.0, pre_total_fee=km * 3.0)
        for km in range(1, 40)
    )
    RideModel.train(train_df, col("pre_total_fee"), str(tmp_path / "model"))
    test_df = create_rides_df(
        [
            make_ride(1, start_dest_distance=10_500.0),
            make_ride(2, city_id="new", start_dest_distance=1e300),
            {},
        ]
    )
    typical_fee, *edge_case_fees = (
        row.fee
        for row in RideModel.load(str(tmp_path / "model"))
        .estimate(test_df, "fee")
        .collect()
    )
    assert typical_fee == pytest.approx(31.5, rel=0.02)
    assert all(0 < fee < np.inf for fee in edge_case_fees)


def test_forecast_outperforms_seasonal_naive_baseline(
    spark, data_dir, rides, record_property
):
    daily_counts = rides.groupby(["city_id", rides.departed.dt.date]).size()
    cities = (
        rides[rides.departed.between("2022-02-07", HOLDOUT_START, "left")]
        .city_id.dropna()
        .unique()
    )
    forecast_dates = [HOLDOUT_START.date() + timedelta(days) for days in range(7)]
    forecast = collect_sorted_rows(ride_analyses.ride_demand_forecast(spark, data_dir))
    expected = [
        (city, day, daily_counts.get((city, day), 0))
        for city in sorted(cities)
        for day in forecast_dates
    ]
    assert [(city, day, actual) for city, day, _, actual in forecast] == expected
    assert min(estimate for _, _, estimate, _ in forecast) >= 0
    errors = [estimate - actual for _, _, estimate, actual in forecast]
    naive_errors = [
        daily_counts.get((city, day - timedelta(7)), 0) - actual
        for city, day, _, actual in forecast
    ]
    error_ratio = np.linalg.norm(errors) / np.linalg.norm(naive_errors)
    record_property("error_ratio", error_ratio)
    assert error_ratio <= 0.95


def test_forecast_has_no_holdout_leakage(spark, data_dir):
    all_rides_df = deduplicate_rides(RIDE_ORDERS.read(spark, data_dir))
    history_df = all_rides_df.where(col("ts") < HOLDOUT_START.timestamp())
    forecasts = [
        collect_sorted_rows(forecast_week(df, HOLDOUT_START.date(), 7).drop("actual"))
        for df in (all_rides_df, history_df)
    ]
    assert forecasts[0] == forecasts[1]


def test_pickup_stands_are_centroids_and_reduce_squared_distance(
    spark, data_dir, rides
):
    lng, lat = rides.starting_lng, rides.starting_lat
    valid_df = rides[
        lng.between(-180, 180) & lat.between(-90, 90) & ((lng != 0) | (lat != 0))
    ].dropna(subset="city_id")
    all_stands_df = (
        ride_analyses.ride_pickup_stands(spark, data_dir).toArrow().to_pandas()
    )
    assert set(all_stands_df.city_id) == set(valid_df.city_id)
    for city, pickups_df in valid_df.groupby("city_id"):
        stands_df = all_stands_df[all_stands_df.city_id == city].sort_values(
            ["lng", "lat"]
        )
        points, centroids = (
            pickups_df[["starting_lng", "starting_lat"]].to_numpy(),
            stands_df[["lng", "lat"]].to_numpy(),
        )
        assert list(stands_df.stand) == list(
            range(1, min(8, len(np.unique(points, axis=0))) + 1)
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        assert list(np.bincount(assignments)) == list(stands_df.pickups)
        means = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in range(len(centroids))
            ]
        )
        assert np.linalg.norm(means - centroids, axis=1).max() <= 0.002
        if len(points) >= 100:
            assert (
                squared_distances.min(axis=1).sum()
                / ((points - points.mean(axis=0)) ** 2).sum()
                <= 0.4
            )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = data_root / "sf0.1"
    sorted_values_sql = f"""
        WITH {RIDES}
        SELECT city_id, measure, list(value ORDER BY value)
        FROM (SELECT city_id, pre_total_fee AS fee, start_dest_distance AS distance FROM rides)
        UNPIVOT (value FOR measure IN (fee, distance)) GROUP BY ALL"""
    groups = {
        (city, measure): np.array(values)
        for city, measure, values in collect_sorted_rows(
            run_sql(sorted_values_sql, data_dir)
        )
    }
    estimates = collect_sorted_rows(
        ride_analyses.ride_quantiles_approx(spark, str(data_dir))
    )
    assert len(estimates) == 5 * len(groups)
    for city, measure, percentile, n, estimate in estimates:
        values = groups[city, measure]
        ranks = np.flatnonzero(values == estimate) + 1
        assert n == len(values)
        assert np.abs(ranks - n * percentile / 100).min() <= 0.005 * n + 1


def test_approx_user_counts_are_close_to_exact_counts(spark, data_root):
    data_dir = data_root / "sf0.1"
    users_by_day_sql = f"""
        WITH {MESSAGES}
        SELECT ts::DATE, list(DISTINCT user_id) FROM messages WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""
    users_by_day = dict(collect_sorted_rows(run_sql(users_by_day_sql, data_dir)))
    estimates = collect_sorted_rows(orders.order_users_approx(spark, str(data_dir)))
    assert [day for day, _, _ in estimates] == list(users_by_day)
    for day, user_count, user_count_7d in estimates:
        user_ids_7d = set().union(
            *(users_by_day.get(day - timedelta(days_ago), []) for days_ago in range(7))
        )
        assert (user_count, user_count_7d) == pytest.approx(
            (len(users_by_day[day]), len(user_ids_7d)), rel=0.05, abs=2
        )


def test_cancellation_model_auc_and_calibration_on_holdout(
    spark, data_root, record_property
):
    data_dir = data_root / "sf0.1"
    holdout_orders_sql = f"""
        WITH {MESSAGES}
        SELECT body_id, count(*) FILTER (order_status = '1') > 0 FROM messages
        WHERE ts IS NOT NULL AND body_id IS NOT NULL GROUP BY 1 HAVING min(ts) >= TIMESTAMP '2022-04-07'"""
    predictions = orders.order_cancel_model(spark, str(data_dir)).toArrow()
    assert collect_sorted_rows(
        predictions.drop_columns("probability")
    ) == collect_sorted_rows(run_sql(holdout_orders_sql, data_dir))
    probability = predictions["probability"].to_pandas()
    cancelled = predictions["cancelled"].to_pandas()
    roc_auc = (probability.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
        ~cancelled
    ).sum()
    record_property("area_under_curve", roc_auc)
    assert probability.between(0, 1).all()
    assert roc_auc >= 0.70
    assert probability.mean() == pytest.approx(cancelled.mean(), abs=0.05)


def test_saved_cancellation_model_scores_orders_with_missing_fields(spark, tmp_path):
    train_orders = [
        order(str(i), status=i % 2, orderMoney=10 + i % 2 * 300) for i in range(40)
    ]
    CancellationModel.train(
        order_outcomes(messages(spark, train_orders)), str(tmp_path / "model")
    )
    test_orders = [
        order("cheap", orderMoney=10),
        order("dear", orderMoney=310),
        order("odd", userId=None, orderMoney="free"),
    ]
    predictions_df = CancellationModel.load(str(tmp_path / "model")).score(
        order_outcomes(messages(spark, test_orders))
    )
    probabilities = dict(predictions_df.select("order_id", "probability").collect())
    assert probabilities["cheap"] < 0.5 < probabilities["dear"]
    assert 0 <= probabilities["odd"] <= 1


def test_ride_model_extrapolates_per_city_rates_for_thousands_of_cities(
    spark, tmp_path
):
    def create_fares_df(distances_sql: str):
        return (
            spark.range(5_000)
            .selectExpr("id", f"explode(array({distances_sql})) AS km")
            .selectExpr(
                "concat('C', id) AS city_id",
                "0L AS ts",
                "km * 1000d AS start_dest_distance",
                *(
                    f"1 AS {name}"
                    for name in ("product_id", "product_level", "combo_type")
                ),
                "km * (1 + id % 97 / 10) AS fee",
            )
        )

    # Cities with higher rates also have longer rides here, so a model that ignored city would attribute its effect to distance.
    model = RideModel.train(
        create_fares_df("2 + id % 97, 9 + id % 97, 400"),
        col("fee"),
        str(tmp_path / "model"),
    )
    predictions_df = model.estimate(create_fares_df("20, 2000"), "quote")
    assert predictions_df.agg(
        count("*"), F.max(F.abs(col("quote") / col("fee") - 1)) < 0.02
    ).first() == (10_000, True)


def test_models_trained_on_empty_data_still_score_every_row(spark, tmp_path, caplog):
    rides_df = add_partition_and_timestamp(
        create_dataset_df(spark, RIDE_ORDERS, [make_ride(1)])
    )
    RideModel.train(rides_df.limit(0), col("pre_total_fee"), str(tmp_path / "fees"))
    assert (
        RideModel.load(str(tmp_path / "fees")).estimate(rides_df, "fee").first().fee
        == 1
    )
    outcomes_df = order_outcomes(messages(spark, [order("a", orderMoney=1e308)]))
    assert (
        CancellationModel.train(outcomes_df.limit(0), str(tmp_path / "cancels"))
        .score(outcomes_df)
        .first()
        .probability
        == 0.5
    )
    assert "no examples" in caplog.text
