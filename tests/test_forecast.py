"""Tests for forecast features, models and model evaluation."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import fmean, median, pstdev

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.builders import hourly_series, silver
from tests.compare import assert_rows, collect_dicts, run_duckdb, collect_sorted_tuples
from tickloom.forecast import evaluation, next_hour, per_asset
from tickloom.forecast.features import LABEL, LAGS, build_features, next_hour_inputs
from tickloom.forecast.forest import ForestSettings, fit_forest, predict
from tickloom.forecast.report import forecast_report
from tickloom.forecast.small_models import forest_predictions
from tickloom.functions.prices import TREND_DOWN, TREND_UP
from tickloom.operators.hourly import compute_hourly_means_from_silver
from tickloom.operators.layers import to_gold
from tickloom.queries import forecasts, layers, live
from tickloom.queries.lead_asset import LEAD_NAME
from tickloom.sources.tables import create_local_dataframe

SINE_PRICES = [100 + 10 * np.sin(hour / 4) for hour in range(120)]


def make_gold_df(spark, *series):
    return to_gold(silver(spark, *[tick for ticks in series for tick in ticks]))


def make_features_df(spark, prices):
    return build_features(
        compute_hourly_means_from_silver(silver(spark, *hourly_series("a", prices)))
    )


def sql_rows(sql, data_dir):
    columns, rows = run_duckdb(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_in_range(prediction, rows, slack=1e-9):
    means = [row["avg_price"] for row in rows]
    assert min(means) - slack <= prediction <= max(means) + slack


@pytest.fixture
def history(any_dir):
    """Return the feature rows from the reference SQL, grouped by asset name and ordered by time."""
    by_name = defaultdict(list)
    for row in sql_rows(
        f"{forecasts.LAG_FEATURES_SQL} ORDER BY date_hour_ref", any_dir
    ):
        by_name[row["name"]].append(row)
    return by_name


def test_lags_skip_missing_hours(spark):
    prices = {
        "00:10": 100,
        "00:40": 102,
        "01:05": 104,
        "02:05": 103,
        "03:05": 106,
        "05:05": 110,
    }
    features_df = build_features(
        compute_hourly_means_from_silver(
            silver(spark, *[("a", t, float(p)) for t, p in prices.items()])
        )
    )
    assert collect_sorted_tuples(features_df, "avg_price", *LAGS) == [
        (106, 103, 104, 101),
        (110, 106, 103, 104),
    ]
    assert collect_sorted_tuples(next_hour_inputs(features_df)) == [
        ("A", "2024-01-02 05", 110, 110, 106, 106, 103)
    ]


def test_trend_is_up_only_when_rounded_change_is_positive(spark):
    cases = [
        (110.0, 111.1),
        (110.0, 108.9),
        (110.0, 110.0),
        (110.0, 110.00001),
        (0.0, 5.0),
        (0.001, 0.002),
    ]
    rows = [(str(i), "hour", *case) for i, case in enumerate(cases)]
    scored_df = create_local_dataframe(
        spark,
        rows,
        "name string, ultima_referencia_s3 string, preco_atual double, prediction double",
    )
    assert [row[3:] for row in collect_sorted_tuples(forecast_report(scored_df))] == [
        (Decimal("111.10"), 1.0, TREND_UP),
        (Decimal("108.90"), -1.0, TREND_DOWN),
        (Decimal("110.00"), 0.0, TREND_DOWN),
        (Decimal("110.00"), 0.0, TREND_DOWN),
        (Decimal("5.00"), None, TREND_DOWN),
        (Decimal("0.00"), 100.0, TREND_UP),
    ]


@pytest.mark.parametrize("hours", [4, 30])
def test_constant_series_gives_constant_forecast(spark, hours):
    report_df = next_hour.forecast(
        make_gold_df(spark, hourly_series("a", [7.25] * hours)), "A"
    )
    assert collect_sorted_tuples(
        report_df, "previsao_proxima_hora", "variacao_percentual"
    ) == [(Decimal("7.25"), 0.0)]


def test_insufficient_history_returns_no_rows(spark, tmp_path):
    assert (
        next_hour.forecast(
            make_gold_df(spark, hourly_series("a", [1, 2, 3])), "A"
        ).count()
        == 0
    )
    assert evaluation.holdout(make_features_df(spark, [1, 2, 3, 4])).count() == 0
    assert (
        evaluation.tune_forest(
            make_features_df(spark, [1, 2, 3, 4]), str(tmp_path / "model")
        ).count()
        == 0
    )


def test_forecast_depends_on_seed_but_not_partitioning_or_other_assets(spark):
    single_asset_df = make_gold_df(spark, hourly_series("a", SINE_PRICES))
    multi_asset_df = make_gold_df(
        spark, hourly_series("b", range(50)), hourly_series("a", SINE_PRICES)
    ).repartition(7)
    report = collect_sorted_tuples(next_hour.forecast(single_asset_df, "A"))
    assert collect_sorted_tuples(next_hour.forecast(multi_asset_df, "A")) == report
    assert (
        collect_sorted_tuples(
            next_hour.forecast(single_asset_df, "A", ForestSettings(seed=1))
        )
        != report
    )
    assert (
        collect_sorted_tuples(
            next_hour.forecast(single_asset_df, "A", exact_shift=True)
        )
        != report
    )


@pytest.mark.parametrize("scale", [1e-9, 1e7])
def test_forest_predicts_held_out_hours_at_any_price_scale(spark, scale):
    scored_df = evaluation.holdout(
        make_features_df(spark, [price * scale for price in SINE_PRICES])
    )
    errors = {
        row["split"]: row
        for row in collect_dicts(evaluation.errors_by_split(scored_df))
    }
    assert (
        errors["test"]["mae"]
        <= errors["test"]["rmse"]
        < 0.35 * pstdev(SINE_PRICES) * scale
    )


def test_task_local_forest_agrees_with_mllib(spark):
    features_df = make_features_df(spark, SINE_PRICES)
    mllib_pdf = (
        fit_forest(features_df).transform(features_df).drop("features").toPandas()
    )
    inputs = mllib_pdf[list(LAGS)].to_numpy()
    local_predictions = forest_predictions(
        inputs,
        mllib_pdf["avg_price"].to_numpy(),
        inputs,
        trees=150,
        depth=5,
        bins=32,
        seed=1,
    )
    assert np.sqrt(
        np.mean((local_predictions - mllib_pdf["prediction"]) ** 2)
    ) < 0.05 * pstdev(SINE_PRICES)

    # Both forests must predict within the observed price range even without clamping.
    low, mean, high = mllib_pdf["avg_price"].agg(["min", "mean", "max"])
    for unclamped in (
        local_predictions,
        mean + mllib_pdf["scaled_prediction"] * (high - low),
    ):
        assert low < unclamped.min() and unclamped.max() < high
        assert np.corrcoef(unclamped, mllib_pdf["avg_price"])[0, 1] > 0.95


def test_walk_forward_distributes_days_across_tasks_and_uses_expanding_window(spark):
    features_df = make_features_df(spark, SINE_PRICES * 3)
    scored_df = per_asset.walk_forward(features_df, ForestSettings(trees=5)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = collect_sorted_tuples(scored_df)
    samples = np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(features_df, "date_hour_ref", LABEL, *LAGS)
        ]
    )
    assert len({row[-1] for row in rows}) > 2
    assert [row[2] for row in rows] == [
        train_size for train_size in range(45, len(samples), 24) for _ in range(24)
    ]
    expected_last_day = forest_predictions(
        samples[:-24, 1:],
        samples[:-24, 0],
        samples[-24:, 1:],
        trees=5,
        depth=5,
        bins=32,
        seed=7,
    )
    assert [row[-2] for row in rows[-24:]] == pytest.approx(expected_last_day)


@pytest.mark.parametrize("backtest", [evaluation.holdout, per_asset.walk_forward])
def test_backtest_has_no_lookahead_bias(spark, backtest):
    def get_early_predictions(prices):
        return collect_sorted_tuples(
            backtest(make_features_df(spark, prices)), "date_hour_ref", "prediction"
        )[:-9]

    assert get_early_predictions(SINE_PRICES) == get_early_predictions(
        SINE_PRICES[:-10] + [1e6] * 10
    )


def test_linear_model_extrapolates_trend_and_handles_constant_price(spark):
    assert collect_sorted_tuples(
        per_asset.forecast_per_asset_linear(make_features_df(spark, range(30))),
        "prediction",
    ) == [(pytest.approx(30),)]
    constant_forecast_df = per_asset.forecast_per_asset_linear(
        make_features_df(spark, [0.1] * 30)
    )
    assert collect_sorted_tuples(constant_forecast_df, "weight_1", "prediction") == [
        (0.0, pytest.approx(0.1))
    ]


def test_tuning_saves_best_model(spark, tmp_path):
    features_df = make_features_df(spark, SINE_PRICES)
    path = str(tmp_path / "model")
    scores = collect_dicts(
        evaluation.tune_forest(features_df, path, trees=(5, 20), depths=(1, 4))
    )
    (best,) = [score for score in scores if score["is_best"]]
    model = PipelineModel.load(path)
    assert (model.stages[1].getNumTrees, model.stages[1].getMaxDepth()) == (
        best["trees"],
        best["depth"],
    )
    validation_rows = collect_sorted_tuples(
        predict(model, features_df), "date_hour_ref", "avg_price", "prediction"
    )[best["train_rows"] :]
    assert best["validation_rmse"] == pytest.approx(
        fmean((actual - prediction) ** 2 for _, actual, prediction in validation_rows)
        ** 0.5
    )


def test_day_ahead_forecast_applies_model_recursively(spark):
    steps_df = next_hour.forecast_hours(
        make_gold_df(spark, hourly_series("a", SINE_PRICES)), "A"
    )
    expected_df = predict(
        fit_forest(make_features_df(spark, SINE_PRICES)), steps_df.drop("prediction")
    )
    assert collect_sorted_tuples(steps_df) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(steps_df, "step", "date_hour_ref") == [
        (hour + 1, f"2024-01-07 {hour:02}") for hour in range(24)
    ]


def test_next_hour_query(spark, any_dir, history):
    (report,), latest_row = (
        collect_dicts(forecasts.forecast_next_hour(spark, any_dir)),
        history[LEAD_NAME][-1],
    )
    assert (report["name"], report["ultima_referencia_s3"]) == (
        LEAD_NAME,
        latest_row["date_hour_ref"],
    )
    assert float(report["preco_atual"]) == pytest.approx(
        latest_row["avg_price"], abs=0.0051
    )
    assert_in_range(
        float(report["previsao_proxima_hora"]), history[LEAD_NAME], slack=0.0051
    )


def test_raw_to_forecast_query(spark, any_dir):
    (first,), (second,) = (
        collect_dicts(forecasts.raw_to_forecast(spark, any_dir)) for _ in range(2)
    )
    (counts,) = sql_rows(layers.LAYER_ROW_COUNTS_SQL, any_dir)
    assert first == second and first["name"] == LEAD_NAME
    assert all(
        first[layer] == counts[layer]
        for layer in ("bronze_rows", "silver_rows", "gold_rows")
    )


def test_day_ahead_query(spark, any_dir, history):
    latest_row = history[LEAD_NAME][-1]
    lags = [latest_row["avg_price"], latest_row["lag_1"], latest_row["lag_2"]]
    steps = collect_sorted_tuples(forecasts.forecast_24_hours(spark, any_dir))
    assert len(steps) == 24
    for _, _, *inputs, prediction in steps:
        assert inputs == pytest.approx(lags)
        assert_in_range(prediction, history[LEAD_NAME])
        lags = [prediction, *lags[:2]]


def test_all_assets_query(spark, any_dir, history):
    reports = collect_dicts(forecasts.forecast_all_assets(spark, any_dir))
    assert {row["name"]: row["train_rows"] for row in reports} == {
        name: len(rows) for name, rows in history.items()
    }
    for report in reports:
        assert report["preco_atual"] == pytest.approx(
            history[report["name"]][-1]["avg_price"]
        )
        assert_in_range(report["previsao_proxima_hora"], history[report["name"]])


def test_linear_query_matches_least_squares_rmse(spark, any_dir, history):
    models = collect_dicts(forecasts.forecast_linear(spark, any_dir))
    assert {model["name"] for model in models} == {
        name for name, rows in history.items() if len(rows) >= 24
    }
    for model in models:
        lags = np.array([[row[lag] for lag in LAGS] for row in history[model["name"]]])
        means = np.array([row["avg_price"] for row in history[model["name"]]])
        scale = np.abs(means).max()
        design_matrix = np.column_stack([np.full(len(means), scale), lags])
        optimal_rmse = np.sqrt(
            np.mean(
                (design_matrix @ np.linalg.lstsq(design_matrix, means)[0] - means) ** 2
            )
        )
        weights = [model[f"weight_{i}"] for i in (1, 2, 3)]
        model_rmse = np.sqrt(
            np.mean((model["intercept"] + lags @ weights - means) ** 2)
        )
        assert [model["rmse"], model_rmse] == pytest.approx(
            [optimal_rmse, optimal_rmse], rel=1e-6, abs=1e-10 * scale
        )
        assert model["prediction"] == pytest.approx(
            model["intercept"] + np.dot(weights, [means[-1], *lags[-1, :2]])
        )


def test_holdout_query(spark, any_dir, history):
    scored = collect_sorted_tuples(forecasts.forecast_holdout(spark, any_dir))
    feature_rows = history[LEAD_NAME]
    train_rows = feature_rows[: len(feature_rows) * 4 // 5]
    assert [row[1] for row in scored] == ["train"] * len(train_rows) + ["test"] * (
        len(feature_rows) - len(train_rows)
    )
    for _, _, actual, prediction, error in scored:
        assert_in_range(prediction, train_rows)
        assert error == prediction - actual
    assert fmean(row[4] ** 2 for row in scored[: len(train_rows)]) ** 0.5 <= pstdev(
        row["avg_price"] for row in train_rows
    )

    errors = {
        split: [row[4] for row in scored if row[1] == split]
        for split in ("train", "test")
    }
    expected = [
        (split, len(e), fmean(map(abs, e)), fmean(x * x for x in e) ** 0.5)
        for split, e in errors.items()
    ]
    assert_rows(forecasts.forecast_holdout_errors(spark, any_dir), expected)


def test_tuning_query(spark, data_dir):
    scores = collect_dicts(forecasts.forecast_tuning(spark, data_dir))
    assert sorted((row["trees"], row["depth"]) for row in scores) == [
        (t, d) for t in (50, 150) for d in (3, 5, 8)
    ]
    assert [row for row in scores if row["is_best"]] == [
        min(scores, key=lambda row: row["validation_rmse"])
    ]


def test_stream_forecast_query(spark, any_dir, history):
    inputs_sql = f"""
        SELECT date_hour_ref, avg_price, lag(avg_price) OVER (ORDER BY date_hour_ref) AS previous
        FROM ({live.STREAM_HOURLY_MEAN_SQL}) WHERE name = '{LEAD_NAME}' QUALIFY avg_price + previous IS NOT NULL
    """
    result_df = live.stream_forecast(spark, any_dir)
    assert_rows(result_df.drop("prediction"), run_duckdb(inputs_sql, any_dir)[1])
    for (prediction,) in collect_sorted_tuples(result_df, "prediction"):
        assert_in_range(prediction, history[LEAD_NAME])


@pytest.mark.parametrize("any_dir", ["data_dir"], indirect=True)
class TestAccuracyOnRealisticPrices:
    def test_most_forecasts_track_last_price_better_than_historical_mean(
        self, spark, any_dir, history
    ):
        is_closer = [
            abs(row["previsao_proxima_hora"] - row["preco_atual"])
            <= abs(
                fmean(history_row["avg_price"] for history_row in history[row["name"]])
                - row["preco_atual"]
            )
            for row in collect_dicts(
                forecasts.forecast_all_assets(spark, any_dir).where("train_rows >= 24")
            )
        ]
        assert fmean(is_closer) >= 2 / 3

    def test_walk_forward_beats_expanding_mean_baseline(self, spark, any_dir, history):
        model_errors, baseline_errors = [], []
        for row in collect_dicts(forecasts.forecast_walk_forward(spark, any_dir)):
            train_rows = [
                history_row
                for history_row in history[LEAD_NAME]
                if history_row["date_hour_ref"] < row["date_hour_ref"][:10]
            ]
            assert row["train_rows"] == len(train_rows) >= 24
            assert_in_range(row["prediction"], train_rows)
            model_errors.append(abs(row["prediction"] - row["avg_price"]))
            baseline_errors.append(
                abs(
                    fmean(train_row["avg_price"] for train_row in train_rows)
                    - row["avg_price"]
                )
            )
        assert median(model_errors) <= median(baseline_errors)

    def test_pooled_model_is_comparable_to_last_price_baseline(
        self, spark, any_dir, history
    ):
        scored = collect_dicts(forecasts.forecast_pooled(spark, any_dir))
        latest_hour = max(rows[-1]["date_hour_ref"] for rows in history.values())
        start_hour = f"{datetime.strptime(latest_hour, '%Y-%m-%d %H') - timedelta(hours=23):%Y-%m-%d %H}"
        assert {(row["name"], row["date_hour_ref"]) for row in scored} == {
            (name, row["date_hour_ref"])
            for name, rows in history.items()
            for row in rows
            if row["date_hour_ref"] >= start_hour
            and min(row[column] for column in ("avg_price", *LAGS)) > 0
        }
        model_error = median(
            abs(row["prediction"] / row["avg_price"] - 1) for row in scored
        )
        baseline_error = median(
            abs(row["lag_1"] / row["avg_price"] - 1) for row in scored
        )
        assert model_error <= 1.25 * baseline_error
