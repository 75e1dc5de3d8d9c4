"""Queries for forecasts, their input features and their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.forecast import evaluation, next_hour, per_asset, pooled
from tickloom.forecast.features import build_features, next_hour_inputs
from tickloom.forecast.forest import DEFAULT_FOREST, ForestSettings
from tickloom.operators.hourly import compute_hourly_means_from_silver
from tickloom.operators.layers import to_gold
from tickloom.operators.selection import filter_assets
from tickloom.plans.lake import Lake
from tickloom.plans.rebuild import rebuild_and_forecast
from tickloom.queries.hourly import HOURLY_MEAN_SQL
from tickloom.queries.lead_asset import LEAD_NAME
from tickloom.sources.archive import Archive

log = logging.getLogger(__name__)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the training rows for each asset: every hourly mean with its three lag features."""
    return build_features(
        compute_hourly_means_from_silver(Archive(spark, data_dir).silver())
    )


LAG_FEATURES_SQL = f"""
    SELECT * FROM (
        SELECT name, date_hour_ref, avg_price, lag(avg_price, 1) OVER asset AS lag_1,
               lag(avg_price, 2) OVER asset AS lag_2, lag(avg_price, 3) OVER asset AS lag_3
        FROM ({HOURLY_MEAN_SQL}) WINDOW asset AS (PARTITION BY name ORDER BY date_hour_ref NULLS FIRST)
    )
    WHERE COLUMNS(*) IS NOT NULL
"""


def next_step_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each asset's input features for the next-hour forecast."""
    return next_hour_inputs(lag_features(spark, data_dir))


NEXT_STEP_INPUTS_SQL = f"""
    SELECT name, date_hour_ref AS ultima_referencia_s3, avg_price AS preco_atual, avg_price AS lag_1, f.lag_1 AS lag_2,
           f.lag_1 AS lag_3, f.lag_2 AS lag_3_exact
    FROM ({LAG_FEATURES_SQL}) f QUALIFY date_hour_ref = max(date_hour_ref) OVER (PARTITION BY name)
"""


def baseline_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per-asset error metrics for a naive baseline that predicts the previous hourly mean."""
    return evaluation.naive_baseline_errors(lag_features(spark, data_dir))


BASELINE_FORECAST_ERROR_SQL = f"""
    SELECT name, count(*) AS hour_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
           avg(abs(miss / nullif(avg_price, 0)) * 100) AS mape, count(*) FILTER (miss > 0) AS up_hours
    FROM (
        SELECT *, if(abs(avg_price - lag_1) > 1e-12 * abs(lag_1), avg_price - lag_1, 0) AS miss
        FROM ({LAG_FEATURES_SQL})
    )
    GROUP BY name
"""


def forecast_next_hour(
    spark: SparkSession,
    data_dir: str,
    name: str = LEAD_NAME,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Forecasts the asset's mean price for the next hour, with its change and trend."""
    return next_hour.forecast(_build_gold(spark, data_dir), name, settings)


def raw_to_forecast(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Runs the full batch pipeline on the raw ``.json`` files. Returns the forecast and each layer's row count."""
    raw = Archive(spark, data_dir).raw_folder("*.json").restore()
    return rebuild_and_forecast(Lake.scratch(spark), name, raw.rows())


def forecast_24_hours(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Returns the asset's forecast for each of the next 24 hours."""
    return next_hour.forecast_hours(_build_gold(spark, data_dir), name)


def forecast_all_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts the next hour for all assets, using a separate random forest for each."""
    return per_asset.forecast_per_asset_forest(lag_features(spark, data_dir))


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns a linear model and its next-hour forecast for each asset with at least a day of history."""
    return per_asset.forecast_per_asset_linear(lag_features(spark, data_dir))


def forecast_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtests a single pooled random forest on the last 24 hours of all assets."""
    return pooled.pooled_backtest(lag_features(spark, data_dir))


def forecast_holdout(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Returns the asset's hourly predictions with the latest 20% held out from training. Logs each split's errors."""
    predictions = evaluation.holdout(
        next_hour.build_asset_features(_build_gold(spark, data_dir), name)
    )
    for metrics in evaluation.errors_by_split(predictions).collect():
        log.info(
            "%s, %s split: MAE %g, RMSE %g",
            name,
            metrics["split"],
            metrics.mae,
            metrics.rmse,
        )
    return predictions.drop("name")


def forecast_holdout_errors(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Returns the MAE and RMSE for each split of :func:`forecast_holdout`."""
    return evaluation.errors_by_split(
        evaluation.holdout(
            next_hour.build_asset_features(_build_gold(spark, data_dir), name)
        )
    )


def forecast_walk_forward(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Returns the asset's hourly predictions from a walk-forward backtest that refits the random forest daily."""
    return per_asset.walk_forward(
        filter_assets(lag_features(spark, data_dir), "name", [name])
    ).drop("name")


def forecast_tuning(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Returns validation errors on the asset's latest hours by tree count and depth. Saves the best model."""
    features = next_hour.build_asset_features(_build_gold(spark, data_dir), name)
    return evaluation.tune_forest(features, Lake.scratch(spark).model_path)


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_gold(Archive(spark, data_dir).silver())
