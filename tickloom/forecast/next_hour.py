"""Forecasts for one asset from gold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.forecast.features import (
    LAGS,
    build_features,
    next_hour_inputs,
    with_exact_shift,
)
from tickloom.forecast.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    predict,
    training_set,
)
from tickloom.forecast.report import forecast_report
from tickloom.functions.times import hour_label, label_to_epoch_hour
from tickloom.operators.hourly import compute_hourly_means_from_gold
from tickloom.operators.selection import filter_assets
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe


def build_asset_features(gold: DataFrame, name: str) -> DataFrame:
    """One asset's feature rows, stored so that fitting and scoring do not each scan gold again."""
    return materialize(
        build_features(
            compute_hourly_means_from_gold(filter_assets(gold, "name", [name]))
        )
    )


def forecast(
    gold: DataFrame,
    name: str,
    settings: ForestSettings = DEFAULT_FOREST,
    exact_shift: bool = False,
) -> DataFrame:
    """The report on the asset's next hour, from a forest fitted on all its hours. Too little history gives no row.

    The current price is the newest hourly mean, even if that hour is not over.
    """
    features = build_asset_features(gold, name)
    inputs = next_hour_inputs(features)
    return forecast_report(
        predict(
            fit_forest(features, settings),
            with_exact_shift(inputs) if exact_shift else inputs,
        )
    )


def fit_and_save_model(
    gold: DataFrame, name: str, path: str, settings: ForestSettings = DEFAULT_FOREST
) -> bool:
    """Fits the asset's forest and stores it at ``path``. Returns whether there was enough history to do so."""
    model = fit_forest(build_asset_features(gold, name), settings)
    if model:
        model.write().overwrite().save(path)
    return model is not None


def forecast_hours(
    gold: DataFrame,
    name: str,
    hours: int = 24,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """A forecast for each of the next ``hours``, every prediction serving as the newest lag of the following one.

    The steps depend on each other and have one input each, so they are put to the fitted model directly.
    """
    features = build_asset_features(gold, name)
    steps = []
    with training_set(features) as training:
        if training:
            model = training.fit(settings)
            hour, *lags = (
                with_exact_shift(next_hour_inputs(features))
                .select("ultima_referencia_s3", *LAGS)
                .first()
            )
            for step in range(1, hours + 1):
                prediction = training.predict_one(model, lags)
                steps.append((step, hour, *lags, prediction))
                lags = [prediction, *lags[:-1]]
    schema = "step int, date_hour_ref string, lag_1 double, lag_2 double, lag_3 double, prediction double"
    ahead = hour_label(label_to_epoch_hour("date_hour_ref") + col("step"))
    return create_local_dataframe(gold.sparkSession, steps, schema).withColumn(
        "date_hour_ref", ahead
    )
