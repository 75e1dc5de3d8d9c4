"""Forecast evaluation and hyperparameter tuning."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, try_divide, when

from tickloom.forecast.features import HOUR_KEY, LABEL, split_chronologically
from tickloom.forecast.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    predict,
    training_set,
)
from tickloom.sources.tables import create_local_dataframe

# Means of equal prices can differ by floating-point error. Relative differences below this count as no price change.
_ROUNDING_TOLERANCE = 1e-12


def naive_baseline_errors(features: DataFrame) -> DataFrame:
    """Compute per-asset error metrics for the naive baseline, which predicts the previous hour's mean price."""
    actual = col(LABEL)
    previous = col("lag_1")
    error = col("error")
    has_changed = F.abs(actual - previous) > _ROUNDING_TOLERANCE * F.abs(previous)
    return (
        features.withColumn(
            "error", when(has_changed, actual - previous).otherwise(0.0)
        )
        .groupBy("name")
        .agg(
            count("*").alias("hour_count"),
            avg(F.abs(error)).alias("mae"),
            _rmse(error).alias("rmse"),
            avg(F.abs(try_divide(error, actual)) * 100).alias("mape"),
            count_if(error > 0).alias("up_hours"),
        )
    )


def holdout(
    features: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    train_percent: int = 80,
) -> DataFrame:
    """Train a forest on one asset's earliest hours and return ``prediction`` and ``error`` for both splits."""
    split_df = split_chronologically(features, train_percent)
    predictions = predict(
        fit_forest(split_df.filter(col("split") == "train"), settings), split_df
    )
    return predictions.select(
        *HOUR_KEY, "split", LABEL, "prediction", _prediction_error().alias("error")
    )


def errors_by_split(predictions: DataFrame) -> DataFrame:
    """Compute the MAE and RMSE for each split returned by :func:`holdout`."""
    error = col("error")
    return predictions.groupBy("split").agg(
        count("*").alias("hour_count"),
        avg(F.abs(error)).alias("mae"),
        _rmse(error).alias("rmse"),
    )


def tune_forest(
    features: DataFrame,
    model_path: str,
    trees: Sequence[int] = (50, 150),
    depths: Sequence[int] = (3, 5, 8),
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run a grid search, validating on one asset's latest 20% of hours, and save the best model with its settings.

    Ties are broken by fewer trees, then by lower depth. The fits are submitted to Spark concurrently.
    """
    spark = features.sparkSession
    split_df = split_chronologically(features)
    schema = (
        "trees int, depth int, train_rows long, validation_rows long, "
        "train_rmse double, validation_rmse double, is_best boolean"
    )
    is_train = col("split") == "train"
    param_grid = list(product(trees, depths))
    with training_set(
        split_df.filter(is_train)
    ) as train_set, ThreadPoolExecutor() as pool:
        if not train_set:
            return create_local_dataframe(spark, [], schema)
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(train_set.fit),
                replace(settings, trees=n_trees, depth=depth),
            )
            for n_trees, depth in param_grid
        ]
        models = {
            params: future.result() for params, future in zip(param_grid, futures)
        }

    prediction_dfs = [
        predict(model, split_df).withColumns(
            {"trees": lit(n_trees), "depth": lit(depth)}
        )
        for (n_trees, depth), model in models.items()
    ]
    scores = (
        reduce(lambda a, b: a.unionByName(b), prediction_dfs)
        .groupBy("trees", "depth")
        .agg(
            count_if(is_train),
            count_if(~is_train),
            _rmse(when(is_train, _prediction_error())),
            _rmse(when(~is_train, _prediction_error())).alias("validation_rmse"),
        )
        .collect()
    )
    best = min(
        scores, key=lambda score: (score.validation_rmse, score.trees, score.depth)
    )
    models[best.trees, best.depth].write().overwrite().save(model_path)
    return create_local_dataframe(
        spark, [(*score, score is best) for score in scores], schema
    )


def _prediction_error() -> Column:
    return col("prediction") - col(LABEL)


def _rmse(error: Column) -> Column:
    return sqrt(avg(error * error))
