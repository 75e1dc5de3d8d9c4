"""Jobs that train one model per asset, or per asset and day.

Spark aggregates ticks by hour and distributes the fits across the cluster. Each fit holds one row per hour of a
single asset's history, so its size depends on the time span and not on the number of ticks.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.forecast.features import LABEL, LAGS
from tickloom.forecast.forest import DEFAULT_FOREST, ForestSettings
from tickloom.forecast.report import with_trend
from tickloom.forecast.small_models import forest_predictions, least_squares
from tickloom.schemas import DOUBLE, LONG, STRING, build_schema
from tickloom.session import get_shuffle_partitions

# Takes a group's hour labels, lags and means (in time order), then any grouping keys after name. Returns result rows.
FitFunction = Callable[..., list[tuple]]

# Caps the number of backtest buckets, because each asset's history is replicated once per bucket.
_MAX_FIT_PARTITIONS = 128


def forecast_per_asset_forest(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit one forest per asset and return its standard next-hour forecast. Prices are not rounded."""
    params = asdict(settings)

    def fit_predict(
        hours: np.ndarray, lags: np.ndarray, means: np.ndarray
    ) -> list[tuple]:
        current, previous = means[-1], lags[-1, 0]
        (prediction,) = forest_predictions(
            lags, means, np.array([[current, previous, previous]]), **params
        )
        return [(hours[-1], len(hours), current, prediction)]

    schema = build_schema(
        ultima_referencia_s3=STRING,
        train_rows=LONG,
        preco_atual=DOUBLE,
        previsao_proxima_hora=DOUBLE,
    )
    return with_trend(_fit_per_group(features, ["name"], fit_predict, schema))


def forecast_per_asset_linear(features: DataFrame, min_rows: int = 24) -> DataFrame:
    """Fit a least-squares model and forecast the next hour for each asset with at least ``min_rows`` feature rows.

    Unlike a random forest, a linear model can extrapolate beyond the observed price range.
    """

    def fit_predict(
        hours: np.ndarray, lags: np.ndarray, means: np.ndarray
    ) -> list[tuple]:
        if len(hours) < min_rows:
            return []
        intercept, weights = least_squares(lags, means)
        rmse = np.sqrt(np.mean((intercept + lags @ weights - means) ** 2))
        prediction = intercept + weights @ [means[-1], *lags[-1, :-1]]
        return [(len(hours), hours[-1], intercept, *weights, rmse, prediction)]

    cols = dict.fromkeys(
        ["intercept", "weight_1", "weight_2", "weight_3", "rmse", "prediction"], DOUBLE
    )
    return _fit_per_group(
        features,
        ["name"],
        fit_predict,
        build_schema(train_rows=LONG, date_hour_ref=STRING, **cols),
    )


def walk_forward(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST, min_rows: int = 24
) -> DataFrame:
    """Run a walk-forward backtest, predicting each day's hours with a forest fitted only on the asset's earlier days.

    A day needs ``min_rows`` prior rows. Days are assigned round-robin to a fixed number of buckets (``lane``) that run
    in parallel. Each bucket gets one copy of the asset's history, so shuffle size grows only linearly with history.
    """
    params = asdict(settings)
    n_buckets = min(get_shuffle_partitions(features.sparkSession), _MAX_FIT_PARTITIONS)

    def backtest_bucket(
        hours: np.ndarray, lags: np.ndarray, means: np.ndarray, bucket: int
    ) -> list[tuple]:
        day_starts = np.unique(
            [hour.partition(" ")[0] for hour in hours], return_index=True
        )[1].tolist()
        rows = []
        for start, end in list(pairwise([*day_starts, len(hours)]))[bucket::n_buckets]:
            if start >= min_rows:
                predictions = forest_predictions(
                    lags[:start], means[:start], lags[start:end], **params
                )
                rows += [
                    (hours[i], start, means[i], lags[i, 0], pred)
                    for i, pred in enumerate(predictions, start)
                ]
        return rows

    replicated_df = features.withColumn(
        "lane", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    schema = build_schema(
        date_hour_ref=STRING,
        train_rows=LONG,
        avg_price=DOUBLE,
        lag_1=DOUBLE,
        prediction=DOUBLE,
    )
    return _fit_per_group(replicated_df, ["name", "lane"], backtest_bucket, schema)


def _fit_per_group(
    df: DataFrame, keys: Sequence[str], fit_fn: FitFunction, result_schema: StructType
) -> DataFrame:
    """Apply ``fit_fn`` to each group and return its result rows, with the asset name as the first column.

    The data is explicitly repartitioned to a fixed partition count. Otherwise Spark would coalesce the small shuffle
    partitions and run all the fits in a single task.
    """
    schema = build_schema(build_schema(name=STRING), result_schema)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("date_hour_ref")
        lags = np.column_stack([group[lag].to_numpy() for lag in LAGS])
        name, *other_keys = (group[key][0].as_py() for key in keys)
        results = fit_fn(
            group["date_hour_ref"].to_numpy(),
            lags,
            group[LABEL].to_numpy(),
            *other_keys
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, (name, *row))) for row in results],
            arrow_schema,
        )

    projected_df = df.select(
        xxhash64(*keys).alias("group"), *keys, "date_hour_ref", LABEL, *LAGS
    )
    partitioned_df = projected_df.repartition(
        get_shuffle_partitions(df.sparkSession), "group"
    )
    return partitioned_df.groupBy("group", *keys).applyInArrow(fit_group, schema)
