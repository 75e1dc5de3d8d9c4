"""Lag features over hourly mean prices, for training and inference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, row_number, when

from tickloom.operators.selection import get_first_per_key

LAGS = ("lag_1", "lag_2", "lag_3")
LABEL = "avg_price"
HOUR_KEY = ("name", "date_hour_ref")


def with_lags(hourly_means: DataFrame, n_lags: int = len(LAGS)) -> DataFrame:
    """Add ``lag_1`` to ``lag_n``, the means of each asset's preceding hours. Hours without ticks are skipped."""
    window = Window.partitionBy("name").orderBy(asc_nulls_first("date_hour_ref"))
    return hourly_means.withColumns(
        {f"lag_{lag}": F.lag(LABEL, lag).over(window) for lag in range(1, n_lags + 1)}
    )


def build_features(hourly_means: DataFrame, n_lags: int = len(LAGS)) -> DataFrame:
    """Add lag features to the hourly means and drop rows containing null or NaN."""
    return with_lags(hourly_means.select(*HOUR_KEY, LABEL), n_lags).dropna()


def next_hour_inputs(features: DataFrame) -> DataFrame:
    """Build the lag features for the hour after each asset's latest feature row.

    The standard forecast repeats ``lag_2`` as ``lag_3``. The true third lag is returned as ``lag_3_exact``.
    """
    return get_first_per_key(features, ["name"], [desc("date_hour_ref")]).select(
        "name",
        col("date_hour_ref").alias("ultima_referencia_s3"),
        col(LABEL).alias("preco_atual"),
        col(LABEL).alias("lag_1"),
        col("lag_1").alias("lag_2"),
        col("lag_1").alias("lag_3"),
        col("lag_2").alias("lag_3_exact"),
    )


def with_exact_shift(inputs: DataFrame) -> DataFrame:
    """Replace ``lag_3`` in the next-hour inputs with the true third lag."""
    return inputs.withColumn("lag_3", col("lag_3_exact"))


def split_chronologically(features: DataFrame, train_percent: int = 80) -> DataFrame:
    """Add ``split``: train for the earliest ``train_percent`` of each asset's rows (rounded down), otherwise test."""
    window = Window.partitionBy("name")
    is_train = (
        row_number().over(window.orderBy("date_hour_ref")) * 100
        <= count("*").over(window) * train_percent
    )
    return features.withColumn("split", when(is_train, "train").otherwise("test"))
