"""A single pooled model trained across all assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tickloom.forecast.features import HOUR_KEY, LABEL, LAGS
from tickloom.forecast.forest import DEFAULT_FOREST, ForestSettings, fit_forest, predict
from tickloom.functions.times import hour_label, label_to_epoch_hour
from tickloom.sources.scratch import materialize

# A price that more than halves or doubles within hours is treated as a bad quote and excluded from training.
_PLAUSIBLE_RATIOS = (0.5, 2.0)


def pooled_backtest(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST, test_hours: int = 24
) -> DataFrame:
    """Predict the final ``test_hours`` for every asset with one forest fitted on all assets' earlier hours.

    The features and label are ratios to ``lag_1``, so the model applies to any price level and to unseen assets.
    """
    ratios = {
        f"{name}_ratio": col(name) / col("lag_1") for name in (LABEL, "lag_2", "lag_3")
    }
    label_col, *feature_cols = ratios
    df = materialize(features.filter(least(LABEL, *LAGS) > 0).withColumns(ratios))

    (first_test_hour,) = df.agg(
        hour_label(label_to_epoch_hour(F.max("date_hour_ref")) - (test_hours - 1))
    ).first()
    is_test = col("date_hour_ref") >= lit(first_test_hour)
    min_ratio, max_ratio = _PLAUSIBLE_RATIOS
    train_df = df.filter(
        ~is_test & (least(*ratios) >= min_ratio) & (greatest(*ratios) <= max_ratio)
    )

    predictions = predict(
        fit_forest(train_df, settings, feature_cols, label_col), df.filter(is_test)
    )
    return predictions.select(
        *HOUR_KEY,
        LABEL,
        "lag_1",
        (col("prediction") * col("lag_1")).alias("prediction"),
    )
