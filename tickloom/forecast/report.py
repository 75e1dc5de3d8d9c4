"""Forecast report formatting.

The column names are Portuguese:

- ``ultima_referencia_s3``: the last observed hour
- ``preco_atual``: its mean price
- ``previsao_proxima_hora``: the forecast for the next hour
- ``variacao_percentual``: the percentage change
- ``tendencia``: the trend
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.prices import round_to_cents, percent_change, trend


def with_trend(forecasts: DataFrame) -> DataFrame:
    """Add the forecast percentage change, rounded to four decimals, and the trend derived from the rounded value."""
    change = F.round(percent_change("preco_atual", "previsao_proxima_hora"), 4)
    return forecasts.withColumns(
        {"variacao_percentual": change, "tendencia": trend(change)}
    )


def forecast_report(predictions: DataFrame) -> DataFrame:
    """Build the report from next-hour predictions. Prices are rounded to cents after the change is computed."""
    forecasts = predictions.select(
        "name",
        "ultima_referencia_s3",
        "preco_atual",
        col("prediction").alias("previsao_proxima_hora"),
    )
    return with_trend(forecasts).withColumns(
        {
            name: round_to_cents(name)
            for name in ("preco_atual", "previsao_proxima_hora")
        }
    )
