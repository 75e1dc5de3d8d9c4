"""The default asset for forecasts and the default quote asset for pricing other assets."""

LEAD_ID = "zorvanith"
LEAD_NAME = "Zorvanith"
