"""Next-hour price models: feature engineering, training, forecasting and evaluation."""
