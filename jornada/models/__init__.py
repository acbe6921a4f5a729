"""Models for forecasting many monthly time series at once."""
