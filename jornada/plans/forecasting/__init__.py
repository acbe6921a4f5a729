"""Training, comparing, publishing and scoring unemployment forecasts."""
