"""Data quality checks for series, enrolments and forecasts."""
