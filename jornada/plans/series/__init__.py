"""Cleaning, feature engineering and statistics for the monthly rates."""
