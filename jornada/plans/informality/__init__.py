"""Informal employment by city and sex, from the published workbooks."""
