"""Incomes, rates and profiles from the labour survey's person records."""
