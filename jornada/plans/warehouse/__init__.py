"""Star schema definitions and load jobs."""
