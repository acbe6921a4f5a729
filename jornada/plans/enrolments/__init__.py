"""Training enrolments by occupation."""
