"""Extract monthly rates from bulletin text."""
