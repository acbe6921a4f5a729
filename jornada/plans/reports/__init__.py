"""Tables and documents for dashboards."""
