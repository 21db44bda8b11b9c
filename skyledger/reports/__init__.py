"""Read-only reports on data quality, delivery and weather conditions."""
