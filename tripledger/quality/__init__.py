"""Data quality checks that assess the reliability of raw data and the metrics derived from it."""
