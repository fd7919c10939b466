"""Models trained on the data lake and on monitoring data."""
