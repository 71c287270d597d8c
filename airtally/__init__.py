"""Load, check and report annual air-pollutant returns with PySpark."""
