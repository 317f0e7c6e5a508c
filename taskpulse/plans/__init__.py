"""Ready-to-run jobs: each takes ``(spark, location)`` and returns a DataFrame."""
