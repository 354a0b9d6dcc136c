"""Sales star-schema loads, quality checks and reports on Spark."""
