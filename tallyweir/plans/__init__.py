"""Named reports. Each takes a SparkSession and a data directory and composes operators into a single result."""
