"""The lending jobs: each takes a SparkSession and the folder of raw feeds and returns a DataFrame."""
