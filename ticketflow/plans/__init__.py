"""Jobs: each takes a SparkSession and the folder holding the input tables and returns a DataFrame."""
