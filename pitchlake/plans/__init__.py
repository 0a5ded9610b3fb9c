"""Ready-to-run jobs: each takes a SparkSession and a folder of Parquet tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame."""
