"""Named reports and jobs. Each takes a Spark session and the folder holding the
input tables (``<name>.parquet``) and returns a DataFrame."""
