"""Writers for JSON lines, CSV, text lines, Parquet tables and sorted cell files."""
