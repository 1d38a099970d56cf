"""Readers for the landed formats: Parquet tables, JSON lines, delimited text,
LIBSVM, catalog and JDBC tables, and broker records."""
