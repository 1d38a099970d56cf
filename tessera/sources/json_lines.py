"""JSON objects landed one per line, read with a declared schema.

No inference pass is made: the schema is given, missing keys and JSON nulls become
null, extra keys are ignored, and a line that is not a complete JSON object becomes
one row with every column null (the reader's permissive mode). Empty or blank lines
give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Schema of the landed book records.
BOOK_SCHEMA = "id BIGINT, name STRING, classify STRING, price DECIMAL(10,0), date DATE, lib_id BIGINT"

_BLANK_LINE = r"^[ \t\r\n]*$"


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def parse_json_column(line: Column, schema: StructType | str, date_format: str = "yyyy-MM-dd") -> Column:
    """Struct column parsed from the JSON text ``line`` under ``schema``."""
    return F.from_json(line, _schema(schema), {"mode": "PERMISSIVE", "dateFormat": date_format})


def parse_json_lines(lines: DataFrame, schema: StructType | str, column: str = "line",
                     date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Typed rows from a DataFrame of JSON text lines, one row per non-blank line."""
    st = _schema(schema)
    parsed = parse_json_column(F.col(column), st, date_format).alias("record")
    return (
        lines.where(F.col(column).isNotNull() & ~F.col(column).rlike(_BLANK_LINE))
        .select(parsed)
        .select(*[F.col(f"record.{f.name}").alias(f.name) for f in st.fields])
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str, mode: str = "PERMISSIVE",
              date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read JSON-lines files at ``path`` with a declared schema (no inference scan)."""
    return spark.read.schema(_schema(schema)).option("mode", mode).option("dateFormat", date_format).json(path)
