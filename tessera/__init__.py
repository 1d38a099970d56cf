"""tessera: analytics jobs for a movie-ratings service and its neighbours, built on Spark.

The package is a set of plain functions over DataFrames:

* ``sources`` and ``sinks`` read and write the landed formats (JSON lines, delimited
  text, LIBSVM, catalog and JDBC tables, broker records, wide-column cell files).
* ``functions`` holds column expressions (field splitting, strict number parsing,
  tokenising, row keys, UTC calendar arithmetic).
* ``operators`` holds reusable DataFrame operators (grouped totals, top-k, splits,
  metrics, sketches, feature preparation, model fitting, cell reshaping).
* ``plans`` holds the named reports and jobs; each takes a Spark session and the
  folder holding the input tables.
* ``streaming`` holds the Structured Streaming jobs over the broker feed.

Everything runs inside Spark: column expressions stay in the JVM, and only
model-sized values (centres, label lists, a handful of scalars) reach the driver.
"""

__version__ = "0.1.0"
