"""spotwatt: hourly electricity costing and spot-versus-fixed reporting on Apache Spark.

The library turns landed meter documents, spot-price feeds, price files and cost
uploads into an hourly cost table, and builds daily, monthly and yearly reports,
usage profiles and contract comparisons over many meters and years.

Layout:

* ``functions`` - column expressions: wall-clock/instant conversion, number parsing.
* ``sources``   - readers with declared schemas for every landed table and file format.
* ``operators`` - DataFrame -> DataFrame building blocks (readings, prices, costs,
  reports, profiles, uploads, customers).
* ``sinks``     - writers for Parquet tables, CSV exports, lake tables and JDBC.
* ``plans``     - end-to-end jobs that take ``(spark, tables_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming jobs for documents and cost uploads.
"""

__version__ = "0.1.0"
