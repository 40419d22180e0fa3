"""mothcast: weather-driven codling-moth risk analytics on Spark.

The package turns landed weather-station and forecast responses into daily
tables, derives degree-days, generations and climate windows per station,
aligns them with hand-keyed trap counts, trains a rebalanced random forest
and scores every municipality, estimating unmonitored ones from their
closest-climate monitored neighbours.

Layout:

* ``functions``  - Column expressions (degree-days, generations, rounding, dates, distances).
* ``sources``    - table readers, payload parsers and table sinks.
* ``operators``  - DataFrame-to-DataFrame building blocks (series windows, as-of join,
  nearest neighbours, sampling, reports, table maintenance).
* ``plans``      - end-to-end jobs (training set, serving features, training, scoring)
  and the named queries over a folder of tables.
* ``streaming``  - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
