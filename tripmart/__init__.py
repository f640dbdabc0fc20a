"""Taxi-trip analytics on Spark.

``tripmart.jobs`` holds one runnable job per question over a folder of raw
feeds and lookups; the modules below it hold the building blocks:

* ``functions.columns``  column expressions (keys, durations, casts, periods);
* ``operators``          relational helpers and data-quality checks;
* ``sources``            feeds, files, stored tables and database export;
* ``plans``              warehouse, stored builds, interval pipeline, reports,
                         validation, sketches, graph and models;
* ``streaming``          continuous ingestion and trip tables.
"""
