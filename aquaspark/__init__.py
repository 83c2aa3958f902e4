"""aquaspark: inventory, extraction and harmonization of water-quality observations on Spark.

Every operator is a plain function from DataFrames to a DataFrame, with column names and
parameters as arguments, so a job is a chain of lazy plans that Catalyst optimizes as a whole.

* ``aquaspark.functions``  column expressions (text parsing, dates, ids, spherical geometry)
* ``aquaspark.operators``  table operators (harmonize, units, duplicates, spatial, batching, ...)
* ``aquaspark.sources``    readers and writers (raw exports, configuration tables, CSV logs)
* ``aquaspark.plans``      requests, the three phases and ready-made jobs over a table folder
* ``aquaspark.streaming``  Structured Streaming versions of ingest, upsert and harmonize
"""

__version__ = "0.1.0"
