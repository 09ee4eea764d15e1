"""marketlens: shopping-behaviour analytics, text and stream jobs on Spark.

The package is a set of functions that take and return Spark DataFrames:

* ``functions``  column expressions (behaviour codes, day keys, word splits, JSON parsing)
* ``operators``  reusable DataFrame operators (profiles, joins, as-of counts, mining, statistics,
  text features, models)
* ``sources``    table readers and writers (Parquet, CSV, catalog tables, Kafka, file streams)
* ``streaming``  Structured Streaming jobs (per-batch and running counts, lookups, archives)
* ``plans``      end-to-end jobs over a folder of tables, one function per job
* ``session``    cluster settings the jobs are planned for; ``workspace`` where jobs write; ``cli`` a
  command-line runner
"""

__version__ = "0.1.0"
