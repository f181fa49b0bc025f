"""formlake: online-form responses turned into analytics-ready lead tables on Spark.

Layers:

* ``sources``   -- declared-schema readers and writers (Parquet, headed CSV).
* ``functions`` -- column expressions: JSON parsing, timestamps, URLs, text rules.
* ``operators`` -- DataFrame -> DataFrame building blocks (silver facts, pivot,
  ranking, reports, data-quality checks).
* ``plans``     -- jobs that read tables under a root folder, compose operators,
  write the tables they own and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
